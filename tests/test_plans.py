"""Physical plans: relational jobs stay on the JVM and never form an all-pairs join."""

import pytest

from tessera.plans import leads, posts, social

from .conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.mark.parametrize("run", [leads.run_lead_scores, leads.run_lead_tier_counts, social.run_friend_list_report,
                                 posts.run_sentiment_label_counts])
def test_cross_joins_only_against_one_row(spark, run):
    plan = run(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan()
    crosses = [n for n in _nodes(plan) if n.nodeName() == "Join" and n.joinType().toString() == "Cross"]
    if run in (leads.run_lead_scores, social.run_friend_list_report):
        assert crosses
    for join in crosses:
        rows = join.right().maxRows()
        assert rows.isDefined() and rows.get() == 1


def test_top_k_is_a_bounded_sort(spark):
    assert "TakeOrderedAndProject" in plan_of(social.run_top_friend_pairs(spark, data_dir("sf0.01")))
