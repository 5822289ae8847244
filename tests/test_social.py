"""Friend-graph jobs on small hand-made graphs, plus a brute-force property check."""

import itertools
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.arrays import array_overlap_count
from tessera.operators import graph, suggestions
from tessera.plans import social
from tessera.sources import read_adjacency, read_profiles

from .conftest import data_dir

ADJ_SCHEMA = "user_id bigint, friends array<bigint>"
GRAPH = [(1, [2, 3, 9, 10]), (2, [1, 3, 10]), (3, [1, 2]), (9, [1, 10]), (10, [1, 2, 9, 11]), (11, [10]), (12, [])]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_mutual_counts_on_small_graph(spark):
    df = social.mutual_friend_counts(spark.createDataFrame(GRAPH, ADJ_SCHEMA))
    assert rows(df, "user_a", "user_b", "mutual_count") == [
        (1, 2, 2), (1, 3, 1), (1, 9, 1), (1, 10, 2), (2, 3, 1), (2, 10, 1), (9, 10, 1), (10, 11, 0)]


def test_string_ids_order_as_text(spark):
    graph = [(str(u), [str(f) for f in fs]) for u, fs in GRAPH]
    df = social.mutual_friend_counts(spark.createDataFrame(graph, "user_id string, friends array<string>"))
    pairs = {(r.user_a, r.user_b) for r in df.collect()}
    assert ("10", "2") in pairs and ("10", "9") in pairs


def test_top_pairs_exactly_k_with_ties_broken_by_ids(spark):
    df = social.top_friend_pairs(spark.createDataFrame(GRAPH, ADJ_SCHEMA), k=3)
    assert rows(df, "rank", "user_a", "user_b", "mutual_count") == [(1, 1, 2, 2), (2, 1, 10, 2), (3, 1, 3, 1)]


def test_profiles_after_or_before_ranking(spark):
    graph = spark.createDataFrame(GRAPH, ADJ_SCHEMA)
    profiles = spark.createDataFrame(
        [(u, f"F{u}", None if u == 3 else f"L{u}", f"{u} Main St, Apt {u}") for u in (1, 2, 3, 9, 11, 12)],
        "user_id bigint, first_name string, last_name string, address string")
    after = social.top_friend_pairs_profiles(graph, profiles, k=2)
    assert rows(after, "rank", "user_a", "user_b") == [(1, 1, 2)]
    before = social.top_friend_pairs_profiles_known(graph, profiles, k=2)
    assert rows(before, "rank", "user_a", "user_b") == [(1, 1, 2), (2, 1, 3)]
    row = before.where("user_b = 3").first()
    assert row.b_last_name is None and row.b_address == "3 Main St, Apt 3"


def test_one_sided_listing_is_scored_and_unlisted_users_are_not(spark):
    graph = [(u, fs + [9, 12] if u == 3 else fs) for u, fs in GRAPH]
    df = social.mutual_friend_counts(spark.createDataFrame(graph, ADJ_SCHEMA))
    got = {(r.user_a, r.user_b): r.mutual_count for r in df.collect()}
    assert got[(3, 9)] == 1 and got[(1, 3)] == 2 and (3, 12) not in got


def test_repeats_self_loops_and_null_lists_change_nothing(spark):
    dirty = GRAPH + [(1, [2, 3, 9, 10]), (2, [2, 1, 1]), (11, None), (13, [])]
    clean = social.mutual_friend_counts(spark.createDataFrame(GRAPH, ADJ_SCHEMA))
    noisy = social.mutual_friend_counts(spark.createDataFrame(dirty, ADJ_SCHEMA))
    assert rows(clean, "user_a", "user_b", "mutual_count") == rows(noisy, "user_a", "user_b", "mutual_count")


def test_friendship_pairs_and_sets(spark):
    graph = spark.createDataFrame(GRAPH + [(3, [9, 3])], ADJ_SCHEMA)
    pairs = {(r.user_a, r.user_b): r.listed_by for r in social.friendship_pairs(graph).collect()}
    assert pairs[(1, 2)] == 2 and pairs[(3, 9)] == 1
    sets = {r.user_id: (r.friends, r.friend_count) for r in social.friend_sets(graph).collect()}
    assert sets[3] == ([1, 2, 9], 3) and 12 not in sets


def test_friend_list_report_counts(spark):
    lines = [(1, [2, 2, 1]), (1, [2, 2, 1]), (2, None), (3, []), (4, [1, 99])]
    r = social.friend_list_report(spark.createDataFrame(lines, ADJ_SCHEMA)).first()
    assert (r.lines, r.users, r.null_lists, r.empty_lists, r.repeated_lines) == (5, 4, 1, 1, 1)
    assert (r.self_entries, r.repeated_entries, r.dangling_ids) == (2, 2, 1)


def test_overlap_count_as_sets_and_multisets(spark):
    df = spark.createDataFrame([([1, 1, 2], [1, 1, 3])], "a array<bigint>, b array<bigint>")
    r = df.select(array_overlap_count("a", "b").alias("s"), array_overlap_count("a", "b", multiset=True).alias("m")).first()
    assert (r.s, r.m) == (1, 2)


def brute_force(graph):
    sets = {}
    for u, fs in graph:
        sets.setdefault(u, set()).update(f for f in (fs or []) if f != u)
    sets = {u: s for u, s in sets.items() if s}
    pairs = {(min(u, f), max(u, f)) for u, s in sets.items() for f in s if f in sets}
    return sorted((a, b, len(sets[a] & sets[b])) for a, b in pairs)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 12), st.one_of(st.none(), st.lists(st.integers(0, 12), max_size=8))),
                min_size=1, max_size=25))
def test_mutual_counts_match_brute_force(spark, graph):
    df = social.mutual_friend_counts(spark.createDataFrame(graph, ADJ_SCHEMA))
    assert rows(df, "user_a", "user_b", "mutual_count") == brute_force(graph)


def test_symmetric_graph_counts_sum_to_three_triangles(spark):
    edges = [(0, 1), (1, 2), (0, 2), (2, 3), (3, 4), (2, 4), (4, 5), (0, 3)]
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
        adj.setdefault(b, []).append(a)
    triangles = sum(1 for a, b, c in itertools.combinations(sorted(adj), 3)
                    if b in adj[a] and c in adj[a] and c in adj[b])
    df = social.mutual_friend_counts(spark.createDataFrame(list(adj.items()), ADJ_SCHEMA))
    assert df.agg(F.sum("mutual_count")).first()[0] == 3 * triangles


def test_adjacency_and_profile_lines_round_trip(spark, tmp_path):
    path = tmp_path / "adj.txt"
    path.write_text("1\t2,3,9,10\n2\t1,3,10\n12\t\n13\n")
    df = read_adjacency(spark, str(path))
    assert sorted((r.user_id, r.friends) for r in df.collect()) == [
        (1, [2, 3, 9, 10]), (2, [1, 3, 10]), (12, []), (13, None)]
    prof = tmp_path / "profiles.txt"
    prof.write_text("1,Ann,Lee,1 Main St,Springfield,CA\n")
    assert read_profiles(spark, str(prof)).first().asDict() == {
        "user_id": 1, "first_name": "Ann", "last_name": "Lee", "address": "1 Main St"}


def test_top_pairs_written_as_one_file(spark, tmp_path):
    out = tmp_path / "top"
    social.write_top_friend_pairs(social.top_friend_pairs(spark.createDataFrame(GRAPH, ADJ_SCHEMA), k=3), str(out))
    parts = [p for p in out.iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    assert parts[0].read_text().splitlines() == ["1,2\t2", "1,10\t2", "1,3\t1"]


def test_results_survive_repartitioning(spark):
    df = spark.createDataFrame(GRAPH * 3, ADJ_SCHEMA)
    a = social.mutual_friend_counts(df.repartition(1))
    b = social.mutual_friend_counts(df.repartition(7, "user_id"))
    assert rows(a, "user_a", "user_b", "mutual_count") == rows(b, "user_a", "user_b", "mutual_count")


def test_hot_user_listed_by_everyone(spark):
    # Made-up graph: user 0 is listed by every other user and lists only a few back.
    graph = [(0, [1, 2, 3])] + [(u, [0, (u * 7) % 50 + 1, (u * 13) % 50 + 1]) for u in range(1, 51)]
    df = social.mutual_friend_counts(spark.createDataFrame(graph, ADJ_SCHEMA))
    assert rows(df, "user_a", "user_b", "mutual_count") == brute_force(graph)


def test_mutual_friend_lists_match_brute_force(spark):
    graph = GRAPH + [(3, [9, 12])]
    got = sorted((r.user_a, r.user_b, r.mutual_friends) for r in social.mutual_friend_lists(
        spark.createDataFrame(graph, ADJ_SCHEMA)).collect())
    sets = {}
    for u, fs in graph:
        sets.setdefault(u, set()).update(f for f in fs if f != u)
    sets = {u: s for u, s in sets.items() if s}
    want = sorted((a, b, sorted(sets[a] & sets[b])) for a, b in
                  {(min(u, f), max(u, f)) for u, s in sets.items() for f in s if f in sets})
    assert got == want


def test_multiset_counts_take_the_smaller_number_of_copies(spark):
    rows = [(1, [7, 7, 7, 8, 2, None, 1]), (2, [7, 7, 9]), (2, [7, 7, 9]), (7, []), (9, [2])]
    df = spark.createDataFrame(rows, "user_id bigint, friends array<bigint>")
    got = {(r.user_a, r.user_b): r.mutual_count for r in social.mutual_friend_counts_multiset(df).collect()}
    assert got == {(1, 2): 2, (2, 9): 0}


def test_suggestions_with_hubs_equal_counting_all_paths(spark):
    """Every user lists some of three hubs and a few others; hub 0 also lists half of all users."""
    draw = random.Random(3)
    sets = {u: {h for h in range(3) if draw.random() < 0.5} | set(draw.sample(range(3, 80), draw.randint(0, 3))) for u in range(80)}
    sets[0] |= set(range(3, 80, 2))
    sets = {u: s - {u} for u, s in sets.items()}
    want = set()
    for u, v in itertools.permutations(sets, 2):
        if sets[u] & sets[v] and v not in sets[u] and u not in sets[v]:
            want.add((u, -len(sets[u] & sets[v]), v))
    want = {(u, rank + 1, v, -n) for u in sets for rank, (_, n, v) in enumerate(sorted(w for w in want if w[0] == u)[:4])}
    graph = spark.createDataFrame([(u, sorted(s)) for u, s in sets.items()], ADJ_SCHEMA)
    for limits in ({"hub_listers": 12, "list_length": 20}, {"hub_listers": 12, "list_length": 200}, {"hub_listers": 0}, {},
                   {"hub_listers": 12, "list_length": 20, "task_rows": 30}):
        assert set(map(tuple, social.friend_suggestions(graph, k=4, **limits).collect())) == want


def test_suggestions_are_counted_in_more_tasks_if_there_are_more_paths(spark):
    def tasks(users):
        """Every ten users list the same three friends."""
        edges = spark.createDataFrame([(u, -(u // 10 * 3 + f + 1)) for u in range(users) for f in range(3)], "user_id long, friend_id long")
        found = suggestions.friend_suggestions(edges, k=2, task_rows=100)
        assert found.count() == 2 * users and found.where("mutual_count = 3").count() == 2 * users
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        return {int(n) for n in re.findall(r"RepartitionByExpression \[user_id.*\], (\d+)", plan)}

    assert tasks(20) == {8} and tasks(200) == {73}


def test_suggestions_skip_odd_rows(spark):
    rows = [(1, [5, 5, None, 1]), (1, [5, 6]), (2, [5, 6]), (2, [5, 6]), (3, None), (4, []), (None, [5, 6]), (6, [5]), (7, [None])]
    for limits in ({}, {"hub_listers": 1}, {"task_rows": 2}):
        found = social.friend_suggestions(spark.createDataFrame(rows, ADJ_SCHEMA), **limits)
        assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert social.friend_suggestions(spark.createDataFrame([], ADJ_SCHEMA)).count() == 0


def test_long_lists_are_looked_up_with_the_same_result(spark):
    rows = [(u, [f for f in range(12) if f != u and (u + f) % 3]) for u in range(9)]
    edges = graph.friend_edges(spark.createDataFrame(rows, "user_id bigint, friends array<bigint>"))
    lists = dict(rows)
    want = {(a, b, len(set(lists[a]) & set(lists[b]))) for a in lists for b in lists if a < b and (b in lists[a] or a in lists[b])}
    for longest in (0, 6, 2000):
        found = graph._shared_friends(edges, F.size, F.count, long_list=longest)
        assert {tuple(r) for r in found.collect()} == want


def test_pairs_with_long_lists_travel_whole_and_meet_in_groups(spark):
    rows = [(u, [f for f in range(12) if f != u and (u * f) % 5 != 1]) for u in range(9)]
    lists = {u: set(friends) for u, friends in rows}
    want = {(a, b, tuple(sorted(lists[a] & lists[b]))) for a in lists for b in lists if a < b and (b in lists[a] or a in lists[b])}
    edges = graph.friend_edges(spark.createDataFrame(rows, ADJ_SCHEMA))
    for groups in ({}, {"group_pairs": 2}):
        found = graph._shared_friends(edges, F.array_sort, lambda hit: F.array_sort(F.collect_list(hit)), long_list=3, **groups)
        assert "explode(short" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert {(a, b, tuple(shared)) for a, b, shared in found.collect()} == want


def test_one_shuffle_gives_pairs_and_edges(spark):
    edges = graph.friend_edges(spark.createDataFrame(GRAPH + [(3, [9, 3]), (3, [9])], ADJ_SCHEMA))
    ends = graph._listing_ends(edges)
    assert ends._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = {(r.user_a, r.user_b): (r.a_lists, r.b_lists) for r in ends.collect()}
    assert got[(1, 2)] == (True, True) and got[(3, 9)] == (True, False) and len(got) == 9


def test_pairs_are_worked_out_once_for_short_and_long_lists(spark):
    odd = GRAPH + [(None, [1, 2]), (3, [None, 3, 9]), (3, [9, 9]), (14, None), (15, [None])]
    found = social.mutual_friend_counts(spark.createDataFrame(odd, ADJ_SCHEMA))
    assert "explode" not in found._jdf.queryExecution().optimizedPlan().toString().replace("explode(sequence", "")
    assert rows(found, "user_a", "user_b", "mutual_count") == brute_force(GRAPH + [(3, [9])])


@pytest.mark.parametrize("job", [
    social.run_friend_pair_profiles,
    social.run_top_friend_pairs_profiles_known,
    social.run_top_friend_pairs,
    social.run_mutual_friend_lists,
    social.run_top_friend_pairs_profiles,
    social.run_mutual_friend_counts,
])
def test_a_pair_is_sent_as_one_row_with_its_smaller_list(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect" in plan
