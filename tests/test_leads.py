"""Lead scoring: weights, exact half-even rounding, quartile tiers."""

import pytest

from tessera.plans import leads
from tessera.sources import read_contact_events

WEIGHTS = [("web", 1.0), ("email", 1.2), ("social", 1.5)]


def activity(spark, rows):
    return spark.createDataFrame([(c, e, s, None) for c, e, s in rows],
                                 "contact_id bigint, event string, score double, logged_at timestamp")


def weights(spark):
    return spark.createDataFrame(WEIGHTS, "event string, weight double")


def test_scores_and_tiers_from_comma_lines(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text("1, web, 10\n2, email, 12.5\n3, social, 20\n3, web, 5\n4, webinar, 25\n5,web, 20\n")
    events = read_contact_events(spark, str(path))
    got = sorted(tuple(r) for r in leads.lead_scores(events, weights(spark)).collect())
    assert got == [(1, "bronze", 0), (2, "bronze", 12), (3, "gold", 62), (4, "platinum", 100), (5, "silver", 25)]
    q = leads.lead_score_quartiles(events, weights(spark)).first()
    assert (q.contacts, q.lo, q.hi, q.q1, q.q2, q.q3) == (5, 10.0, 50.0, 12.0, 25.0, 62.0)


def test_single_contact_is_bronze_zero(spark):
    got = leads.lead_scores(activity(spark, [(7, " web", 3.0), (7, " email", 1.0)]), weights(spark)).collect()
    assert [tuple(r) for r in got] == [(7, "bronze", 0)]


def test_many_contacts_and_all_tiers_reported(spark):
    rows = [(i, " web", float(i)) for i in range(1, 12)]
    counts = {r.tier: r.contacts for r in leads.lead_tier_counts(activity(spark, rows), weights(spark)).collect()}
    assert set(counts) == {"bronze", "silver", "gold", "platinum"} and sum(counts.values()) == 11


def test_untrimmed_unknown_and_null_events_weigh_two(spark):
    rows = [(1, " Web", 1.0), (1, None, 1.0), (1, "", 1.0), (1, " webinar", 1.0), (1, "\tsocial ", 2.0),
            (2, " web", None)]
    got = {r.contact_id: (r.events, r.total) for r in leads.contact_weighted_totals(activity(spark, rows), weights(spark)).collect()}
    assert got == {1: (5, pytest.approx(11.0))}


def test_half_way_scores_round_to_even_exactly(spark):
    # Scaled scores 0, 12.5, 37.5 and 100: halves go to the even neighbour.
    rows = [(1, "web", 10.0), (2, "web", 10.5), (3, "web", 11.5), (4, "web", 14.0)]
    got = {r.contact_id: r.score for r in leads.lead_scores(activity(spark, rows), weights(spark)).collect()}
    assert got == {1: 0, 2: 12, 3: 38, 4: 100}


def test_tiers_never_fall_as_scores_rise(spark):
    rows = [(i, " email", float((i * 37) % 23 + 1)) for i in range(40)]
    got = sorted((r.score, ["bronze", "silver", "gold", "platinum"].index(r.tier))
                 for r in leads.lead_scores(activity(spark, rows), weights(spark)).collect())
    assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
