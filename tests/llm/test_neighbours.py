import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import neighbours
from tessera.llm.neighbours import chi_square_cdf, nearest_neighbours, stopping_ratio


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    norms = np.linalg.norm(vectors, axis=1)
    out = {}
    for q in queries:
        at = ids == q
        scores = vectors @ vectors[at][0] / norms / norms[at][0]
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), scores[i]) for i in order]
    return out


def answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 150)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    rows = [(i, (centres[i % 12] + 0.6 * rng.standard_normal(24)).tolist()) for i in range(1500)]
    # A third more rows share one vector.
    rows += [(i, rows[0][1]) for i in range(1500, 2000)]
    got = answers(nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 40 == 0))
    want = brute_force(rows, range(0, 2000, 40), 5)
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    assert [i for i, _ in got[0]] == [1500, 1501, 1502, 1503, 1504]
    scores = {(q, i): s for q in want for i, s in want[q]}
    assert all(s == pytest.approx(scores[q, i], abs=1e-12) for q in got for i, s in got[q] if (q, i) in scores)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0]), (2, [0.0, 3.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (8, [1.0]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("leaf", F.lit("clash"))
    got = answers(nearest_neighbours(df, F.col("vec_id") < 9))
    assert got == {0: [(1, 1.0), (2, 0.0)], 1: [(0, 1.0), (2, 0.0)], 2: [(0, 0.0), (1, 0.0)]}
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(df.where("vec_id = 0"), F.lit(True)).count() == 0


def test_stopping_ratio_inverts_the_distribution():
    assert chi_square_cdf(stopping_ratio(0.9)) == pytest.approx(0.9)
    draws = (np.random.default_rng(2).standard_normal((200_000, neighbours.PROJECTIONS)) ** 2).sum(axis=1)
    assert (draws < stopping_ratio(0.9)).mean() == pytest.approx(0.9, abs=0.005)
