"""Model jobs: planted structure is recovered and approximations meet their bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import items, ratings
from tessera.sources import read_keyed_table

from .conftest import data_dir


def blobs(spark, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for g, centre in enumerate([0.0, 10.0, 20.0]):
        for i in range(8):
            rows.append((i * 1000 + g, [float(centre + rng.normal(0, 0.3)) for _ in range(24)]))
    return spark.createDataFrame(rows, "item_id bigint, features array<double>")


def is_stable(assign, vectors):
    x = {r.item_id: np.array(r.features) for r in vectors.collect()}
    a = {r.item_id: r.cluster for r in assign.collect()}
    centres = {c: np.mean([x[i] for i in a if a[i] == c], axis=0) for c in set(a.values())}
    for i, c in a.items():
        own = ((x[i] - centres[c]) ** 2).sum()
        assert all(own <= ((x[i] - v) ** 2).sum() * (1 + 1e-6) + 1e-12 for v in centres.values())
    return len(centres)


def test_kmeans_recovers_planted_blobs(spark):
    df = blobs(spark)
    assign = items.kmeans_assign(df, k=3)
    groups = {}
    for r in assign.collect():
        groups.setdefault(r.cluster, set()).add(r.item_id % 1000)
    assert sorted(map(sorted, groups.values())) == [[0], [1], [2]]
    report = items.cluster_report(df, df.sparkSession.createDataFrame(
        [(r.item_id, f"t{r.item_id}", "g") for r in df.collect() if r.item_id < 6000],
        "item_id bigint, title string, genres string"), k=3)
    counts = report.groupBy("cluster").count().collect()
    assert len(counts) == 3 and all(c["count"] == 5 for c in counts)


def test_kmeans_on_item_table_is_stable_and_full(spark):
    vectors = items.vector_checks(spark.read.parquet(data_dir("sf0.01") + "/item_features.parquet")).where("valid")
    assign = items.kmeans_assign(spark.read.parquet(data_dir("sf0.01") + "/item_features.parquet"))
    assert assign.count() == vectors.count()
    assert is_stable(assign, vectors) == min(10, vectors.select("features").distinct().count())


def test_kmeans_with_fewer_distinct_vectors_than_clusters(spark):
    df = spark.createDataFrame([(i, [float(i % 3)] * 24) for i in range(9)], "item_id bigint, features array<double>")
    assert items.kmeans_assign(df, k=10).select("cluster").distinct().count() == 3


def test_item_vector_checks(spark):
    df = spark.createDataFrame([(1, [1.0] * 24), (2, [1.0] * 23), (3, [1.0] * 23 + [None])],
                               "item_id bigint, features array<double>")
    assert sorted(tuple(r) for r in items.valid_item_vectors(df).collect()) == [(1, 24, True), (2, 23, False), (3, 24, False)]


def test_als_beats_the_mean_on_a_planted_rank_three_matrix(spark):
    rng = np.random.default_rng(0)
    u, v = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    full = 3 + u @ v.T
    rows = [(i, j, float(full[i, j]), None) for i in range(60) for j in range(40)]
    rows.append((999, 1, 3.0, None))
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double, rated_at timestamp")
    r = ratings.als_evaluate(df, rank=3, max_iter=15, reg=0.01).first()
    assert r.mse < 0.2 * float(np.var(full))
    scored = ratings.als_predict(df, rank=3).where("user_id = 999").count()
    assert scored == 0


def test_latest_rating_wins_and_upsert_is_idempotent(spark, tmp_path):
    t = lambda d: __import__("datetime").datetime(2024, 1, d)
    rows = [(1, 1, 2.0, t(1)), (1, 1, 4.0, t(3)), (1, 1, 3.0, t(3)), (2, 1, 5.0, t(2)), (2, 1, 5.0, t(2))]
    df = spark.createDataFrame(rows, "user_id int, item_id int, rating double, rated_at timestamp")
    got = sorted((r.user_id, r.rating, r.versions) for r in ratings.latest_ratings(df).collect())
    assert got == [(1, 4.0, 3), (2, 5.0, 2)]
    path = str(tmp_path / "table")
    ratings.upsert_ratings(df.where("rated_at > '2024-01-02'"), path)
    ratings.upsert_ratings(df, path)
    ratings.upsert_ratings(df.where("rated_at < '2024-01-02'"), path)
    ratings.upsert_ratings(spark.createDataFrame([(3, 2, 1.0, t(5))], df.schema), path)
    table = sorted((r.user_id, r.item_id, r.rating, r.versions) for r in read_keyed_table(spark, path).collect())
    assert table == [(1, 1, 4.0, 6), (2, 1, 5.0, 2), (3, 2, 1.0, 1)]


def test_holdout_split_is_seeded_and_near_sixty_forty(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/ratings.parquet")
    a = ratings.holdout_split(df).repartition(7)
    b = ratings.holdout_split(df.repartition(3))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    frac = a.where("split = 'train'").count() / a.count()
    assert 0.55 < frac < 0.65


CORNERS = [(0, [0.0, 0.0], "yes"), (1, [3.0, 0.0], "no"), (2, [0.0, 4.0], "yes"), (3, [3.0, 4.0], "no")]


def samples(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, sample string, features array<double>, class_name string")


def test_arff_lines_become_rows(spark, tmp_path):
    from tessera.sources import read_arff
    p = tmp_path / "corners.arff"
    p.write_text("% corners\n@relation corners\n@attribute x numeric\n@attribute y numeric\n"
                 "@attribute class {no,yes}\n\n@data\n0,0,yes\n3,0,no\n0,4,yes\n3,4,no\n")
    got = [(r.features, r.class_name) for r in read_arff(spark, str(p)).orderBy("row_id").collect()]
    assert got == [(f, c) for _, f, c in CORNERS]


def exact_numpy(x, t, gamma=None):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    gamma = float(np.median(d[np.triu_indices(len(x), 1)])) if gamma is None else gamma
    kappa = len(x) / len(t) * np.exp(-gamma * ((x[:, None, :] - t[None, :, :]) ** 2).sum(-1)).sum(1)
    kmat = np.exp(-gamma * d ** 2)
    return gamma, kappa, kmat


def kmm_reference(kappa, kmat, s=1.8, upper=1000.0, iters=20000):
    n = len(kappa)
    eps = (math.sqrt(n) - 1) / math.sqrt(n)
    lo, hi = n * (1 - eps), n * (1 + eps)
    step = 1.0 / (s * np.abs(kmat).sum(1).max())
    beta = np.ones(n)

    def project(v):
        if lo <= np.clip(v, 0, upper).sum() <= hi:
            return np.clip(v, 0, upper)
        target = lo if np.clip(v, 0, upper).sum() < lo else hi
        a, b = v.min() - upper, v.max()
        for _ in range(200):
            m = (a + b) / 2
            a, b = (m, b) if np.clip(v - m, 0, upper).sum() > target else (a, m)
        return np.clip(v - (a + b) / 2, 0, upper)

    for _ in range(iters):
        beta = project(beta - step * (s * kmat @ beta - kappa))
    return beta


def test_id_inside_the_vector_breaks_the_planted_blobs(spark):
    assign = items.kmeans_assign(blobs(spark), k=3, include_id=True)
    groups = {}
    for r in assign.collect():
        groups.setdefault(r.cluster, set()).add(r.item_id % 1000)
    assert any(len(g) > 1 for g in groups.values())


def test_cluster_report_with_ids(spark):
    movies = spark.createDataFrame([(i * 1000, f"t{i}", "g") for i in range(8)], "item_id bigint, title string, genres string")
    rows = items.cluster_report_with_ids(blobs(spark), movies, k=3).collect()
    assert sum(r.size for r in rows) == 24 and len(rows) == 3
    assert all(len(r.centre) == 25 for r in rows)
    assert sorted(m.item_id for r in rows for m in r.members) == [i * 1000 for i in range(8)]


def test_random_split_covers_every_pair_once(spark):
    df = spark.read.parquet(data_dir("sf0.01") + "/ratings.parquet")
    split = ratings.holdout_split(df, method="random")
    assert split.count() == ratings.latest_ratings(df).count()
    assert split.select("user_id", "item_id").distinct().count() == split.count()


def test_tables_register_as_sql_views(spark):
    from tessera.tables import register_views
    names = register_views(spark, data_dir("sf0.001"))
    assert "reviews" in names
    assert spark.sql("SELECT count(*) AS n FROM reviews").first().n > 0
