"""Similar movies and recommendations on small ratings that the tests build."""

import itertools
import math
import random

import pytest

from tessera.operators import similarity
from tessera.plans import ratings

RATINGS = "user_id int, item_id int, rating double, rated_at timestamp"
MOVIES = "item_id bigint, title string, genres string"


@pytest.mark.parametrize("lowest", [1, -3])
def test_similar_movies_equal_comparing_all(spark, lowest):
    """Two users rated nearly every movie, the others a few; one movie has nearly all users, one shares none."""
    draw = random.Random(7)
    rated = {(u, i): float(draw.randint(lowest, 5)) for u in range(60) for i in range(40)
             if i == 1 or u < 2 or draw.random() < 0.08}
    rated[99, 99] = 5.0
    vectors = {i: {u: r for (u, j), r in rated.items() if j == i and r} for i in {i for _, i in rated}}
    norms = {i: sum(r * r for r in v.values()) for i, v in vectors.items()}
    found = {i: [] for i in vectors}
    for i, j in itertools.permutations(vectors, 2):
        if shared := vectors[i].keys() & vectors[j].keys():
            dot = sum(vectors[i][u] * vectors[j][u] for u in shared)
            found[i].append((-dot * abs(dot) / (norms[i] * norms[j]), j, len(shared), dot / math.sqrt(norms[i] * norms[j])))
    want = [(i, rank + 1, j, n, pytest.approx(s)) for i in sorted(found) for rank, (_, j, n, s) in enumerate(sorted(found[i])[:4])]
    table = spark.createDataFrame([(u, i, r, None) for (u, i), r in rated.items()], RATINGS)
    assert sorted(map(tuple, ratings.similar_movies(table, k=4).collect())) == want


def test_pairs_of_movies_are_not_stored(spark, monkeypatch):
    """Two users rated everything, so all movies pair up; what is written on the way stays as small as the ratings."""
    written, materialize = [], similarity.materialize

    def counted(rows):
        stored = materialize(rows)
        written.append(stored.count())
        return stored

    monkeypatch.setattr(similarity, "materialize", counted)
    table = spark.createDataFrame([(u, i, 5.0, None) for u in range(2) for i in range(80)], RATINGS)
    assert ratings.similar_movies(table).count() == 800
    assert sum(written) <= 160


def test_blocks_of_movies_find_the_same(spark):
    draw = random.Random(9)
    rows = [(i, u, float(draw.randint(1, 5))) for u in range(40) for i in range(50) if draw.random() < 0.2]
    table = spark.createDataFrame(rows, "item int, dim int, value double")
    whole, parted = (sorted(map(tuple, similarity.nearest_items(table, 5, size).collect())) for size in (1000, 60))
    assert whole == parted and len(whole) == 250


def test_recommended_movies_are_unrated_and_ten_or_all(spark):
    draw = random.Random(5)
    rated = {(u, i): float(draw.randint(1, 5)) for u in range(12) for i in range(30) if draw.random() < 0.4}
    rated |= {(20, i): 4.0 for i in range(26)} | {(21, 500): 3.0}  # movie 500 isn't in the catalogue
    table = spark.createDataFrame([(u, i, r, None) for (u, i), r in rated.items()], RATINGS)
    movies = spark.createDataFrame([(i, f"Movie {i}", "") for i in range(40)], MOVIES)
    rows = ratings.movie_recommendations(table, movies, max_iter=3).collect()
    offered = {i for _, i in rated if i < 40}
    for user in range(12):
        mine = sorted((r.rank, r.item_id, r.prediction) for r in rows if r.user_id == user)
        unrated = offered - {i for u, i in rated if u == user}
        assert [m[0] for m in mine] == list(range(1, min(10, len(unrated)) + 1)) and {m[1] for m in mine} <= unrated
        assert [m[2] for m in mine] == sorted((m[2] for m in mine), reverse=True)
    assert {r.item_id for r in rows if r.user_id == 20} == offered - set(range(26))
    assert not [r for r in rows if r.user_id == 21] and all(r.title == f"Movie {r.item_id}" for r in rows)


def test_no_ratings_give_no_recommendations(spark):
    empty = spark.createDataFrame([], RATINGS)
    assert ratings.movie_recommendations(empty, spark.createDataFrame([], MOVIES)).count() == 0
    assert ratings.similar_movies(empty).count() == 0
