"""Rating jobs: current rating per pair, a seeded hold-out split and ALS.

``ratings (user_id, item_id, rating, rated_at)`` carries re-ratings (a later
row for the same pair) and repeated rows.  The model jobs train on the
current rating of each pair, so a re-rated pair never sits on both sides of
the split.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import tables
from tessera.operators.lineage import materialize
from tessera.operators.ranking import first_n_per_group
from tessera.operators.similarity import nearest_items
from tessera.sources.writers import upsert_table

KEYS = ["user_id", "item_id"]
TRAIN_FRACTION = 0.6
SPLIT_SEED = 11
RANK, MAX_ITER, REG = 10, 10, 0.01
ALS_SEED = 11


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per pair: the latest rating (greatest value on equal times) and ``versions``."""
    return (ratings.groupBy(*KEYS)
            .agg(F.max(F.struct("rated_at", "rating")).alias("m"), F.count("*").alias("versions"))
            .select(*KEYS, "m.rating", "m.rated_at", F.col("versions").cast("bigint")))


def _keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return (existing.unionByName(updates).groupBy(*KEYS)
            .agg(F.max(F.struct("rated_at", "rating")).alias("m"), F.sum("versions").alias("versions"))
            .select(*KEYS, "m.rating", "m.rated_at", "versions"))


def upsert_ratings(ratings: DataFrame, path: str) -> None:
    """Merge rating rows into the keyed table at ``path``: new pairs are inserted, a
    later rating replaces an earlier one.  Re-applying rows, in any order,
    leaves ratings and times unchanged; ``versions`` counts every row applied."""
    upsert_table(latest_ratings(ratings), path, KEYS, combine=_keep_latest)


def holdout_split(ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED,
                  method: str = "hash") -> DataFrame:
    """Current ratings with ``split`` 'train' or 'test'.

    ``method='hash'`` (default) decides by a seeded hash of the pair: a pure
    function of (user, item, seed), independent of partitioning and of
    re-runs after lost executors.  ``method='random'`` uses ``randomSplit``,
    whose rows depend on the input's partitioning.
    """
    current = latest_ratings(ratings).select(*KEYS, "rating")
    if method == "random":
        train, test = current.randomSplit([train_fraction, 1 - train_fraction], seed=seed)
        return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    u = F.pmod(F.xxhash64("user_id", "item_id", F.lit(seed)), F.lit(1 << 24)) / float(1 << 24)
    return current.withColumn("split", F.when(u < train_fraction, "train").otherwise("test"))


def _als(spark: SparkSession, rank: int, max_iter: int, reg: float, seed: int) -> ALS:
    blocks = max(10, spark.sparkContext.defaultParallelism)
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, numUserBlocks=blocks, numItemBlocks=blocks,
               userCol="user_id", itemCol="item_id", ratingCol="rating", coldStartStrategy="drop", seed=seed, implicitPrefs=False)


def als_predict(ratings: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG,
                seed: int = ALS_SEED) -> DataFrame:
    """Fit explicit ALS on the training pairs; predict the test pairs (cold-start rows dropped)."""
    split = materialize(holdout_split(ratings))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = _als(ratings.sparkSession, rank, max_iter, reg, seed).fit(train)
    return model.transform(test).select(*KEYS, "rating", F.col("prediction").cast("double"))


def als_evaluate(ratings: DataFrame, **params) -> DataFrame:
    """One row: test pairs scored and their mean squared error."""
    return als_predict(ratings, **params).agg(
        F.count("*").cast("bigint").alias("scored"),
        F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))


def similar_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` movies whose current ratings by all users have the most similar vectors.

    A rating of 0 counts as unrated.  ``raters`` are the users who rated both; movies without any have no row.
    """
    entries = (latest_ratings(ratings).where("rating <> 0")
               .select(F.col("item_id").alias("item"), F.col("user_id").alias("dim"), F.col("rating").alias("value")))
    order = Window.partitionBy("item").orderBy(F.col("square").desc(), "other")
    return nearest_items(entries, k).select(
        F.col("item").alias("item_id"), F.row_number().over(order).alias("rank"), F.col("other").alias("similar_id"),
        F.col("shared").alias("raters"), "similarity")


def movie_recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10, rank: int = RANK, max_iter: int = MAX_ITER,
                          reg: float = REG, seed: int = ALS_SEED) -> DataFrame:
    """For every user, the ``k`` movies with the highest predicted rating that they haven't rated, with titles.

    The model learns from the current ratings of catalogued movies, so users who rated none of
    these have no row; neither can movies without a rating be recommended.  A user
    who rated n movies gets their first k + n predictions, of which at least k are new to them.  Users are
    taken in groups by the power of two that bounds n, so that few long lists don't make all lists long.
    """
    spark = ratings.sparkSession
    known = materialize(latest_ratings(ratings).select(*KEYS, "rating")
                        .join(movies.select(F.col("item_id").cast("int").alias("item_id")).distinct(), "item_id", "left_semi"))
    if known.isEmpty():
        return spark.createDataFrame([], "user_id int, rank int, item_id int, title string, prediction double")
    model = _als(spark, rank, max_iter, reg, seed).fit(known)
    rated = materialize(known.groupBy("user_id").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size")))
    found = None
    for size in sorted(r["size"] for r in rated.select("size").distinct().collect()):
        lists = model.recommendForUserSubset(rated.where(F.col("size") == size).select("user_id"), k + 2 ** size)
        found = lists if found is None else found.union(lists)
    predicted = found.select("user_id", F.explode("recommendations").alias("r")).select("user_id", "r.item_id", "r.rating")
    new = predicted.join(known.select(*KEYS), KEYS, "left_anti")
    order = [F.col("rating").desc(), F.col("item_id").asc()]
    best = first_n_per_group(new, ["user_id"], order, k)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    titles = movies.groupBy(F.col("item_id").cast("int").alias("item_id")).agg(F.min("title").alias("title"))
    return ranked.join(titles, "item_id").select("user_id", "rank", "item_id", "title", F.col("rating").cast("double").alias("prediction"))


def run_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return latest_ratings(tables.load(spark, folder, "ratings"))


def run_rating_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_split(tables.load(spark, folder, "ratings"))


def run_als_predict(spark: SparkSession, folder: str) -> DataFrame:
    return als_predict(tables.load(spark, folder, "ratings"))


def run_als_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return als_evaluate(tables.load(spark, folder, "ratings"))


def run_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return similar_movies(tables.load(spark, folder, "ratings"))


def run_movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return movie_recommendations(tables.load(spark, folder, "ratings"), tables.load(spark, folder, "movies"))


LATEST_RATINGS_SQL = """
SELECT user_id, item_id, arg_max(rating, struct_pack(t := rated_at, r := rating)) AS rating,
       max(rated_at) AS rated_at, CAST(count(*) AS BIGINT) AS versions
FROM ratings GROUP BY user_id, item_id"""

SIMILAR_MOVIES_SQL = """
WITH entries AS (
  SELECT user_id, item_id, arg_max(rating, struct_pack(t := rated_at, r := rating)) AS rating
  FROM ratings GROUP BY user_id, item_id HAVING arg_max(rating, struct_pack(t := rated_at, r := rating)) <> 0
), norms AS (SELECT item_id, sum(rating * rating) AS norm FROM entries GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_id, sum(a.rating * b.rating) AS dot, count(*) AS raters
  FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), ranked AS (
  SELECT p.*, dot / sqrt(a.norm * b.norm) AS similarity,
         row_number() OVER (PARTITION BY p.item_id ORDER BY dot * abs(dot) / (a.norm * b.norm) DESC, similar_id) AS rank
  FROM pairs p JOIN norms a ON a.item_id = p.item_id JOIN norms b ON b.item_id = p.similar_id
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, similar_id, CAST(raters AS BIGINT) AS raters, similarity
FROM ranked WHERE rank <= 10"""
