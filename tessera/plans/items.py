"""Item vector jobs: validation, k-means clusters and the cluster report.

``item_features`` holds one numeric vector per item (a column of an
item-by-user rating matrix); truncated vectors are set aside.  The item id is
never a feature.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import tables
from tessera.operators.lineage import materialize
from tessera.operators.ranking import first_n_per_group
from tessera.session import ship_package
from tessera.sources.writers import write_table

WIDTH = 24
K = 10
MAX_ITER = 100
# Passes after these that may be needed until no item moves.
MAX_PASSES = 1000
SEED = 7
FARTHEST = pa.struct([("distance", pa.float64()), ("features", pa.list_(pa.float64()))])

log = logging.getLogger(__name__)


def vector_checks(item_features: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every row with ``n_values`` and ``valid`` (exactly ``width`` values, none null)."""
    n = F.size("features")
    valid = (n == width) & ~F.exists("features", lambda x: x.isNull())
    return item_features.select("item_id", "features", n.cast("int").alias("n_values"),
                                F.coalesce(valid, F.lit(False)).alias("valid"))


def valid_item_vectors(item_features: DataFrame, width: int = WIDTH) -> DataFrame:
    return vector_checks(item_features, width).select("item_id", "n_values", "valid")


def vector_report(item_features: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row: how many vectors are kept for clustering and how many are set aside."""
    checked = vector_checks(item_features, width)
    return checked.agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("set_aside"))


def write_vector_checks(checked: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Valid vectors to one table, the others to a quarantine table."""
    write_table(checked.where("valid").select("item_id", "features"), valid_path)
    write_table(checked.where(~F.col("valid")).select("item_id", "features", "n_values"), quarantine_path)


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column, all of the same length, as a matrix."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _nearest(features: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, the first on ties, and the squared distance to it."""
    best, which = np.full(len(features), np.inf), np.zeros(len(features), np.int32)
    for i, center in enumerate(centers):
        distance = ((features - center) ** 2).sum(axis=1)
        closer = distance < best
        best[closer], which[closer] = distance[closer], i
    return which, best


def _step(vectors: DataFrame, centers: np.ndarray) -> tuple[dict[int, np.ndarray], list[float]]:
    """One pass over the vectors: the mean of each centre's items, and the vector farthest from its centre.

    Every task sends the sums of its items, so a pass shuffles a few numbers for each task.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, far = np.zeros_like(centers), np.zeros(len(centers)), (-1.0, centers[0])
        for batch in batches:
            if batch.num_rows:
                features = _matrix(batch.column(0))
                which, distance = _nearest(features, centers)
                np.add.at(total, which, features)
                n += np.bincount(which, minlength=len(centers))
                far = max(far, (distance.max(), features[distance.argmax()]), key=lambda x: x[0])
        rows = [(int(i), j, total[i, j], n[i]) for i in np.flatnonzero(n) for j in range(total.shape[1])]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int32(), pa.int32(), pa.float64(), pa.float64()))]
        farthest = pa.array([{"distance": far[0], "features": far[1].tolist()}] * len(rows), FARTHEST)
        yield pa.RecordBatch.from_arrays([*columns, farthest], ["cluster", "place", "total", "n", "far"])

    parts = vectors.select("features").mapInArrow(sums, "cluster int, place int, total double, n double, far struct<distance: double, features: array<double>>")
    rows = (parts.groupBy("cluster", "place").agg((F.sum("total") / F.sum("n")).alias("mean"), F.max("far").alias("far"))
            .groupBy("cluster").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "mean"))), lambda x: x["mean"]).alias("mean"), F.max("far").alias("far")).collect())
    return {r["cluster"]: np.array(r["mean"]) for r in rows}, max(r["far"] for r in rows)["features"]


def stable_kmeans(vectors: DataFrame, k: int = K, max_iter: int = MAX_ITER,
                  seed: int = SEED) -> tuple[DataFrame, list[list[float]]]:
    """Fit k-means and refine it to a stable partition.

    ``pyspark.ml`` takes up to ``max_iter`` steps.  Further passes follow until the
    centres are the means of the items nearest to them, which is nearly always at once; should ``MAX_PASSES`` not
    be enough, that is an error.  A centre left without items moves to
    the item farthest from its centre, so ``min(k, distinct vectors)``
    clusters are non-empty.  Only the ``k`` centres reach the driver.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("item_id", F.col("features").cast("array<double>").alias("features")).persist()
    target = min(k, vectors.select("features").distinct().limit(k).count())
    if target < 2:
        first = vectors.select("features").first()
        out = materialize(vectors.select("item_id", F.lit(0).alias("cluster")))
        vectors.unpersist()
        return out, [list(map(float, first[0]))] if first else []
    model = KMeans(k=target, maxIter=max_iter, tol=0.0, seed=seed, featuresCol="v").fit(vectors.select(array_to_vector("features").alias("v")))
    centers = np.array(model.clusterCenters())
    for _ in range(MAX_PASSES):
        means, farthest = _step(vectors, centers)
        moved = np.array([*(means[i] for i in sorted(means)), *([farthest] if len(means) < target else [])])
        if moved.shape == centers.shape and len(means) == target and np.allclose(moved, centers, rtol=1e-12, atol=1e-12):
            break
        centers = moved
    else:
        raise RuntimeError(f"no stable partition after {MAX_PASSES} passes")

    @F.arrow_udf(T.IntegerType())
    def cluster(features: pa.Array) -> pa.Array:
        return pa.array(_nearest(_matrix(features), centers)[0])

    out = materialize(vectors.select("item_id", cluster("features").alias("cluster")))
    vectors.unpersist()
    return out, centers.tolist()


def kmeans_assign(item_features: DataFrame, k: int = K, max_iter: int = MAX_ITER, seed: int = SEED,
                  include_id: bool = False) -> DataFrame:
    """``(item_id, cluster)`` for every valid item vector.

    ``include_id`` prepends the item id to each vector, so that ids take part
    in the distances; by default the id is not a feature.
    """
    valid = vector_checks(item_features).where("valid")
    if include_id:
        valid = valid.withColumn("features", F.concat(F.array(F.col("item_id").cast("double")), "features"))
    assigned, _ = stable_kmeans(valid, k, max_iter, seed)
    return assigned


def cluster_report(item_features: DataFrame, movies: DataFrame, k: int = K, per_cluster: int = 5,
                   seed: int = SEED, include_id: bool = False) -> DataFrame:
    """Up to ``per_cluster`` titled items of each cluster: the lowest ids among those with a movie row."""
    titled = kmeans_assign(item_features, k, seed=seed, include_id=include_id).join(movies.select("item_id", "title", "genres"), "item_id")
    return (first_n_per_group(titled, ["cluster"], [F.col("item_id")], per_cluster)
            .select("cluster", "item_id", "title", "genres"))


def cluster_report_with_ids(item_features: DataFrame, movies: DataFrame, k: int = K, per_cluster: int = 5,
                            seed: int = SEED) -> DataFrame:
    """One row for each cluster of vectors that begin with the item id: its centre, size and first titled members."""
    valid = vector_checks(item_features).where(F.col("valid") & F.forall("features", lambda x: F.abs(x) < float("inf")))
    vectors = valid.withColumn("features", F.concat(F.array(F.col("item_id").cast("double")), "features"))
    assigned, centers = stable_kmeans(vectors, k, seed=seed)
    titled = assigned.join(movies.select("item_id", "title", "genres"), "item_id")
    members = (first_n_per_group(titled, ["cluster"], [F.col("item_id")], per_cluster).groupBy("cluster")
               .agg(F.array_sort(F.collect_list(F.struct("item_id", "title", "genres"))).alias("members")))
    centre = F.get(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers]), F.col("cluster"))
    return (assigned.groupBy("cluster").agg(F.count("*").alias("size")).join(members, "cluster", "left")
            .select("cluster", centre.alias("centre"), "size",
                    F.coalesce("members", F.array().cast(members.schema["members"].dataType)).alias("members")))


def run_cluster_report_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_report_with_ids(tables.load(spark, folder, "item_features"), tables.load(spark, folder, "movies"))


def run_valid_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return valid_item_vectors(tables.load(spark, folder, "item_features"))


def run_kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every item; the log says how many vectors of the wrong length were set aside."""
    item_features = tables.load(spark, folder, "item_features")
    report = vector_report(item_features).first()
    log.info("%d item vectors clustered, %d set aside", report["valid"], report["set_aside"])
    return kmeans_assign(item_features)


def run_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_report(tables.load(spark, folder, "item_features"), tables.load(spark, folder, "movies"))


VALID_ITEM_VECTORS_SQL = """
SELECT item_id, CAST(len(features) AS INTEGER) AS n_values,
       coalesce(len(features) = 24 AND len(list_filter(features, lambda x: x IS NULL)) = 0, false) AS valid
FROM item_features"""
