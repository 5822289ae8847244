"""Approximate nearest neighbours by cosine, through a kd-tree over random projections.

Unit vectors are multiplied with a few random normal vectors.  For two vectors at
distance d, the squared distance of their projections divided by d squared follows
a chi-square distribution.  So once the next nearest projection is so far away that
a vector closer than the neighbours found so far would almost surely have shown up,
the search can stop.

The leaves of the kd-tree, fitted on a bounded sample, are the groups that Spark
deals out; every vector is indexed.  A query first searches its own leaf, nearest
projections first.  The distance found there tells which other leaves the stopping
test can't rule out, and it searches these too.  Leaves with more rows than one task
should hold, such as thousands of equal vectors, are split into pieces.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part, nor do rows without an id.  A repeated id counts
once, with its best vector.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import load
from tessera.llm.workers import prepare_workers
from tessera.operators.lineage import materialize

PROJECTIONS = 8
# How surely the stopping test finds any one nearer vector.
CERTAINTY = 0.97
LEAF_ROWS = 4000
# Queries that meet a leaf in one task; more are searched for in blocks.
QUERY_ROWS = 20_000
SAMPLE_ROWS = 50_000
# Vectors compared at a time for each query.
STEP = 64


def chi_square_cdf(x: float, freedom: int = PROJECTIONS) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    return 1 - exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(freedom // 2))


def stopping_ratio(certainty: float) -> float:
    """The ratio of squared distances, projected by true, that is exceeded with probability 1 - ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle) < certainty else (low, middle)
    return high


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def project(vectors: np.ndarray) -> np.ndarray:
    """Projections of unit vectors, the same in every task."""
    return unit(vectors) @ np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTIONS))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


class KdTree:
    """Splits space at medians of the widest dimension into ``leaves`` boxes."""

    def __init__(self, points: np.ndarray, leaves: int):
        self.splits: list[tuple[int, float, int, int]] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        edge = np.full(PROJECTIONS, np.inf)
        self.root = self.build(points, leaves, -edge, edge)

    def build(self, points: np.ndarray, leaves: int, low: np.ndarray, high: np.ndarray) -> int:
        """Number of a node; leaves are numbered -1, -2 and so on."""
        widest = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
        middle = float(np.median(points[:, widest])) if len(points) else 0.0
        left = points[:, widest] <= middle
        if leaves < 2 or left.all():
            self.low.append(low)
            self.high.append(high)
            return -len(self.low)
        node = len(self.splits)
        self.splits.append((widest, middle, 0, 0))
        cut = np.arange(PROJECTIONS) == widest
        below = self.build(points[left], leaves // 2, low, np.where(cut, middle, high))
        above = self.build(points[~left], leaves - leaves // 2, np.where(cut, middle, low), high)
        self.splits[node] = (widest, middle, below, above)
        return node

    def leaf(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out = np.zeros(len(points), np.int64)
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if node < 0:
                out[rows] = -node - 1
            else:
                widest, middle, below, above = self.splits[node]
                left = points[rows, widest] <= middle
                waiting += [(below, rows[left]), (above, rows[~left])]
        return out

    def near(self, point: np.ndarray, radius: float) -> np.ndarray:
        """Leaves that come within a radius of a point."""
        gap = np.maximum(0, np.maximum(np.array(self.low) - point, point - np.array(self.high)))
        return np.flatnonzero((gap * gap).sum(axis=1) <= radius * radius)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int, ratio: float) -> list[tuple[int, int, float]]:
    """The ``k`` nearest vectors of each query: nearest projections are compared first, until the stopping test holds."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    norms, points, out = np.sqrt(np.einsum("nd,nd->n", vectors, vectors)), project(vectors), []
    for query, name, at in zip(queries, query_ids, project(queries)):
        gaps = np.einsum("np,np->n", points - at, points - at)
        by_gap = np.argsort(gaps, kind="stable")  # equal projections stay in the order of their ids
        by_gap = by_gap[ids[by_gap] != name]
        norm = np.sqrt(np.einsum("d,d->", query, query))
        best = np.zeros(0, np.int64)
        score = np.zeros(0)
        for i in range(0, len(by_gap), STEP):
            if len(best) == k and gaps[by_gap[i]] >= ratio * squared_distance(score[-1]):
                break
            rows = by_gap[i:i + STEP]
            best = np.concatenate([best, rows])
            score = np.concatenate([score, np.einsum("nd,d->n", vectors[rows], query) / (norms[rows] * norm)])
            keep = np.lexsort((ids[best], -score))[:k]
            best, score = best[keep], score[keep]
        out += [(int(name), int(i), float(s)) for i, s in zip(ids[best], score)]
    return out


def squared_distance(cosine: float) -> float:
    """Of two unit vectors; rounding errors of equal ones don't count."""
    return 0.0 if cosine > 1 - 1e-12 else 2 - 2 * cosine


FOUND = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.DoubleType())])


def search(visits: DataFrame, index: DataFrame, k: int, ratio: float) -> DataFrame:
    """The nearest vectors of each query in each piece of a leaf that it visits."""
    def search_piece(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        vectors, ids, found = matrix(group["vector"]), group["id"].to_numpy(), []
        if asks.any() and not asks.all():
            found = nearest(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k, ratio)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    both = visits.withColumn("asks", F.lit(True)).unionByName(index.withColumn("asks", F.lit(False)))
    return both.groupBy("leaf", "piece", "block").applyInArrow(search_piece, FOUND)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with their rank."""
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                       certainty: float = CERTAINTY) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest other rows of each row marked as a query."""
    prepare_workers(rows.sparkSession)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count_if("asks").alias("queries"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual.length)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * SAMPLE_ROWS / usual.n).select("vector").toArrow()
    tree, ratio = KdTree(project(matrix(sample["vector"])), usual.n // LEAF_ROWS + 1), stopping_ratio(certainty)

    @F.arrow_udf(T.LongType())
    def leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaf(project(matrix(vectors))))

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def others(vectors: pa.Array, leaves: pa.Array, scores: pa.Array) -> pa.Array:
        """Leaves besides the query's own that may hold a nearer vector; all of them while too few are known."""
        out = []
        for point, own, score in zip(project(matrix(vectors)), leaves.to_pylist(), scores.to_pylist()):
            near = tree.near(point, np.inf if score is None else np.sqrt(ratio * squared_distance(score)))
            out.append(near[near != own])
        return pa.array(out, pa.list_(pa.int64()))

    leaves = rows.withColumn("leaf", leaf("vector"))
    pieces = materialize(leaves.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_ROWS).alias("pieces")))
    blocks = usual.queries // QUERY_ROWS + 1
    index = (leaves.join(pieces, "leaf").withColumn("piece", F.pmod(F.xxhash64("id"), F.col("pieces")))
             .select("leaf", "piece", "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    queries = leaves.where("asks").dropDuplicates(["id"]).withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int"))

    def visit(asked: DataFrame) -> DataFrame:
        return (asked.join(pieces, "leaf").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
                .select("leaf", "piece", "block", "id", "vector"))

    first = materialize(best(search(visit(queries), index, k, ratio), k))
    farthest = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    rest = (queries.join(farthest, "id", "left").withColumn("leaf", F.explode(others("vector", "leaf", "score"))))
    second = search(visit(rest), index, k, ratio)
    return best(first.select("query_id", "vec_id", "score").union(second), k).select("query_id", "rank", "vec_id", "score")


def run_embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(load(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
