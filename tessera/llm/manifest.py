"""Merkle manifests of tables: a digest for every row, and the proof that ties it to one root.

Rows are the leaves of one tree for each group, in the order of their key, and the
groups' roots are the leaves of the tree above them.  Three neighbouring nodes at
a time become the digest of their joined digests, until one is left.

Every node carries the interval of leaf ranks that it covers.  Trees are built
from level to level, and each level is written to the shared checkpoint folder.
From the root down, nodes then join the parent whose interval contains theirs,
in buckets of the parents' width.  What is left of the parent's interval without
their own are their siblings, on the left and on the right.

Ranks come from ranges of sorted rows, so no group, however large, is sorted or
numbered in one task.  A null value counts as ``-`` and a null group comes first.
Rows with equal keys are ordered by their digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lineage import materialize

FANOUT = 3

PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: of every value its number of UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda below, level: digest(level["before"], below, level["after"]))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings, from the leaf's level to the root's, each level from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their rank within their ``tree`` as ``low`` and ``high``, and the tree's number of ``leaves``.

    Sorted ranges are numbered one by one, and each begins where the tree's earlier ones end.
    """
    ranges = materialize(leaves.repartitionByRange("tree", "key", "digest").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("range")
    sizes = (ranges.groupBy("tree", "range").agg(F.count("*").alias("size"))
             .select("tree", "range", (F.sum("size").over(earlier) - F.col("size")).alias("begin"),
                     F.sum("size").over(Window.partitionBy("tree")).alias("leaves")))
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "digest")) - 1
    rank = F.col("begin") + F.col("place")
    return (ranges.withColumn("place", place).join(sizes, ["tree", "range"])
            .withColumn("low", rank).withColumn("high", rank).drop("begin", "place", "range"))


def covers_all(level: int) -> Column:
    """Whether nodes of ``level`` are the root of their tree."""
    return F.col("leaves") <= FANOUT ** level


def bucket(level: int) -> Column:
    """The place of a node's interval among those of ``level``."""
    return F.floor(F.col("low") / FANOUT ** level).alias("bucket")


def build(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of each level above ranked ``leaves``, with their ``children``."""
    levels, nodes = [], leaves
    deepest = leaves.agg(F.max("leaves")).first()[0] or 0
    for level in count(1):
        if FANOUT ** (level - 1) >= deepest:
            return levels
        runs = (nodes.where(~covers_all(level - 1)).groupBy("tree", "leaves", bucket(level))
                .agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children")))
        nodes = materialize(runs.select("tree", "leaves", F.col("children")[0]["low"].alias("low"), F.array_max("children.high").alias("high"),
                                    digest(F.array_join("children.digest", "")).alias("digest"), "children"))
        levels.append(nodes)


def roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The ``digest`` of each tree's root."""
    found = leaves.where(covers_all(0)).select("tree", "digest")
    for level, nodes in enumerate(levels, 1):
        found = found.union(nodes.where(covers_all(level) & ~covers_all(level - 1)).select("tree", "digest"))
    return found


def attached(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with the ``path`` from them to the root of their tree and on to the one above it.

    ``above`` has each tree's ``path`` from its root on, and columns that all its leaves get.
    """
    gained = [c for c in above.columns if c not in ("tree", "path")]
    tops = materialize(above.join(leaves.where("low = 0").select("tree", "leaves"), "tree"))
    parents = None
    for level, nodes in reversed([*enumerate([leaves, *levels])]):
        # The root of a tree has nothing above it but the path that its tree begins with.
        over = (tops.where(covers_all(level) & (~covers_all(level - 1) if level else F.lit(True)))
                .select("tree", F.lit(0).cast("long").alias("bucket"), F.lit(None).cast("array<struct<low: long, high: long, digest: string>>").alias("children"),
                        F.lit(0).cast("long").alias("from"), (F.col("leaves") - 1).alias("to"), "path", *gained))
        if parents is not None:
            over = over.union(parents.select("tree", bucket(level + 1), "children", "low", "high", "path", *gained))
        inside = (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to"))
        joined = nodes.drop("path").withColumnRenamed("children", "own").withColumn("bucket", bucket(level + 1)).join(over, ["tree", "bucket"]).where(inside)
        siblings = F.struct(F.array_join(F.filter("children", lambda c: c["high"] < F.col("low"))["digest"], "").alias("before"),
                            F.array_join(F.filter("children", lambda c: c["low"] > F.col("high"))["digest"], "").alias("after"))
        path = F.when(F.col("children").isNull(), F.col("path")).otherwise(F.concat(F.array(siblings), "path"))
        parents = joined.withColumn("path", path).drop("bucket", "children", "from", "to").withColumnRenamed("own", "children")
    return parents


def manifest(rows: DataFrame, values: Sequence[str], key: str, group: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's ``key`` with its ``leaf``, the group's ``subroot``, the ``root``, and the ``path`` of siblings.

    ``values`` are the columns that the leaf covers; those in ``keep`` are returned unchanged.
    """
    kept = F.struct(F.lit(0).alias("none"), *keep).alias("kept")
    leaves = ranked(rows.select(F.struct(F.col(group).isNotNull().alias("known"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name")).alias("tree"),
                                F.col(key).alias("key"), row_digest(*map(F.col, values)).alias("digest"), kept))
    leaves = materialize(leaves)
    levels = build(leaves)
    groups = materialize(ranked(roots(leaves, levels).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest")))
    upper = build(groups)
    top = roots(groups, upper).select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = attached(groups, upper, top).select(F.col("key").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    found = attached(leaves, levels, above)
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", *(F.col("kept")[c].alias(c) for c in keep))
