"""Near-duplicate documents, found by an LSH forest over minhash signatures.

A document is the set of its distinct shingles, runs of ``words`` words with
A-Z in lower case; fewer words count as one shingle, and a text without words has none and is
linked with nothing.  Two documents are linked if their sets' similarity,
intersection by union, reaches the threshold; linked ones share a component.

Equal sets are folded into one node first, so thousands of copies cost one row.
Each tree of the forest sorts all signatures from another component on.  Where
nodes are crowded, neighbours in the sorted order share long prefixes; where
they are sparse, ``MIN_DEPTH`` components are enough, so the depth suits each
region.  Neighbours are candidates.  In a second round every node is compared
with the best-linked node of the regions that it shares with other components,
which ties loose copies to the text that they were made from.  These candidates
are confirmed on the full sets.

That can leave links untested where more nodes share a region than are neighbours.
The nodes of regions that still hold several components are therefore joined
exactly: sets that are similar enough share one of their rarest shingles.  So
texts that only have a template in common, which is frequent, don't meet.

An id with several texts stands for all of them.  Repeated rows are all returned,
with one result.  A row without an id gets its text's component but is never kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import connected_components
from tessera.llm.shingles import SHINGLE_WORDS, shingle_sets, signature
from tessera.llm.tables import load
from tessera.llm.workers import prepare_workers
from tessera.operators.joins import broadcast_if_small
from tessera.operators.lineage import materialize
from tessera.session import fresh_path

SIGNATURE = 128
TREES = 32
# Components of a tree's sort key, and those that neighbours must share.
DEPTH, MIN_DEPTH = 10, 3
# Neighbours after each node that become its candidates.
REACH = 2
# A pair is dropped early if its signatures agree less than the threshold by this much: over eight standard deviations.
SLACK = 0.3
# Shingles whose frequency is known when the rarest of a set are picked.
COMMON = 100_000

FACTORS = np.random.default_rng(7).integers(1, 2 ** 32, SIGNATURE, np.uint32) | np.uint32(1)


PROFILE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("content", T.BinaryType()),
                        T.StructField("signature", T.BinaryType())])


@F.arrow_udf(PROFILE)
def profile(texts: pa.Array, words: pa.Array) -> pa.Array:
    """A text's number of shingles, a digest of its set, and the set's signature; nulls for an empty set."""
    sizes, contents, signatures = [], [], []
    for shingles in shingle_sets(texts.to_pylist(), words[0].as_py() if len(words) else SHINGLE_WORDS):
        sizes.append(len(shingles))
        contents.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
        signatures.append(signature(shingles, FACTORS).tobytes() if len(shingles) else None)
    columns = [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(signatures, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "content", "signature"])


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingles_of(texts: pa.Array, words: pa.Array) -> pa.Array:
    return pa.array([s.view(np.int64) for s in shingle_sets(texts.to_pylist(), words[0].as_py() if len(words) else SHINGLE_WORDS)], pa.list_(pa.int64()))


@F.arrow_udf(T.DoubleType())
def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of equal components of two signatures."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, SIGNATURE) for x in (left, right))
    return pa.array((a == b).mean(axis=1))


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes close to each other in a sorted part of the forest that share the start of their keys."""
    tail: tuple[np.ndarray, np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint16).reshape(-1, DEPTH + 1)
        nodes = batch.column("node").to_numpy()
        if tail:
            keys, nodes = np.concatenate([tail[0], keys]), np.concatenate([tail[1], nodes])
        old = len(keys) - batch.num_rows
        for step in range(1, REACH + 1):
            begin = max(0, old - step)  # pairs within the tail were made with the last batch
            near = (keys[begin:-step, :MIN_DEPTH + 1] == keys[begin + step:, :MIN_DEPTH + 1]).all(axis=1)
            a, b = nodes[begin:-step][near], nodes[begin + step:][near]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        tail = keys[-REACH:], nodes[-REACH:]


def forest(nodes: DataFrame) -> DataFrame:
    """Each node once for every tree: its ``key`` is the tree's number and the signature from another component on."""
    twice = F.concat("signature", "signature")
    step = SIGNATURE // TREES
    keys = [F.concat(F.lit(tree.to_bytes(2, "big")), F.substring(twice, 1 + 2 * step * tree, 2 * DEPTH)) for tree in range(TREES)]
    return nodes.select("node", F.explode(F.array(*keys)).alias("key"))


def forest_candidates(nodes: DataFrame) -> DataFrame:
    """Neighbours in the sorted orders.

    The sorted rows are cut into ranges of any size, even within a crowded
    region.  A cut hides one neighbourhood of one order; the others cover it.
    """
    ordered = forest(nodes).repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(neighbours, "a long, b long").distinct()


def regions(nodes: DataFrame) -> DataFrame:
    """Each node with its ``region`` of every tree: the nodes whose keys start alike."""
    return forest(nodes).select("node", F.xxhash64(F.substring("key", 1, 2 + 2 * MIN_DEPTH)).alias("region"))


def centre_candidates(nodes: DataFrame, links: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes with the best-linked node of each of their regions, if that is in another component."""
    members = regions(nodes)
    degrees = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("node")).count()
    centres = (members.join(broadcast_if_small(degrees), "node").groupBy("region").agg(F.max(F.struct("count", F.col("node").alias("centre"))).alias("best"))
               .select("region", "best.centre"))
    pairs = members.join(centres, "region").where("node != centre").select("node", "centre").distinct()
    own, other = components.toDF("node", "own"), components.toDF("centre", "other")
    return (pairs.join(own, "node", "left").join(other, "centre", "left")
            .where(F.coalesce("own", "node") != F.coalesce("other", "centre"))
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; ``docs`` has each node's text."""
    signatures = nodes.select("node", "signature")
    left, right = signatures.toDF("a", "left"), signatures.toDF("b", "right")
    likely = materialize(pairs.join(left, "a").join(right, "b")
                         .where(agreement(F.col("left"), F.col("right")) >= percent / 100 - SLACK).select("a", "b"))
    wanted = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
    sets = docs.join(broadcast_if_small(wanted), "node", "left_semi").select("node", shingles_of(F.col("text"), F.lit(words)).alias("shingles"))
    both = likely.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return materialize(both.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared)).select("a", "b").distinct())


def crowded_nodes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes in regions that hold several components and more nodes than are neighbours."""
    members = regions(nodes).join(broadcast_if_small(components), "node", "left").withColumn("component", F.coalesce("component", "node"))
    crowded = (members.groupBy("region").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where((F.col("size") > REACH + 1) & (F.col("low") < F.col("high"))).select("region"))
    return members.join(broadcast_if_small(materialize(crowded)), "region", "left_semi").select("node", "component").distinct()


def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several sets of a batch share, and how many do."""
    for batch in batches:
        shingles, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingles[n > 1]), pa.array(n[n > 1])], ["shingle", "n"])


def rare_ends(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as another set must share one of to be linked with it.

    ``place`` counts the rarer ones.  The first ``short`` ones are enough if the set is the smaller of two.
    The order is the same for all sets, so it costs time but no link if the shared shingles are not quite the rarest.
    """
    common = (sets.select("shingles").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow())
    shingles = common["shingle"].to_numpy()
    by_value = np.argsort(shingles)
    shingles, ranks = shingles[by_value], len(shingles) - by_value

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, component, values in zip(*(batch.column(c) for c in ("node", "component", "shingles"))):
                values = values.values.to_numpy()
                n = len(values)
                at = np.minimum(np.searchsorted(shingles, values), max(0, len(shingles) - 1))
                rank = np.where(shingles[at] == values, ranks[at], 0) if len(shingles) else np.zeros(n)
                place = np.arange(n - -(-percent * n // 100) + 1)
                first = values[np.lexsort((values, rank))[place]]
                short = place <= n - -(-2 * percent * n // (100 + percent))
                same = (pa.array(np.full(len(place), v.as_py(), np.int64)) for v in (node, component))
                yield pa.RecordBatch.from_arrays([pa.array(first), *same, pa.array(np.full(len(place), n)), pa.array(place), pa.array(short)],
                                                 ["shingle", "node", "component", "size", "place", "short"])

    return sets.mapInArrow(cut, "shingle long, node long, component long, size long, place long, short boolean")


def remaining_candidates(members: DataFrame, docs: DataFrame, percent: int, words: int) -> DataFrame:
    """All pairs of crowded nodes in different components that can still be linked.

    Linked sets share one of their rarest shingles, and what follows it is long enough for the rest of what they must share.
    """
    sets = materialize(docs.join(broadcast_if_small(members.select("node")), "node", "left_semi").dropDuplicates(["node"])
                       .select("node", shingles_of(F.col("text"), F.lit(words)).alias("shingles")).where(F.size("shingles") > 0)
                       .join(broadcast_if_small(members), "node"))
    ends = materialize(rare_ends(sets, percent))
    left, right = (ends.select("shingle", *(F.col(c).alias(f"{side}_{c}") for c in ends.columns[1:])) for side in "ab")
    larger = (F.col("a_size") > F.col("b_size")) | (F.col("a_size") == F.col("b_size")) & (F.col("a_node") < F.col("b_node"))
    follow = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    possible = (100 + percent) * follow >= percent * (F.col("a_size") + F.col("b_size"))
    return (left.join(right.where("b_short"), "shingle").where((F.col("a_component") != F.col("b_component")) & larger & possible)
            .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable) and ``kept`` (it is that key)."""
    spark = docs.sparkSession
    prepare_workers(spark)
    docs = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    path = fresh_path(spark, "text-profiles")
    docs.select("node", profile("text", F.lit(words)).alias("p")).select("node", "p.*").write.parquet(path)
    rows = spark.read.parquet(path)
    nodes = (rows.where("node is not null and content is not null").groupBy("content", "signature").agg(F.min("node").alias("node")))
    links = confirmed(forest_candidates(nodes), nodes, docs, percent, words)
    components = connected_components(links)
    more = confirmed(centre_candidates(nodes, links, components), nodes, docs, percent, words)
    components = connected_components(components.toDF("a", "b").union(more))
    members = materialize(crowded_nodes(nodes, components))
    rest = confirmed(remaining_candidates(members, docs, percent, words), nodes, docs, percent, words)
    components = connected_components(components.toDF("a", "b").union(rest))
    return label(rows, nodes, components).withColumnRenamed("node", key)


def label(rows: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    owners = nodes.select("content", F.col("node").alias("owner")).join(components.toDF("owner", "component"), "owner", "left")
    found = rows.join(owners, "content", "left")
    component = F.coalesce("component", "owner", "node")
    return found.select("node", "n_shingles", component.alias("component_id"), F.coalesce(F.col("node") == component, F.lit(False)).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by shingles of four words."""
    return near_duplicates(load(spark, folder, "documents"), words=4)
