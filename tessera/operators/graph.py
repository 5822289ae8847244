"""Friend graph operators: clean edges, pairs and mutual-friend counts.

The friend set of a user is the union of the ids on all of the user's
adjacency lines, without the user's own id.  An edge ``(user_id, friend_id)``
is one member of such a set, so a user has a list exactly when it has an
outgoing edge.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import canonical_pair
from tessera.operators.joins import broadcast_if_small
from tessera.operators.lineage import materialize
from tessera.session import ship_package

# Entries of a friend list above which it isn't read as a whole for every pair.
LONG_LIST = 2000
# Pairs that look their entries up in such a list together.
GROUP_PAIRS = 10_000


def friend_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct directed edges ``(user_id, friend_id)`` without self-loops or nulls."""
    return (
        adjacency.select("user_id", F.explode("friends").alias("friend_id"))
        .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
        .distinct()
    )


def friend_copies(adjacency: DataFrame) -> DataFrame:
    """Edges as :func:`friend_edges` gives, with the ``copies`` of the friend in the user's list.

    Repeated lines of a user hold the same list and count once.
    """
    lists = adjacency.groupBy("user_id").agg(F.max("friends").alias("friends"))
    return (lists.select("user_id", F.explode("friends").alias("friend_id"))
            .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
            .groupBy("user_id", "friend_id").agg(F.count("*").alias("copies")))


def friend_sets(adjacency: DataFrame) -> DataFrame:
    """One row per user with a non-empty set: ``(user_id, friends sorted, friend_count)``.

    One shuffle on ``user_id``; ``collect_set`` merges repeats on the map side.
    """
    return (
        adjacency.select("user_id", F.explode("friends").alias("friend_id"))
        .where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))
        .select("user_id", "friends", F.size("friends").cast("bigint").alias("friend_count"))
    )


def friendship_pairs(edges: DataFrame) -> DataFrame:
    """Every distinct unordered pair with ``listed_by`` 1 or 2 (one or both sides list it)."""
    a, b = canonical_pair("user_id", "friend_id")
    return (
        edges.groupBy(a.alias("user_a"), b.alias("user_b"))
        .agg(F.count("*").cast("int").alias("listed_by"))
    )


def _sizes(edges: DataFrame) -> DataFrame:
    """``user_id`` and ``deg`` of everyone with a list: its length."""
    return edges.groupBy("user_id").agg(F.count("*").alias("deg"))


def _groups(edges: DataFrame, long: DataFrame, group_pairs: int) -> DataFrame:
    """``dst`` and ``groups``: in how many groups the pairs of each user in ``long`` are, by the most pairs they can be in."""
    listed = (edges.join(broadcast_if_small(long.select(F.col("user_id").alias("friend_id"))), "friend_id", "left_semi")
              .groupBy(F.col("friend_id").alias("user_id")).agg(F.count("*").alias("listers")))
    pairs = F.col("deg") + F.coalesce("listers", F.lit(0))
    return long.join(listed, "user_id", "left").select(F.col("user_id").alias("dst"), F.ceil(pairs / group_pairs).alias("groups"))


def _listing_ends(edges: DataFrame) -> DataFrame:
    """Every pair once, with ``a_lists`` and ``b_lists``: whether that end lists the other.  Repeated edges change nothing."""
    a, b = canonical_pair("user_id", "friend_id")
    return (edges.groupBy(a.alias("user_a"), b.alias("user_b"))
            .agg(F.bool_or(F.col("user_id") < F.col("friend_id")).alias("a_lists"), F.bool_or(F.col("user_id") > F.col("friend_id")).alias("b_lists")))


def _listed_pairs(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every pair with a list at both ends, as ``src``, the end with the smaller degree, and ``dst``.

    ``sizes`` holds the degree ``deg`` of everyone with a list, and ``reach`` is that of ``dst``.
    """
    deg_a = sizes.select(F.col("user_id").alias("user_a"), F.col("deg").alias("deg_a"))
    deg_b = sizes.select(F.col("user_id").alias("user_b"), F.col("deg").alias("deg_b"))
    pairs = pairs.select("user_a", "user_b").join(deg_a, "user_a").join(deg_b, "user_b")
    a_drives = F.col("deg_a") <= F.col("deg_b")
    return pairs.select(
        F.when(a_drives, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
        F.when(a_drives, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"),
        F.greatest("deg_a", "deg_b").alias("reach"),
    )


def _look_up(pairs: pa.Table, lists: pa.Table) -> pa.Table:
    """``src``, ``dst`` and ``hit`` for every entry of a pair's ``short`` list in the one long list; null where there is none."""
    short = pairs["short"].combine_chunks()
    entries, owner = short.flatten(), np.repeat(np.arange(len(pairs)), pc.list_value_length(short).to_numpy(zero_copy_only=False))
    found = np.flatnonzero(pc.is_in(entries, value_set=lists["list"].combine_chunks().flatten()).to_numpy(zero_copy_only=False))
    missed = np.setdiff1d(np.arange(len(pairs)), owner[found])
    rows = pa.array(np.concatenate([owner[found], missed]))
    hits = pa.concat_arrays([entries.take(pa.array(found)), pa.nulls(len(missed), entries.type)])
    return pa.table([pairs["src"].take(rows), pairs["dst"].take(rows), hits], ["src", "dst", "hit"])


def _shared_friends(edges: DataFrame, result: Callable[[Column], Column], merged: Callable[[Column], Column],
                    entry: Column | None = None, long_list: int = LONG_LIST, group_pairs: int = GROUP_PAIRS) -> DataFrame:
    """``user_a``, ``user_b`` and ``shared``: the ``result`` of the array of entries in both users' lists.

    The smaller list travels to the larger one as an array, so a pair is one row in every shuffle.  A list of more than
    ``long_list`` entries isn't read once per pair: up to about ``group_pairs`` of its pairs look their entries up in it
    together, and ``merged`` puts the found ones of a pair together.  Entries are numbers or text.

    One shuffle of the edges gives both the distinct pairs and the distinct edges.  Pairs with short and with long lists
    take different ways, so the pairs are stored and not worked out for each.
    """
    ship_package(edges.sparkSession)
    ends = materialize(_listing_ends(edges))
    if entry is None:
        edges = (ends.where("a_lists").select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"))
                 .union(ends.where("b_lists").select("user_b", "user_a")))
    else:
        edges = materialize(edges)
    entries = edges.select("user_id", (F.col("friend_id") if entry is None else entry).alias("entry"))
    sizes = materialize(_sizes(edges))
    pairs = materialize(_listed_pairs(ends, sizes))
    lists = entries.groupBy("user_id").agg(F.collect_list("entry").alias("list"))
    sent = pairs.join(lists.select(F.col("user_id").alias("src"), F.col("list").alias("short")), "src")
    a, b = canonical_pair("src", "dst")
    keys = [a.alias("user_a"), b.alias("user_b")]
    near = (sent.where(F.col("reach") <= long_list)
            .join(lists.where(F.size("list") <= long_list).select(F.col("user_id").alias("dst"), "list"), "dst")
            .select(*keys, result(F.array_intersect("list", "short")).alias("shared")))
    groups = materialize(_groups(edges, sizes.where(F.col("deg") > long_list), group_pairs))
    far = sent.where(F.col("reach") > long_list).join(groups, "dst")
    asked = far.select("src", "dst", "short", F.pmod(F.xxhash64("src"), "groups").alias("group"))
    long_lists = (entries.withColumnRenamed("user_id", "dst").join(broadcast_if_small(groups), "dst")
                  .groupBy("dst", "groups").agg(F.collect_list("entry").alias("list"))
                  .select("dst", "list", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("group")))
    schema = T.StructType([far.schema["src"], far.schema["dst"], T.StructField("hit", entries.schema["entry"].dataType)])
    looked_up = asked.groupBy("dst", "group").cogroup(long_lists.groupBy("dst", "group")).applyInArrow(_look_up, schema)
    return near.union(looked_up.groupBy(*keys).agg(merged(F.col("hit")).alias("shared")))


def mutual_friend_lists(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_friends)``: the shared friends of every pair, ascending.

    A list is at most the smaller endpoint's set, so no group outgrows one
    user's degree.
    """
    found = _shared_friends(edges, F.array_sort, lambda hit: F.array_sort(F.collect_list(hit)))
    return found.withColumnRenamed("shared", "mutual_friends")


def _counts(edges: DataFrame, entry: Column | None = None) -> DataFrame:
    found = _shared_friends(edges, lambda both: F.size(both).cast("bigint"), F.count, entry)
    return found.withColumnRenamed("shared", "mutual_count")


def mutual_friend_counts(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` for every pair with a list at both ends.

    For each pair the list of the endpoint with the smaller degree is compared
    with the other's.  A hot user listed by many others therefore never has its
    own large set copied once per pair, and no pair of friends-of-a-user is enumerated.
    """
    return _counts(edges)


def mutual_friend_counts_multiset(edges: DataFrame) -> DataFrame:
    """As :func:`mutual_friend_counts`, but an id in both lists counts as often as both repeat it.

    The copies of a friend are numbered, so that lists share as many of them as both have.
    """
    numbered = edges.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return _counts(numbered, F.concat_ws(":", "friend_id", "copy"))
