"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lineage import materialize


def digest(links: DataFrame) -> tuple:
    """A row count and checksum that tell whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def contracted(links: DataFrame) -> DataFrame:
    """One round over ``high`` and ``low`` of every link.

    Windows give each link its node's smallest neighbour, so a round needs no join: the many joins of small
    tables, each with a broadcast, would fill the driver's memory.  Links of a node that don't fit in memory are spilled.
    """
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
    smallest = F.least("node", F.min("other").over(Window.partitionBy("node")))
    larger = both.withColumn("smallest", smallest).where("other > node").select(F.col("other").alias("high"), F.col("smallest").alias("low"))
    smallest = larger.withColumn("smallest", F.min("low").over(Window.partitionBy("high")))
    return smallest.select(F.when(F.col("low") > F.col("smallest"), F.col("low")).otherwise(F.col("high")).alias("high"),
                           F.col("smallest").alias("low")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every linked node but the smallest ones.

    Each round ties the larger neighbours of every node, then its smaller ones,
    to the smallest of them.  The links never grow in number and end as stars,
    after a number of rounds that follows the logarithm of the longest chain.
    """
    ends = F.col(a), F.col(b)
    links = materialize(links.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low")).distinct())
    before = None
    while (now := digest(links)) != before:
        before = now
        links = materialize(contracted(links))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
