"""Stable placement of rows into weighted shards by a hierarchical hash tree.

A tree has regions, racks and shards.  At each level every child makes a
weighted hash draw for the row's key and the smallest draw wins, so a child gets
rows in proportion to its weight, and a change of weights moves rows only into
or out of the subtrees whose weights change.  A grown tree gets its new shard in
a region of its own: rows then move only into that shard.

Equal keys always share a shard, null keys too.  Slots number the rows of a
shard from 0 without gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import load

# Rows that one task numbers.
SLOT_BLOCK_ROWS = 50_000


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def balanced_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """Equal shards, filled into racks and regions of the given sizes."""
    return [Shard(i // (per_rack * racks), i // per_rack, i) for i in range(shards)]


def grown_tree(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region and rack of its own."""
    after = [max(values) + 1 for values in zip(*((s.region, s.rack, s.shard) for s in tree))]
    return [*tree, Shard(*after, weight)]


def draw(key: Column, level: str, child: int, weight: float) -> Column:
    """An exponential draw with the given rate, fixed by the key and the child."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + 0.5) / float(2 ** 53)
    return -F.log(uniform) / weight


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of a key: the winner of the draws at each level, from region to shard."""
    def descend(leaves: list[Shard], levels: list[str]) -> Column:
        if not levels:
            return F.lit(leaves[0].shard)
        level, children = levels[0], {}
        for leaf in leaves:
            children.setdefault(getattr(leaf, level), []).append(leaf)
        below = {child: descend(own, levels[1:]) for child, own in children.items()}
        if len(below) == 1:
            return next(iter(below.values()))
        draws = [F.struct(draw(key, level, child, sum(s.weight for s in own)).alias("draw"), below[child].alias("shard"))
                 for child, own in children.items()]
        return F.least(*draws)["shard"]

    return descend([s for s in tree if s.weight > 0], ["region", "rack", "shard"])


def shard_rows(rows: DataFrame, tree: list[Shard], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, text ``size`` and checksum, ``shard``, ``slot`` in it, and ``grown_shard`` with one more shard.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    Slots come from blocks of keys, numbered side by side and shifted by the
    counts of the blocks before them, so no task sees a whole shard.
    """
    blocks = rows.count() // (SLOT_BLOCK_ROWS * len(tree)) + 1
    block = F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(blocks))
    content = F.coalesce(F.col(text), F.lit(""))
    placed = rows.select(
        F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
        place(F.col(key), tree).alias("shard"), block.alias("block"), place(F.col(key), grown_tree(tree)).alias("grown_shard"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.select(place(F.col(key), tree).alias("shard"), block.alias("block")).groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "block").orderBy(key)
    return (placed.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "block"])
            .select(key, "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))


def run_document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in equal shards, placed by document id alone."""
    rows = shard_rows(load(spark, folder, "documents"), balanced_tree(shards))
    return rows.withColumn("law", F.lit("key"))
