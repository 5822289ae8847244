from collections import Counter, defaultdict
from zlib import crc32

from pyspark.sql import functions as F

from tessera.llm.sharding import Shard, balanced_tree, place, shard_rows


def test_every_row_has_a_slot_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    placed = shard_rows(rows, balanced_tree(8)).collect()
    assert sorted(r.doc_id for r in placed) == list(range(20_000))
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
        assert r.size == 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(2200 < len(s) < 2800 for s in slots.values())
    assert 1900 < sum(r.grown_shard == 8 for r in placed) < 2550


def test_placement_follows_the_weights_and_keeps_to_changed_subtrees(spark):
    tree = [Shard(0, 0, 0), Shard(0, 0, 1), Shard(0, 1, 2, 2.0), Shard(1, 2, 3, 4.0)]
    heavier = [*tree[:2], Shard(0, 1, 2, 3.0), tree[3]]
    rows = spark.range(40_000).select(place(F.col("id"), tree).alias("a"), place(F.col("id"), heavier).alias("b")).collect()
    counts = Counter(r.a for r in rows)
    assert all(abs(counts[s.shard] / 40_000 - s.weight / 8) < 0.01 for s in tree)
    # Region 0 gained weight, so no row leaves it; within it, rows move only to the heavier rack.
    assert all(r.b in (r.a, 2) or r.a == 3 for r in rows)


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, ""), (None, "x"), (2, "y" * 300_000)], "doc_id long, text string")
    placed = shard_rows(rows, balanced_tree(8)).collect()
    assert len(placed) == 5
    assert sorted((r.size, r.text_crc32) for r in placed) == sorted(
        (len(t) + 1, crc32(t.encode())) for t in ("", "", "", "x", "y" * 300_000))
    assert len({(r.shard, r.slot) for r in placed}) == 5
    assert shard_rows(rows.limit(0), balanced_tree(8)).count() == 0
