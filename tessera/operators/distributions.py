"""Comparing the distributions of two samples, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import broadcast_if_small
from tessera.operators.lineage import materialize

SAMPLES = ("train", "test")


def distribution_gaps(values: DataFrame) -> DataFrame:
    """``feature``, ``train_mean``, ``test_mean`` and ``distance`` from ``values (feature, sample, value)``.

    ``distance`` is the greatest difference between the samples' shares of values up to any number.
    Null and non-finite values are left out; what needs the values of a sample without any is null.

    Equal values are counted first.  The counts are then sorted over all tasks and summed up block by block, so a feature
    with very many different values is shared out as well.
    """
    # Adding 0.0 turns -0.0 into 0.0.
    number = F.when(F.abs("value") < float("inf"), F.col("value") + F.lit(0.0))
    counts = (values.select("feature", "sample", number.alias("value")).groupBy("feature", "value")
              .agg(*(F.count(F.when(F.col("sample") == s, F.col("value"))).alias(s) for s in SAMPLES)))
    sorted_counts = materialize(counts.repartitionByRange("feature", "value").withColumn("block", F.spark_partition_id()))
    sums = [F.sum(s).alias(f"{s}_sum") for s in SAMPLES] + [F.sum(F.col("value") * F.col(s)).alias(f"{s}_total") for s in SAMPLES]
    blocks = sorted_counts.groupBy("feature", "block").agg(*sums)
    earlier = Window.partitionBy("feature").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    blocks = blocks.select("feature", "block", *(F.coalesce(F.sum(f"{s}_sum").over(earlier), F.lit(0)).alias(f"{s}_before") for s in SAMPLES),
                           *(F.sum(f"{s}_{c}").over(whole).alias(f"{s}_{c}") for s in SAMPLES for c in ("sum", "total")))
    running = Window.partitionBy("feature", "block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = [(F.sum(s).over(running) + F.col(f"{s}_before")) / F.nullif(F.col(f"{s}_sum"), F.lit(0)) for s in SAMPLES]
    means = [F.first(F.col(f"{s}_total") / F.nullif(F.col(f"{s}_sum"), F.lit(0))).alias(f"{s}_mean") for s in SAMPLES]
    return (sorted_counts.join(broadcast_if_small(blocks), ["feature", "block"])
            .withColumn("gap", F.abs(shares[0] - shares[1])).groupBy("feature").agg(*means, F.max("gap").alias("distance")))
