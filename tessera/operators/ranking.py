"""Top-k with an explicit, tie-free rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order (break ties on ids) so that exactly
    ``min(k, rows)`` rows come back.  Spark plans ``orderBy().limit()`` as a
    per-partition top-k merged in one task, so only ``k`` rows per partition
    move; the numbering then runs over those ``k`` rows alone.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Up to ``n`` rows of each group, the first under ``order``.

    Written as ``row_number() <= n`` so that Spark inserts a partial
    group limit before the shuffle: a huge group moves only ``n`` rows per
    partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
