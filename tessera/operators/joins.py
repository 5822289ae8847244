"""Joins whose broadcast side is size-checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a dimension side is broadcast to every task.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs on the (small) side itself; above the bound the side is
    left to a shuffle join, which AQE may still turn into a broadcast once
    the real size is known.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str] | str,
              max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df``; each row kept once."""
    on = [on] if isinstance(on, str) else list(on)
    ids = keys_df.select(*on).distinct()
    return df.join(broadcast_if_small(ids, max_broadcast_rows), on, "left_semi")
