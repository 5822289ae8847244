"""Reading the corpus tables, and drawing bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, through Spark's own reader."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def crc_mod(key: Column, n: int) -> Column:
    """``crc32`` of a key written as text, modulo ``n``; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % n


def labelled_sample(rows: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, picked by a hash of their key.

    One narrow scan counts the classes; the rows are then kept at each class's
    rate, so the sample is the same on every run and its size does not follow
    the table's.  Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0)
    rates = F.create_map(*(F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_class / n))))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return rows.where(draw < rates[F.col(label)])
