"""Cutting lineage with tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import fresh_path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in the checkpoint folder, and return it read back.

    The result has no lineage, survives lost executors and takes no executor memory.
    """
    path = fresh_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
