"""Writers: delimited result lines, Parquet tables and keyed upserts.

A keyed table is a folder of versions, each holding the rows that one upsert
inserted or changed.  Its current content is, for every key, the row of the latest
version.  An upsert never touches earlier versions: if it is stopped half-way, the
others are whole, and writing the same version again replaces what it left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"


def write_lines(df: DataFrame, line: Column, path: str, *, single_file: bool = False,
                order_by: Sequence[Column | str] = (), mode: str = "errorifexists") -> None:
    """Write one text line per row.

    ``single_file`` gathers the rows into one part file, sorted by
    ``order_by``; use it only for results of bounded size such as top-k
    reports.  ``mode='overwrite'`` replaces an existing output folder; the
    default refuses to.
    """
    if single_file:
        df = df.repartition(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def saved(result: DataFrame, write: Callable[[DataFrame, str], None], path: str | None) -> DataFrame:
    """A job's result, also written by ``write`` where a path is given."""
    if path:
        write(result, path)
    return result


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions below ``path``."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [str(s.getPath().getName()) for s in fs.listStatus(hpath)]
    return sorted(int(n.removeprefix(f"{VERSION}=")) for n in names if n.startswith(f"{VERSION}="))


def upsert_table(updates: DataFrame, path: str, keys: Sequence[str], *, version: int | None = None,
                 combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Insert rows with new keys into the keyed table at ``path``; merge the rest.

    ``updates`` has one row for each key.  ``combine(existing, updates)``
    returns the merged rows, from the stored rows of the updated keys; by
    default an update replaces the stored row.  A caller that may repeat an
    upsert, such as a stream, gives its own increasing ``version`` numbers.
    """
    spark = updates.sparkSession
    known = _versions(spark, path)
    version = (known[-1] + 1 if known else 0) if version is None else version
    if combine and any(v < version for v in known):
        existing = read_keyed_table(spark, path, before=version)
        updates = combine(existing.join(updates.select(*keys), list(keys), "left_semi"), updates)
    marked = [F.col(c).alias(c, metadata={"key": True}) if c in keys else F.col(c) for c in updates.columns]
    updates.select(*marked).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSION}={version}")


def read_keyed_table(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The current rows of a keyed table, or those before a version."""
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.where(F.col(VERSION) < before)
    keys = [f.name for f in rows.schema if f.metadata.get("key")]
    values = [c for c in rows.columns if c not in (*keys, VERSION)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), VERSION).alias("latest"))
    return latest.select(*keys, "latest.*")
