"""Getting a session ready for operators that run Python over long texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.session import ship_package

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark's default, and a size at which a task's texts, as Arrow data and as Python strings, take little memory.
DEFAULT, SMALL = "67108864b", "8m"
# Settings of the C library and of Arrow by which workers return freed memory to the system at once.  Spark keeps
# workers for later tasks, and what idle ones hold would add up from stage to stage.
RETURN_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "2",
                 "MALLOC_MMAP_THRESHOLD_": str(1 << 20), "MALLOC_TRIM_THRESHOLD_": str(4 << 20)}


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors and keep the memory of its workers small.

    Texts are sent in small batches, and workers return what they free, unless the user set something else.
    """
    ship_package(spark)
    for name, value in RETURN_MEMORY.items():
        spark.sparkContext.environment.setdefault(name, value)
    if spark.conf.get(BATCH_BYTES) == DEFAULT:
        spark.conf.set(BATCH_BYTES, SMALL)
