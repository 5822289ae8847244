"""Explicit schemas of the input tables and a loader for a folder of them.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Reading with a
declared schema keeps column types fixed whatever the files carry, and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "friend_lists": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("friends", T.ArrayType(T.LongType())),
    ]),
    "merged_friend_lists": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("friends", T.ArrayType(T.LongType())),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "user_profiles": T.StructType([
        T.StructField(name, T.LongType() if name == "user_id" else T.StringType())
        for name in ("user_id", "first_name", "last_name", "address", "city", "state", "zipcode",
                     "country", "username", "date_of_birth")
    ]),
    "businesses": T.StructType([
        T.StructField("business_id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("categories", T.StringType()),
    ]),
    "reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]),
    "movies": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "item_features": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]),
    "contact_activity": T.StructType([
        T.StructField("contact_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "event_weights": T.StructType([
        T.StructField("event", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]),
    "tool_conversations": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("tool_calls", T.ArrayType(T.StructType([
            T.StructField(name, T.StringType()) for name in ("id", "name", "arguments")]))),
        T.StructField("tool_call_id", T.StringType()),
    ]),
    "labeled_samples": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("sample", T.StringType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("class_name", T.StringType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_glob(folder: str, name: str) -> str:
    """A path a file stream can watch for table ``name``: its file or its part files."""
    return table_path(folder, name) + "*"


def register_views(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Register each table of ``folder`` as a temporary view so it can be queried with ``spark.sql``."""
    registered = []
    for name in names or list(SCHEMAS):
        try:
            load(spark, folder, name).createOrReplaceTempView(name)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            continue
        registered.append(name)
    return registered
