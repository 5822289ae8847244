"""Readers for the line-oriented inputs, each with an explicit schema.

Formats (one record per line, no header unless stated):

* adjacency:  ``user<TAB>f1,f2,...`` (the list may be missing)
* profiles:   ``id,first,last,address[,...]`` (first four fields, no quoting)
* businesses: ``id::address::categories``
* reviews:    ``review_id::user_id::business_id::stars``
* ratings:    ``user::item::rating[::...]`` (surplus fields ignored)
* items:      ``id::title::genres``
* item matrix: ``id v1 v2 ...`` (single spaces)
* contact events: ``id, event, score`` (comma, optional space)
* ARFF: ``@``-header, ``%`` comments, then ``x1,...,xn,class`` data lines

Numbers are cast strictly, so a malformed number fails the read instead of
turning silently into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a text path as one row ``(value)``."""
    return spark.read.text(path)


def _fields(line: Column, sep_regex: str) -> Column:
    return F.split(line, sep_regex, -1)


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id BIGINT, friends ARRAY<BIGINT>)``; a missing list is null."""
    parts = _fields(F.col("value"), "\t")
    listed = F.get(parts, 1)
    friends = F.when(listed.isNull(), F.lit(None)).otherwise(
        F.transform(F.array_remove(F.split(listed, ",", -1), ""), lambda s: F.trim(s).cast("bigint"))
    )
    return (
        read_lines(spark, path)
        .where(F.length(F.trim("value")) > 0)
        .select(F.trim(F.get(parts, 0)).cast("bigint").alias("user_id"),
                friends.cast(T.ArrayType(T.LongType())).alias("friends"))
    )


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, first_name, last_name, address)`` from the first four comma fields."""
    parts = _fields(F.col("value"), ",")
    return read_lines(spark, path).select(
        F.get(parts, 0).cast("bigint").alias("user_id"),
        F.get(parts, 1).alias("first_name"),
        F.get(parts, 2).alias("last_name"),
        F.get(parts, 3).alias("address"),
    )


def _read_double_colon(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    parts = _fields(F.col("value"), "::")
    cols = [F.get(parts, i).cast(field.dataType).alias(field.name) for i, field in enumerate(schema.fields)]
    return read_lines(spark, path).where(F.col("value") != "").select(*cols)


BUSINESS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("business_id", "address", "categories")])
REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()), T.StructField("stars", T.DoubleType()),
])
RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
])
ITEM_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    return _read_double_colon(spark, path, BUSINESS_SCHEMA)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    return _read_double_colon(spark, path, REVIEW_SCHEMA)


def read_ratings(spark: SparkSession, path: str, with_time: bool = False) -> DataFrame:
    """Rating triples; with ``with_time`` a fourth field of epoch seconds becomes ``rated_at``."""
    df = _read_double_colon(spark, path, RATING_SCHEMA)
    if with_time:
        parts = _fields(F.col("value"), "::")
        df = read_lines(spark, path).where(F.col("value") != "").select(
            *[F.get(parts, i).cast(f.dataType).alias(f.name) for i, f in enumerate(RATING_SCHEMA.fields)],
            F.timestamp_seconds(F.get(parts, 3).cast("bigint")).alias("rated_at"),
        )
    return df


def read_items(spark: SparkSession, path: str) -> DataFrame:
    return _read_double_colon(spark, path, ITEM_SCHEMA)


def read_item_matrix(spark: SparkSession, path: str) -> DataFrame:
    """``(item_id BIGINT, features ARRAY<DOUBLE>)`` from space-separated numbers."""
    parts = _fields(F.trim("value"), " ")
    return read_lines(spark, path).where(F.trim("value") != "").select(
        F.get(parts, 0).cast("bigint").alias("item_id"),
        F.slice(parts, 2, F.size(parts) - 1).cast(T.ArrayType(T.DoubleType())).alias("features"),
    )


CONTACT_EVENT_SCHEMA = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def read_contact_events(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated ``contact_id, event, score``; the event keeps its delivered spacing."""
    return spark.read.schema(CONTACT_EVENT_SCHEMA).option("mode", "FAILFAST").csv(path)


def read_arff(spark: SparkSession, path: str) -> DataFrame:
    """Dense numeric ARFF data lines as ``(row_id, features ARRAY<DOUBLE>, class_name)``.

    Header (``@``) lines, ``%`` comments and blank lines are skipped.  The last
    field is the class; ``row_id`` follows file order.
    """
    line = F.trim("value")
    parts = F.split(line, ",", -1)
    return (
        read_lines(spark, path)
        .where((line != "") & ~line.startswith("@") & ~line.startswith("%"))
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda s: F.trim(s).cast("double")).alias("features"),
            F.trim(F.element_at(parts, -1)).alias("class_name"),
        )
    )
