"""Streaming jobs.

Each job reads a file stream with an explicit schema and writes a sink table
with a checkpoint, so a stopped query restarts where it left off: no input
row is lost or applied twice.

* Stateless jobs (``stream_sentiment``) append to a Parquet sink, whose
  commit log makes the output exactly-once.
* Running aggregates (word, review and contact totals, hourly post counts)
  run in update mode; each micro-batch upserts the changed keys into a keyed
  table (:func:`tessera.sources.writers.upsert_table`).  Updates carry
  absolute running values, so replaying a batch after a failure rewrites the
  same rows.

The ``run_*`` functions drive a job over a whole table with an
``availableNow`` trigger into fresh paths below the checkpoint root and
return the sink as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera import tables
from tessera.functions import text as T
from tessera.operators.joins import broadcast_if_small
from tessera.plans.leads import weighted_activity
from tessera.session import fresh_path
from tessera.sources.writers import path_exists, read_keyed_table, upsert_table

# Lateness allowed to posts in the hourly counts.
POST_LATENESS = "2 hours"


def read_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(tables.SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start_upsert(df: DataFrame, sink_path: str, checkpoint_path: str, keys: Sequence[str],
                  available_now: bool) -> StreamingQuery:
    """Upsert every micro-batch under its own number, so a repeated batch replaces itself."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_table(batch, sink_path, keys, version=batch_id)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sentiment_stream(posts: DataFrame, policy: str = "corrected") -> DataFrame:
    """Per delivered post: ``(post_id, score, label)``; no state."""
    sums = T.weighted_sums(T.scored_sentences("text"))
    score = T.weighted_score(sums["class_length"], sums["length"])
    return posts.select("post_id", score.alias("score")).withColumn(
        "label", T.sentiment_label(F.col("score"), policy))


def stream_sentiment(spark: SparkSession, source: str, sink_path: str, checkpoint_path: str, *,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    out = sentiment_stream(read_stream(spark, "posts", source, max_files_per_trigger))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", sink_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def word_count_stream(posts: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Running token counts, each ``post_id`` counted once.

    By default deduplication keeps every seen ``post_id`` in state, which is
    exact whatever the delay of a repeated delivery; use the RocksDB state
    store (``build_session(rocksdb_state=True)``) for large streams.  ``dedupe_horizon`` (e.g. ``'7 days'``) instead
    bounds the state: copies arriving within that much arrival time of each
    other are dropped, later ones would count again.
    """
    if dedupe_horizon:
        unique = posts.withWatermark("received_at", dedupe_horizon).dropDuplicatesWithinWatermark(["post_id"])
    else:
        unique = posts.dropDuplicates(["post_id"])
    return (unique.select(F.explode(T.tokens("text")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def stream_word_count(spark: SparkSession, source: str, sink_path: str, checkpoint_path: str, *,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      dedupe_horizon: str | None = None) -> StreamingQuery:
    df = word_count_stream(read_stream(spark, "posts", source, max_files_per_trigger), dedupe_horizon)
    return _start_upsert(df, sink_path, checkpoint_path, ["word"], available_now)


def review_counts_stream(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("business_id").agg(F.count("*").alias("review_count"),
                                              F.count("stars").alias("rated_count"))


def stream_review_counts(spark: SparkSession, source: str, sink_path: str, checkpoint_path: str, *,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    df = review_counts_stream(read_stream(spark, "reviews", source, max_files_per_trigger))
    return _start_upsert(df, sink_path, checkpoint_path, ["business_id"], available_now)


def contact_totals_stream(activity: DataFrame, weights: DataFrame) -> DataFrame:
    """Running channel-weighted totals; the weights are a static table joined to the stream."""
    return (weighted_activity(activity, weights).groupBy("contact_id")
            .agg(F.count("*").alias("events"), F.sum("weighted").alias("total_exact"))
            .select("contact_id", "events", F.col("total_exact").cast("double").alias("total")))


def stream_contact_totals(spark: SparkSession, source: str, weights: DataFrame, sink_path: str,
                          checkpoint_path: str, *, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    df = contact_totals_stream(read_stream(spark, "contact_activity", source, max_files_per_trigger),
                               broadcast_if_small(weights))
    return _start_upsert(df, sink_path, checkpoint_path, ["contact_id"], available_now)


def hourly_post_counts_stream(posts: DataFrame, lateness: str = POST_LATENESS) -> DataFrame:
    """Posts per event-time hour; rows later than ``lateness`` behind the watermark may drop."""
    return (posts.withWatermark("posted_at", lateness)
            .groupBy(F.window("posted_at", "1 hour").alias("w")).agg(F.count("*").alias("posts"))
            .select(F.col("w.start").alias("window_start"), "posts"))


def stream_hourly_post_counts(spark: SparkSession, source: str, sink_path: str, checkpoint_path: str, *,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    df = hourly_post_counts_stream(read_stream(spark, "posts", source, max_files_per_trigger))
    return _start_upsert(df, sink_path, checkpoint_path, ["window_start"], available_now)


def read_sink(spark: SparkSession, sink_path: str, keyed: bool = True) -> DataFrame:
    """The current contents of a sink written by one of the jobs above."""
    if not path_exists(spark, sink_path):
        raise FileNotFoundError(sink_path)
    return read_keyed_table(spark, sink_path) if keyed else spark.read.parquet(sink_path)


def _drive(spark: SparkSession, name: str, start) -> tuple[str, str]:
    sink, chk = fresh_path(spark, f"{name}-sink"), fresh_path(spark, f"{name}-checkpoint")
    query = start(sink, chk)
    query.awaitTermination()
    return sink, chk


def run_stream_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    src = tables.stream_glob(folder, "posts")
    sink, _ = _drive(spark, "stream_sentiment", lambda s, c: stream_sentiment(spark, src, s, c))
    return read_sink(spark, sink, keyed=False).select("post_id", "score", "label")


def run_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    src = tables.stream_glob(folder, "posts")
    sink, _ = _drive(spark, "stream_word_count", lambda s, c: stream_word_count(spark, src, s, c))
    return read_sink(spark, sink).select("word", F.col("count").cast("bigint"))


def run_stream_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = tables.stream_glob(folder, "reviews")
    sink, _ = _drive(spark, "stream_review_counts", lambda s, c: stream_review_counts(spark, src, s, c))
    return read_sink(spark, sink).select("business_id", F.col("review_count").cast("bigint"),
                                         F.col("rated_count").cast("bigint"))


def run_stream_contact_totals(spark: SparkSession, folder: str) -> DataFrame:
    src = tables.stream_glob(folder, "contact_activity")
    weights = tables.load(spark, folder, "event_weights")
    sink, _ = _drive(spark, "stream_contact_totals",
                     lambda s, c: stream_contact_totals(spark, src, weights, s, c))
    return read_sink(spark, sink).select("contact_id", F.col("events").cast("bigint"), "total")


def run_stream_hourly_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = tables.stream_glob(folder, "posts")
    sink, _ = _drive(spark, "stream_hourly_post_counts", lambda s, c: stream_hourly_post_counts(spark, src, s, c))
    return read_sink(spark, sink).select("window_start", F.col("posts").cast("bigint"))


# Reference SQL (DuckDB): each stream's final sink equals these batch results.
def _sentiment_per_delivery() -> str:
    from tessera.plans.posts import DOCUMENT_SENTIMENT_SQL
    return ("SELECT d.post_id, d.score, d.label FROM (" + DOCUMENT_SENTIMENT_SQL
            + ") d JOIN posts USING (post_id)")


STREAM_SENTIMENT_SQL = _sentiment_per_delivery()

STREAM_REVIEW_COUNTS_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS review_count, CAST(count(stars) AS BIGINT) AS rated_count
FROM reviews GROUP BY business_id"""

STREAM_HOURLY_POST_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, CAST(posted_at AS TIMESTAMP)) AS window_start, CAST(count(*) AS BIGINT) AS posts
FROM posts GROUP BY 1"""
