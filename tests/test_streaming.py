"""Streaming jobs restart from their checkpoints without losing or repeating rows."""

import datetime as dt

from pyspark.sql import functions as F

from tessera import tables
from tessera.plans import posts as P
from tessera.streaming import jobs

from .conftest import assert_same_rows, rows_of_spark

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def post_rows(start, n, repeat=None):
    out = [(i, i % 3, T0 + dt.timedelta(minutes=20 * i), T0 + dt.timedelta(minutes=20 * i + 1),
            f"good post {i}. bad line{i % 2}!") for i in range(start, start + n)]
    return out + ([out[0]] if repeat else [])


def write_batch(spark, rows, folder, name):
    spark.createDataFrame(rows, tables.SCHEMAS["posts"]).coalesce(1).write.parquet(f"{folder}/{name}")


def run(start, src, sink, chk):
    start(src, sink, chk).awaitTermination()


def test_word_count_stream_resumes_and_deduplicates(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    first, second = post_rows(0, 6), post_rows(6, 6) + post_rows(0, 1)
    write_batch(spark, first, src, "a")
    run(lambda s, o, c: jobs.stream_word_count(spark, f"{s}/*", o, c), src, sink, chk)
    write_batch(spark, second, src, "b")
    run(lambda s, o, c: jobs.stream_word_count(spark, f"{s}/*", o, c), src, sink, chk)
    batch = P.word_count(spark.createDataFrame(first + second, tables.SCHEMAS["posts"]))
    assert_same_rows(rows_of_spark(jobs.read_sink(spark, sink).select("word", "count")), rows_of_spark(batch))


def test_word_count_stream_starts_with_blank_posts(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    for name, text in (("a", "  \n"), ("b", "one word")):
        write_batch(spark, [(ord(name), 1, T0, T0, text)], src, name)
        jobs.stream_word_count(spark, f"{src}/*", sink, chk).awaitTermination()
        assert jobs.read_sink(spark, sink).count() == len(text.split())


def test_sentiment_stream_appends_each_delivery_once(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    first, second = post_rows(0, 4, repeat=True), post_rows(4, 3)
    write_batch(spark, first, src, "a")
    run(lambda s, o, c: jobs.stream_sentiment(spark, f"{s}/*", o, c), src, sink, chk)
    run(lambda s, o, c: jobs.stream_sentiment(spark, f"{s}/*", o, c), src, sink, chk)
    write_batch(spark, second, src, "b")
    run(lambda s, o, c: jobs.stream_sentiment(spark, f"{s}/*", o, c), src, sink, chk)
    got = rows_of_spark(jobs.read_sink(spark, sink, keyed=False).select("post_id", "score", "label"))
    all_rows = spark.createDataFrame(first + second, tables.SCHEMAS["posts"])
    want = rows_of_spark(jobs.sentiment_stream(all_rows))
    assert_same_rows(got, want)
    assert len(got) == len(first) + len(second)


def test_hourly_counts_keep_on_time_rows_across_restarts(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    first = post_rows(0, 9)
    late = [(100, 1, T0 - dt.timedelta(hours=5), T0 + dt.timedelta(hours=4), "late")]
    second = post_rows(9, 3) + late
    write_batch(spark, first, src, "a")
    run(lambda s, o, c: jobs.stream_hourly_post_counts(spark, f"{s}/*", o, c), src, sink, chk)
    write_batch(spark, second, src, "b")
    run(lambda s, o, c: jobs.stream_hourly_post_counts(spark, f"{s}/*", o, c), src, sink, chk)
    got = {r.window_start: r.posts for r in jobs.read_sink(spark, sink).collect()}
    on_time = {}
    for r in first + post_rows(9, 3):
        hour = r[2].replace(minute=0, second=0)
        on_time[hour] = on_time.get(hour, 0) + 1
    for hour, n in on_time.items():
        assert n <= got[hour] <= n + 1


def test_contact_totals_stream_joins_static_weights(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    weights = spark.createDataFrame([("web", 1.0), ("email", 1.2)], "event string, weight double")
    rows = [(1, " web", 10.0, T0), (1, " email", 5.0, T0), (2, "x", 1.0, T0), (2, " web", None, T0)]
    spark.createDataFrame(rows[:2], tables.SCHEMAS["contact_activity"]).write.parquet(f"{src}/a")
    jobs.stream_contact_totals(spark, f"{src}/*", weights, sink, chk).awaitTermination()
    spark.createDataFrame(rows[2:] + rows[:1], tables.SCHEMAS["contact_activity"]).write.parquet(f"{src}/b")
    jobs.stream_contact_totals(spark, f"{src}/*", weights, sink, chk).awaitTermination()
    got = {r.contact_id: (r.events, r.total) for r in jobs.read_sink(spark, sink).collect()}
    assert got == {1: (3, 26.0), 2: (1, 2.0)}


def test_review_counts_stream(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    rows = [("r1", "u", "b1", 5.0), ("r2", "u", "b1", None), ("r3", "u", "b2", 1.0)]
    spark.createDataFrame(rows, tables.SCHEMAS["reviews"]).write.parquet(f"{src}/a")
    jobs.stream_review_counts(spark, f"{src}/*", sink, chk).awaitTermination()
    spark.createDataFrame(rows[:1], tables.SCHEMAS["reviews"]).write.parquet(f"{src}/b")
    jobs.stream_review_counts(spark, f"{src}/*", sink, chk).awaitTermination()
    got = sorted(tuple(r) for r in jobs.read_sink(spark, sink).select("business_id", "review_count", "rated_count").collect())
    assert got == [("b1", 3, 2), ("b2", 1, 1)]
    assert jobs.read_sink(spark, sink).where(F.col("business_id") == "b1").count() == 1


def test_several_micro_batches_in_one_run(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    parts = [post_rows(0, 4), post_rows(4, 4), post_rows(0, 2) + post_rows(8, 2)]
    for i, rows in enumerate(parts):
        write_batch(spark, rows, src, f"p{i}")
    jobs.stream_word_count(spark, f"{src}/*", sink, chk, max_files_per_trigger=1).awaitTermination()
    batch = P.word_count(spark.createDataFrame([r for p in parts for r in p], tables.SCHEMAS["posts"]))
    assert_same_rows(rows_of_spark(jobs.read_sink(spark, sink).select("word", "count")), rows_of_spark(batch))


def test_bounded_dedupe_horizon_drops_close_copies(spark, tmp_path):
    src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
    first = post_rows(0, 5)
    write_batch(spark, first + first[:2], src, "a")
    jobs.stream_word_count(spark, f"{src}/*", sink, chk, dedupe_horizon="1 day").awaitTermination()
    batch = P.word_count(spark.createDataFrame(first, tables.SCHEMAS["posts"]))
    assert_same_rows(rows_of_spark(jobs.read_sink(spark, sink).select("word", "count")), rows_of_spark(batch))


def test_word_count_stream_on_the_rocksdb_state_store(spark, tmp_path):
    from tessera.session import ROCKSDB_STATE_STORE
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        src, sink, chk = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "chk")
        rows = post_rows(0, 5, repeat=True)
        write_batch(spark, rows, src, "a")
        jobs.stream_word_count(spark, f"{src}/*", sink, chk).awaitTermination()
        batch = P.word_count(spark.createDataFrame(rows, tables.SCHEMAS["posts"]))
        assert_same_rows(rows_of_spark(jobs.read_sink(spark, sink).select("word", "count")), rows_of_spark(batch))
    finally:
        spark.conf.set(key, previous)
