"""Every job with reference SQL agrees with DuckDB on the sample tables."""

import pytest

from tessera.plans import items, leads, posts
from tessera.streaming import jobs as streams

from .conftest import assert_matches_sql, data_dir

STREAM_CASES = [
    ("stream_sentiment", streams.STREAM_SENTIMENT_SQL),
    ("stream_word_count", posts.WORD_COUNT_SQL),
    ("stream_review_counts", streams.STREAM_REVIEW_COUNTS_SQL),
    ("stream_contact_totals", leads.CONTACT_WEIGHTED_TOTALS_SQL),
    ("stream_hourly_post_counts", streams.STREAM_HOURLY_POST_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[n for n, _ in STREAM_CASES])
def test_stream_matches_batch_sql(spark, name, sql):
    path = data_dir("odd")
    assert_matches_sql(getattr(streams, f"run_{name}")(spark, path), path, sql)
