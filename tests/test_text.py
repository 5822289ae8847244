"""Tokens, sentences, lexicon classes and sentiment labels."""

import pytest
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.plans import posts as P

POST_SCHEMA = "post_id bigint, user_id bigint, posted_at timestamp, received_at timestamp, text string"


def posts(spark, texts, users=None):
    users = users or [1] * len(texts)
    return spark.createDataFrame([(i, u, None, None, t) for i, (t, u) in enumerate(zip(texts, users))], POST_SCHEMA)


LINES = ["a b  a ", " A a.", "", "  "]


def test_word_count_drops_empty_tokens(spark):
    got = {r.word: r["count"] for r in P.word_count(posts(spark, LINES)).collect()}
    assert got == {"a": 2, "b": 1, "A": 1, "a.": 1}


def test_word_count_keeping_empty_tokens(spark):
    got = {r.word: r["count"] for r in P.word_count_with_empty(posts(spark, LINES)).collect()}
    assert got == {"a": 2, "b": 1, "A": 1, "a.": 1, "": 3}
    joined = {r.word: r["count"] for r in P.word_count_with_empty(posts(spark, ["\n".join(LINES)])).collect()}
    assert joined == got


def test_repeated_deliveries_count_once(spark):
    df = posts(spark, ["good day", "good night"])
    assert {r.word: r["count"] for r in P.word_count(df.unionByName(df.where("post_id = 0"))).collect()}["good"] == 2


def test_sentence_split_keeps_terminator_runs(spark):
    df = posts(spark, ["Hello world.  How are you?!\nFine", "...Odd start... x", None, "   ", "Ünïcode ok 😀!"])
    got = {}
    for r in P.post_sentences(df).collect():
        got.setdefault(r.post_id, []).append((r.pos, r.sentence, r.length))
    assert got[0] == [(0, "Hello world.", 12), (1, "How are you?!", 13), (2, "Fine", 4)]
    assert got[1] == [(0, "Odd start...", 12), (1, "x", 1)]
    assert 2 not in got and 3 not in got
    assert got[4] == [(0, "Ünïcode ok 😀!", 13)]


def test_lexicon_classes_clamp_and_ignore_case(spark):
    df = posts(spark, ["GOOD good great love happy. Goodness bad. awful hate sad terrible!"])
    got = [(r.positive, r.negative, r.sentence_class) for r in P.sentence_classes(df).orderBy("pos").collect()]
    assert got == [(5, 0, 4), (0, 1, 1), (0, 4, 0)]


@pytest.mark.parametrize("sentences,score,corrected,literal", [
    ([(3, 30), (1, 10)], 2.5, "POSITIVE", "POSITIVE"),
    ([(2, 10)], 2.0, "Neutral", "Neutral"),
    ([(1, 20), (2, 30)], 1.6, "Neutral", "Neutral"),
    ([(1, 30), (3, 10)], 1.5, "NEGATIVE", "Neutral"),
    ([(0, 10)], 0.0, "Not Applicable", "Neutral"),
    ([], None, "Not Applicable", "Not Applicable"),
])
def test_weighted_score_and_both_label_policies(spark, sentences, score, corrected, literal):
    df = spark.createDataFrame([([{"sentence_class": c, "length": n} for c, n in sentences],)],
                               "s array<struct<sentence_class:int,length:int>>")
    w = T.weighted_sums(F.col("s"))
    r = df.select(T.weighted_score(w["class_length"], w["length"]).alias("score")).select(
        "score", T.sentiment_label(F.col("score"), "corrected").alias("c"),
        T.sentiment_label(F.col("score"), "literal").alias("l")).first()
    assert (r.score if score is None else pytest.approx(score)) == r.score
    assert (r.c, r.l) == (corrected, literal)


def test_longest_sentence_takes_lowest_position_on_ties(spark):
    df = posts(spark, ["abc good. xyz bad. longest one"])
    r = P.longest_sentence_class(df).first()
    assert (r.pos, r.length, r.sentence_class) == (2, 11, 2)
    tie = P.longest_sentence_class(posts(spark, ["good. bad."])).first()
    assert (tie.pos, tie.sentence_class) == (0, 3)


def test_user_sentiment_pools_all_sentences(spark):
    df = posts(spark, ["good.", "bad bad bad", None], users=[5, 5, 6])
    got = {r.user_id: (r.posts, r.sentences, r.score, r.label) for r in P.user_post_sentiment(df).collect()}
    assert got[5][:2] == (2, 2) and got[5][2] == pytest.approx((3 * 5 + 0 * 11) / 16)
    assert got[6] == (1, 0, None, "Not Applicable")


def test_label_counts_have_all_four_labels(spark):
    got = {r.label: r.posts for r in P.sentiment_label_counts(posts(spark, ["good good", "x"])).collect()}
    assert got == {"POSITIVE": 1, "Neutral": 1, "NEGATIVE": 0, "Not Applicable": 0}


def test_word_count_of_a_text_file(spark):
    lines = ["a  b ", "", "   ", " a", "x\ty\r", "one\r\ntwo\n", "\r", None]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.word: r["count"] for r in P.text_word_count(df).collect()}
    assert got == {"a": 2, "b": 1, "x\ty": 1, "one": 1, "two": 1, "": 5}
