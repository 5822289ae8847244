import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, Profiles, identify_languages, train_on

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ß"], "cc": ["λα", "το", "ση"]}


def text(language, rng, words):
    """A made-up text of one of three invented languages."""
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def profiles():
    rng = random.Random(1)
    rows = [(text(lang, rng, rng.randint(5, 60)), lang) for lang in SYLLABLES for _ in range(60)]
    return Profiles(*zip(*rows))


def test_held_out_texts_get_their_language(profiles):
    rng = random.Random(2)
    rows = [(text(lang, rng, rng.randint(4, 40)), lang) for lang in SYLLABLES for _ in range(100)]
    found, scores = profiles.identify([t for t, _ in rows])
    assert sum(f == lang for f, (_, lang) in zip(found, rows)) >= 297
    assert ((scores > 0) & (scores <= 1)).all()


def test_odd_rows(spark, profiles):
    rows = [(1, None), (2, ""), (3, "123 !?\n"), (4, "kalomi"), (4, "kalomi"), (None, "ungersch"), (6, "λατο " * 500_000), (7, "K")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("clash"))
    found = [(r.doc_id, r.lang_pred, r.score) for r in identify_languages(docs, profiles).collect()]
    assert sorted((k or 0, lang) for k, lang, _ in found if k != 7) == [
        (0, "bb"), (1, UNKNOWN), (2, UNKNOWN), (3, UNKNOWN), (4, "aa"), (4, "aa"), (6, "cc")]
    assert all(score == 0 for _, lang, score in found if lang == UNKNOWN)
    assert identify_languages(docs.limit(0), profiles).count() == 0


def test_training_sample_is_repeatable_and_leaves_out_unlabelled_rows(spark):
    rng = random.Random(3)
    rows = [(i, text(lang, rng, 20), lang if i % 5 else None) for i, lang in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame([*rows, (999, None, "aa")], "doc_id long, text string, lang string")
    first, second = (train_on(docs, per_language=20) for _ in range(2))
    assert first.languages == sorted(SYLLABLES) and (first.products == second.products).all()
    assert first.identify(["schung er"])[0] == ["bb"]


def test_without_training_texts_nothing_is_known(spark):
    nothing = train_on(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert nothing.identify(["abc", None])[0] == [UNKNOWN, UNKNOWN]
