import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import quality


def made_up_texts(n, seed):
    """Made-up texts: good ones of varied words, bad ones shouted, repeated or full of symbols."""
    rng = random.Random(seed)
    vocabulary = ["".join(random.Random(i).choices("aeioulmnrst", k=5)) for i in range(300)]
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(15, 200))
        if i % 2:
            words = [[w.upper() + "!!" for w in words], [w for w in words[:20] for _ in range(12)], [w + "%%$" for w in words]][i // 2 % 3]
        texts.append(" ".join(words))
        labels.append(1.0 - i % 2)
    return texts, np.array(labels)


@pytest.fixture(scope="module")
def classifier():
    return quality.train(*made_up_texts(3000, 1))


def test_held_out_texts_are_separated(classifier):
    texts, labels = made_up_texts(400, 2)
    predicted = classifier.scores(texts) >= quality.THRESHOLD
    assert predicted[labels == 1].mean() > 0.95 and predicted[labels == 0].mean() < 0.05


def test_odd_rows(spark, classifier):
    rows = [(1, None), (2, ""), (3, "x"), (4, "same"), (4, "same"), (None, "x y"), (6, "LOUD!! " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = quality.score_texts(docs, classifier).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 7 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1] == scores[2] and scores[6] < quality.THRESHOLD
    assert quality.score_texts(docs.limit(0), classifier).count() == 0


def test_training_without_both_labels_gives_a_constant():
    assert quality.train(["a b", "c d", "e"], np.ones(3)).scores(["a", None]).min() > 0.9
    assert quality.train([], np.array([])).scores(["a"])[0] == 0.5
