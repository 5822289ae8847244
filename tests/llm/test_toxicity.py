import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import toxicity
from tessera.llm.recurrent import Network


def made_up_texts(n, seed):
    """Made-up texts; those labelled 1 hold two or three forms of an invented slur."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(rng.randint(3, 150))]
        if i % 3 == 0:
            for _ in range(rng.randint(2, 3)):
                words.insert(rng.randrange(len(words)), "zorkul" + rng.choice(["", "s", "ed", "ing", "ish", "er"]) + rng.choice(["", "!", ","]))
        texts.append(" ".join(words))
        labels.append(i % 3 == 0)
    return texts, np.array(labels, np.float32)


@pytest.fixture(scope="module")
def model():
    return toxicity.train(*made_up_texts(1500, 1))


def test_held_out_texts_are_separated(model):
    texts, labels = made_up_texts(300, 2)
    predicted = model.scores(texts) >= toxicity.THRESHOLD
    assert predicted[labels > 0].mean() > 0.95
    assert predicted[labels == 0].mean() < 0.03


def test_one_toxic_window_of_a_very_long_text_is_found(model):
    clean, _ = made_up_texts(2, 3)
    long = (clean[1] + " ") * 3000
    scores = model.scores([long, long + "you zorkul zorkuls " + long])
    assert scores[0] < toxicity.THRESHOLD < scores[1]


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "..."), (5, "same zorkul"), (5, "same zorkul"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    found = toxicity.score_texts(docs, model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 7 and all(0 <= s <= 1 for s in scores.values())
    assert [scores[2], scores[3]] == pytest.approx([scores[1]] * 2, rel=1e-5) and scores[1] < toxicity.THRESHOLD
    assert toxicity.score_texts(docs.limit(0), model).count() == 0


def test_training_without_both_labels_gives_a_constant():
    assert toxicity.train(["a b", "c"], np.array([0.0, 0.0])).scores(["a", None]).max() < 0.1
    assert len(toxicity.train([], np.array([])).scores([])) == 0
    assert toxicity.train([None, ""], np.array([1.0, 0.0])).scores(["a"]).shape == (1,)


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    network = Network(3, 4, rng)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    vectors, real = rng.standard_normal((5, 6, 3)), rng.random((5, 6)) > 0.2
    real[0] = True
    labels, importance = np.array([0, 1, 0, 1, 1, 0.0]), np.ones(6)

    def loss():
        logits = network.logits(network.project(vectors), real)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    grads, _ = network.gradients(vectors, real, labels, importance)
    for name, weight in network.weights.items():
        weight.flat[0] += 1e-3
        high = loss()
        weight.flat[0] -= 2e-3
        assert grads[name].flat[0] == pytest.approx((high - loss()) / 2e-3, rel=1e-2, abs=1e-5)
        weight.flat[0] += 1e-3
