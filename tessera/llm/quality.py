"""Text quality from compression with dictionaries of good and of bad text.

A text is compressed twice, with a dictionary of well-rated and with one of badly
rated excerpts.  The difference of the two sizes, divided by the text's length,
tells which it resembles; a logistic curve turns it into the probability that
the text is good, for as many good texts as bad ones.

Texts are compressed in blocks of ``BLOCK_BYTES``, each against the dictionary
afresh, so that a long text is not measured against itself.  A null or empty text
has no difference and gets the curve's middle value.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import crc_mod, labelled_sample, load
from tessera.llm.workers import prepare_workers

TRAIN_PER_CLASS = 2600
DICTIONARY_BYTES, EXCERPT_BYTES, BLOCK_BYTES, LEVEL = 2 ** 19, 400, 2000, 6
# Added to the length, so that a few bytes of difference decide less in a short text.
EVIDENCE_BYTES = 20
THRESHOLD = 0.3


def dictionary(texts: list[str], rng: np.random.Generator) -> bytes:
    """An excerpt from a random place of each text, up to the dictionary's size."""
    pieces, size = [], 0
    for text in texts:
        data = text.encode()
        start = int(rng.integers(0, max(1, len(data) - EXCERPT_BYTES + 1)))
        pieces.append(data[start:start + EXCERPT_BYTES])
        size += len(pieces[-1])
        if size >= DICTIONARY_BYTES:
            break
    return b"\n".join(pieces)


class Classifier:
    """The two dictionaries and the logistic curve over the size difference."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = good, bad
        self.slope, self.offset = 0.0, 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            data = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False))
        return out

    def difference(self, text: str | None) -> float:
        """How much smaller the good dictionary makes a text than the bad one, by the text's length."""
        data = (text or "").encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
        return (bad - good) / (len(data) + EVIDENCE_BYTES)

    def calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Fit the logistic curve by Newton's method; both labels weigh the same."""
        x = np.array([self.difference(t) for t in texts])
        inputs = np.stack([x * 100, np.ones(len(x))])
        importance = np.where(labels > 0, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
        weights = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-weights @ inputs))
            curvature = (inputs * importance * p * (1 - p)) @ inputs.T + 1e-4 * np.eye(2)
            weights -= np.linalg.solve(curvature, inputs @ (importance * (p - labels)) + 1e-4 * weights)
        self.slope, self.offset = weights[0] * 100, weights[1]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.difference(t) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.offset, -50, 50)))


def train(texts: list[str], labels: np.ndarray, seed: int = 0) -> Classifier:
    """A classifier from texts labelled 1 (good) and 0; half of them fill the dictionaries, half calibrate.

    With fewer than two texts of a label there is nothing to compare: every
    score is then near the label that occurs, or 0.5.
    """
    rng, halves = np.random.default_rng(seed), ([], [])
    for label in (0, 1):
        for half, rows in enumerate(np.array_split(rng.permutation(np.flatnonzero(labels == label)), 2)):
            halves[half].append(rows)
    good, bad = (dictionary([texts[i] for i in halves[0][label]], rng) for label in (1, 0))
    classifier = Classifier(good, bad)
    if min(map(len, halves[1])):
        rows = np.concatenate(halves[1])
        classifier.calibrate([texts[i] for i in rows], labels[rows])
    elif len(labels):
        classifier.offset = 4.0 if labels.mean() > 0.5 else -4.0
    return classifier


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
             per_class: int = TRAIN_PER_CLASS) -> Classifier:
    """A classifier from a bounded sample of the labelled rows of ``docs`` that have text."""
    sample = labelled_sample(labels.select(key, label), key, label, per_class)
    rows = docs.select(key, text).join(F.broadcast(sample), key).where(F.length(text) > 0).orderBy(key).select(text, label).collect()
    return train([r[0] for r in rows], np.array([r[1] for r in rows], float))


def score_texts(docs: DataFrame, classifier: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key`` and ``score``: how likely its text is good, from 0 to 1."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(T.DoubleType())
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.scores(texts.to_pylist()), pa.float64())

    return docs.select(F.col(key), quality(F.col(text)).alias("score"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out of training."""
    docs = load(spark, folder, "documents")
    held_out = crc_mod(F.col("doc_id"), 5) == 0
    classifier = train_on(docs, load(spark, folder, "labels").where(~held_out))
    return (score_texts(docs, classifier).withColumn("held_out", held_out)
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")).select("doc_id", "held_out", "score", "predicted"))
