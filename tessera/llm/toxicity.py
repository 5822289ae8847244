"""Toxicity scores from a recurrent network over overlapping windows of words.

A word enters the network as the sum of a vector of its own and the mean vector
of its character 4-grams, both looked up by hash, so unseen forms of a known stem
are recognised.  A text's score is that of its most toxic window, calibrated on
the training texts; every window of the whole text counts.  A null text, or one
without words, is scored as one empty window.

The network is trained on a sample of about ``TRAIN_PER_CLASS`` texts of each
label.  A label tells that some window of the text is toxic, not which: after the
first passes, only the highest-scoring window of each text is learned from.  A
quarter of the sample is kept for calibration: the score passes 0.5 where it errs
least if ``TOXIC_SHARE`` of all texts are toxic.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.recurrent import Adam, Network, sigmoid
from tessera.llm.tables import crc_mod, labelled_sample, load
from tessera.llm.workers import prepare_workers

TRAIN_PER_CLASS = 1000
WINDOW, STEP = 32, 24
HIDDEN, VECTOR = 8, 16
WORD_SLOTS, GRAM_SLOTS, GRAM = 2 ** 14, 2 ** 14, 4
PASSES, FIRST_PASSES, BATCH = 12, 1, 256
TOXIC_SHARE = 0.1
THRESHOLD = 0.3

# Words whose network inputs a task remembers before it starts afresh.
CACHE_SIZE = 50_000
# Characters scored at a time, so that long texts stay small in memory.
CHUNK_CHARS = 400_000
# Words whose vectors are summed at a time.
WORDS_AT_ONCE = 20_000

EDGES = re.compile(r"^\W+|\W+$")


def slots(chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of each word's own vector and of its character 4-grams, in one row; where each word begins; each slot's weight.

    Grams are taken over the UTF-8 bytes of the word between edge marks.
    """
    words = [f"<{EDGES.sub('', c) or c}>".encode().ljust(GRAM, b">") for c in chunks]
    own = np.array([crc32(w) for w in words]) % WORD_SLOTS
    sizes = np.array([len(w) for w in words]) - GRAM + 2
    begin = np.cumsum(sizes) - sizes
    codes = np.frombuffer(b"".join(words), np.uint8).astype(np.uint32)
    grams = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    inside = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    at = np.repeat(begin + np.arange(len(words)) * (GRAM - 2), sizes) + np.maximum(inside - 1, 0)
    flat = WORD_SLOTS + (grams[at] * np.uint32(2654435769) >> 8) % GRAM_SLOTS
    flat[begin] = own
    weight = np.repeat(1 / (sizes - 1), sizes).astype(np.float32)
    weight[begin] = 1
    return flat.astype(np.int64), begin, weight


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every window: one every ``STEP`` words until the text's end is covered."""
    count = np.maximum(0, -(-(lengths - WINDOW) // STEP)) + 1
    text = np.repeat(np.arange(len(lengths)), count)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP


def steps(rows: np.ndarray, lengths: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the words of the given windows, one column each; 0 after a text's last word."""
    begin = np.cumsum(lengths) - lengths
    place = first + np.arange(WINDOW)[:, None]
    return np.where(place < lengths[text], np.append(rows, 0)[np.minimum(begin[text] + place, len(rows))], 0)


class Words(dict):
    """Row numbers by word, from 1 on; new words wait in ``fresh``."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, chunk: str) -> int:
        self.fresh.append(chunk)
        row = self[chunk] = len(self) + 1
        return row

    def rows(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The row of every word of all texts, and the texts' lengths in words."""
        rows = [np.array([self[w] for w in (t or "").lower().split()], np.int32) for t in texts]
        return np.concatenate([np.zeros(0, np.int32), *rows]), np.array([len(r) for r in rows])

    def take_fresh(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slots of the new words."""
        fresh, self.fresh = self.fresh, []
        return slots(fresh)


def word_vectors(vectors: np.ndarray, flat: np.ndarray, begin: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The vector of every word: the weighted sum of those of its slots, for some words at a time."""
    ends = [*begin[WORDS_AT_ONCE::WORDS_AT_ONCE], len(flat)]
    sums = [np.add.reduceat(vectors[flat[a:b]] * weight[a:b, None], begin[i:i + WORDS_AT_ONCE] - a)
            for i, b in zip(range(0, len(begin), WORDS_AT_ONCE), ends) for a in [begin[i]]]
    return np.concatenate([vectors[:0], *sums])


class Model:
    """The network, the word and character vectors, and the calibration of the score."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors = (rng.standard_normal((WORD_SLOTS + GRAM_SLOTS, VECTOR)) * 0.1).astype(np.float32)
        self.network = Network(VECTOR, HIDDEN, rng)
        self.slope, self.offset = 1.0, 0.0
        self.words, self.table = Words(), None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"words": Words(), "table": None}

    def top_logits(self, texts: list[str | None]) -> np.ndarray:
        """The logit of each text's most toxic window."""
        if len(self.words) > CACHE_SIZE or self.table is None:
            self.words, self.table = Words(), self.network.project(np.zeros((1, VECTOR), np.float32))
        rows, lengths = self.words.rows(texts)
        if self.words.fresh:
            new = word_vectors(self.vectors, *self.words.take_fresh())
            self.table = np.concatenate([self.table, self.network.project(new)])
        text, first = windows(lengths)
        logits = np.empty(len(text), np.float32)
        for i in range(0, len(text), 2048):
            part = steps(rows, lengths, text[i:i + 2048], first[i:i + 2048])
            logits[i:i + 2048] = self.network.logits(self.table[part], part > 0)
        return np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1)))

    def calibrate(self, texts: list[str | None], labels: np.ndarray) -> None:
        """Place 0.5 where the fewest texts are judged wrongly, at the expected share of toxic ones.

        Of all equally good places, the middle of the widest gap between logits is taken.
        """
        logits = self.logits(texts)
        order = np.argsort(logits)
        logits, toxic = logits[order].astype(float), labels[order] > 0
        missed = np.append(0, np.cumsum(toxic)) / toxic.sum()
        alarms = 1 - np.append(0, np.cumsum(~toxic)) / (~toxic).sum()
        wrong = TOXIC_SHARE * missed + (1 - TOXIC_SHARE) * alarms
        edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
        gap = np.where(wrong <= wrong.min() + 1e-12, np.diff(edges), -1).argmax()
        self.slope, self.offset = 2.0, -(edges[gap] + edges[gap + 1])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.slope * self.logits(texts).astype(float) + self.offset)

    def logits(self, texts: list[str | None]) -> np.ndarray:
        """The top logit of every text, a part of the texts at a time."""
        out, chunk, length = [np.zeros(0, np.float32)], [], 0
        for text in texts:
            chunk.append(text)
            length += len(text or "")
            if length > CHUNK_CHARS:
                out.append(self.top_logits(chunk))
                chunk, length = [], 0
        if chunk:
            out.append(self.top_logits(chunk))
        return np.concatenate(out)


def train(texts: list[str | None], labels: np.ndarray, seed: int = 0) -> Model:
    """Fit the network to texts labelled 0 and 1.

    Without both labels, or without any word, there is nothing to learn: every
    score is near the label that occurs, or near 0.
    """
    if len(set(labels.tolist())) < 2 or not any(t and t.split() for t in texts):
        model = Model(seed)
        model.slope, model.offset = 0.0, 4.0 if labels.any() else -4.0
        return model
    apart = np.zeros(len(texts), bool)
    for label in (0, 1):
        apart[np.flatnonzero(labels == label)[3::4]] = True
    model = fit([t for t, a in zip(texts, apart) if not a], labels[~apart], seed)
    model.calibrate(texts if len(set(labels[apart].tolist())) < 2 else [t for t, a in zip(texts, apart) if a],
                    labels if len(set(labels[apart].tolist())) < 2 else labels[apart])
    return model


def fit(texts: list[str | None], labels: np.ndarray, seed: int) -> Model:
    """Train the network; every pass ends by scoring all windows, to choose those of the next."""
    model, rng = Model(seed), np.random.default_rng(seed)
    words = Words()
    rows, lengths = words.rows(texts)
    flat, begin, weight = words.take_fresh()
    ends = np.append(begin[1:], len(flat))
    text, first = windows(lengths)
    toxic = labels[text] > 0
    adam, logits = Adam(0.01), None
    for turn in range(PASSES):
        use = np.ones(len(text), bool)
        if turn >= FIRST_PASSES:
            order = np.lexsort((-logits, text))
            best = np.zeros(len(text), bool)
            best[order[np.diff(text[order], prepend=-1) > 0]] = True
            use = best
        share = (use & toxic).sum() / max(1, use.sum())
        importance = np.where(toxic, 0.25 / max(share, 1e-6), 1.0).astype(np.float32)
        logits = np.full(len(text), -np.inf, np.float32) if logits is None else logits
        chosen = rng.permutation(np.flatnonzero(use))
        for i in range(0, len(chosen), BATCH):
            pick = chosen[i:i + BATCH]
            part = steps(rows, lengths, text[pick], first[pick])
            seen, place = np.unique(part, return_inverse=True)
            seen = seen[seen > 0] - 1
            sizes = ends[seen] - begin[seen]
            at = np.repeat(begin[seen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            starts = np.cumsum(sizes) - sizes
            # Some vectors are left out at random, so that no single word or stem decides alone.
            drop = weight[at] * (rng.random(len(at)) > 0.2)
            inputs = np.add.reduceat(model.vectors[flat[at]] * drop[:, None], starts) if len(seen) else np.zeros((0, VECTOR), np.float32)
            if part.min() == 0:
                inputs = np.concatenate([np.zeros((1, VECTOR), np.float32), inputs])
            vectors = inputs[place.reshape(part.shape)].astype(np.float32)
            grads, to_vectors = model.network.gradients(vectors, part > 0, labels[text[pick]], importance[pick])
            for name, grad in grads.items():
                adam.update(name, model.network.weights[name], grad)
            to_inputs = np.zeros_like(inputs, np.float32)
            np.add.at(to_inputs, place.ravel(), to_vectors.reshape(-1, VECTOR))
            to_inputs = to_inputs[len(inputs) - len(seen):]
            to_slots = np.zeros_like(model.vectors)
            np.add.at(to_slots, flat[at], np.repeat(to_inputs, sizes, axis=0) * drop[:, None])
            adam.update("vectors", model.vectors, to_slots + 1e-6 * model.vectors)
        if turn + 1 >= FIRST_PASSES:
            new = word_vectors(model.vectors, flat, begin, weight)
            table = model.network.project(np.concatenate([np.zeros((1, VECTOR), np.float32), new]))
            for i in range(0, len(text), 2048):
                part = steps(rows, lengths, text[i:i + 2048], first[i:i + 2048])
                logits[i:i + 2048] = model.network.logits(table[part], part > 0)
    return model


def score_texts(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key`` and ``score``, from 0 to 1."""
    prepare_workers(docs.sparkSession)
    return docs.select(F.col(key), scorer(model)(F.col(text)).alias("score"))


def scorer(model: Model):
    """A function of a text column that gives its toxicity."""
    @F.arrow_udf(T.DoubleType())
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))

    return toxicity


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
             per_class: int = TRAIN_PER_CLASS) -> Model:
    """A model trained on a bounded sample of the labelled rows of ``docs``."""
    sample = labelled_sample(labels.select(key, label), key, label, per_class)
    rows = docs.select(key, text).join(F.broadcast(sample), key).orderBy(key).select(text, label).collect()
    return train([r[0] for r in rows], np.array([r[1] for r in rows], np.float32))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a quarter of the labels is held out of training."""
    docs = load(spark, folder, "documents")
    held_out = crc_mod(F.col("doc_id"), 4) == 2
    model = train_on(docs, load(spark, folder, "labels").where(~held_out))
    return (score_texts(docs, model).withColumn("held_out", held_out)
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")).select("doc_id", "held_out", "score", "predicted"))
