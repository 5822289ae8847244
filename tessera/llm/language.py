"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector: the product of the first letter's vector shifted by two places,
the second's shifted by one and the third's.  A language's prototype bundles the
vectors of its training texts' trigrams; what all languages share is taken out.
A text bundles its own trigrams and gets the language with the largest cosine.

A text's vector is a sum over its trigrams, so its product with a prototype is
the sum of theirs.  These are tabled once, and the norm of the text, the same for
every language, cancels.  No vector is built for a text.

Letters are taken in lower case; everything else separates words.  A null text,
or one without a letter, has language ``und`` and score 0.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import crc_mod, labelled_sample, load
from tessera.llm.workers import prepare_workers

TRAIN_PER_LANGUAGE = 500
UNKNOWN = "und"
DIMENSIONS = 2048
# Letter vectors: one for the space between words, one for each of a-z, the rest shared by all other letters.
LETTERS = 64
CHUNK_CHARS = 400_000


@cache
def letter_slots() -> np.ndarray:
    """The vector of every Unicode character; 0 for those that are no letters."""
    slots = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            slots[code] = code - 96 if 97 <= code <= 122 else 27 + code % (LETTERS - 27)
    return slots


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A code for the letters around every character of all texts, 0 around separators; and where each text begins."""
    lower = [(t or "").lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(lower)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    slots = letter_slots()[codes].astype(np.int32)
    middle = slots[1:-1]
    grams = np.where(middle > 0, slots[:-2] * LETTERS ** 2 + middle * LETTERS + slots[2:], 0)
    return np.append(grams, 0), np.cumsum([0, *(len(t) + 1 for t in lower[:-1])])


def bound_vectors(first: int) -> np.ndarray:
    """Vectors of all trigrams that begin with one letter."""
    letters = np.random.default_rng(5).choice(np.array([-1, 1], np.float32), (LETTERS, DIMENSIONS))
    pairs = np.roll(letters[first], 2) * np.roll(letters, 1, axis=1)
    return (pairs[:, None] * letters).reshape(-1, DIMENSIONS)


class Profiles:
    """For each trigram, the products of its vector with the languages' unit prototypes."""

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        if not self.languages:
            return
        counts = np.zeros((len(self.languages), LETTERS ** 3), np.float32)
        for row, language in enumerate(self.languages):
            grams, _ = trigrams([t for t, other in zip(texts, languages) if other == language])
            counts[row] = np.bincount(grams, minlength=LETTERS ** 3)
        counts[:, 0] = 0
        # Square roots keep the commonest words from drowning the rest.
        counts = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        if len(self.languages) > 1:
            counts -= counts.mean(axis=0)
        blocks = range(0, LETTERS ** 3, LETTERS ** 2)
        prototypes = sum(counts[:, b:b + LETTERS ** 2] @ bound_vectors(b // LETTERS ** 2) for b in blocks)
        prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
        self.products = np.concatenate([bound_vectors(b // LETTERS ** 2) @ prototypes.T for b in blocks]).astype(np.float32)
        self.products[0] = 0

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how far it stands out from the others, from 0 to 1."""
        names, scores, chunk, length = [], [np.zeros(0)], [], 0
        for row, text in enumerate(texts, 1):
            chunk.append(text)
            length += len(text or "")
            if length > CHUNK_CHARS or row == len(texts):
                found, sure = self.identify_chunk(chunk)
                names += found
                scores.append(sure)
                chunk, length = [], 0
        return names, np.concatenate(scores)

    def identify_chunk(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        grams, begin = trigrams(texts)
        known = np.add.reduceat(grams > 0, begin, dtype=np.int64)
        sums = np.add.reduceat(self.products[grams], begin, axis=0, dtype=np.float64)
        likely = np.exp((sums - sums.max(axis=1, keepdims=True)) / np.sqrt(np.maximum(known, 1))[:, None])
        names = [self.languages[best] if n else UNKNOWN for best, n in zip(sums.argmax(axis=1), known)]
        return names, np.where(known > 0, 1 / likely.sum(axis=1), 0.0)


def identify_languages(docs: DataFrame, profiles: Profiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key``, ``lang_pred`` and ``score``."""
    prepare_workers(docs.sparkSession)
    return docs.select(F.col(key), identifier(profiles)(F.col(text)).alias("found")).select(key, "found.*")


def identifier(profiles: Profiles):
    """A function of a text column that gives its ``lang_pred`` and ``score``."""
    @F.arrow_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def language(texts: pa.Array) -> pa.Array:
        names, scores = profiles.identify(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return language


def train_on(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
             per_language: int = TRAIN_PER_LANGUAGE) -> Profiles:
    """Profiles from a sample of about ``per_language`` texts of every language."""
    sample = labelled_sample(docs.select(key, text, label), key, label, per_language)
    rows = sample.orderBy(key).select(text, label).collect()
    return Profiles([r[0] or "" for r in rows], [r[1] for r in rows])


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of training."""
    docs = load(spark, folder, "documents")
    held_out = crc_mod(F.col("doc_id"), 3) == 1
    found = identify_languages(docs, train_on(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
