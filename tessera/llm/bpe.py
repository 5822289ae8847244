"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

A byte-pair encoding is valid exactly when every two neighbouring tokens are
compatible: encoding their joined strings gives the same two tokens again.  So
each prefix of a word has one possible last token.  An automaton lists the
vocabulary tokens that end at each position; the one that is compatible with
the last token of the prefix before it is stored, and the ids are read off by
following these back-pointers.

Texts are normalised as the vocabulary file asks: NFC, lower case, words split
from numbers and symbols, white space dropped.  A null or empty text has no
tokens and decodes to the empty string.  The strings of special tokens in a
text become those tokens.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tables import load
from tessera.llm.workers import prepare_workers

VOCABULARY_FILE = "word_bpe_49k.json"

# Entries that each of a task's caches holds before it starts afresh.
CACHE_SIZE = 250_000
# Texts encoded and decoded at a time, so that the results of a batch aren't all held as Python objects.
TEXTS = 200

WORD_END = "\n"
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters on which all Unicode versions agree; others are left to the tokenizer's own normaliser.
UNUSUAL = re.compile("[^\x00-\x1b\x20-՗‐-⁞、-〩一-龥]")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class Vocabulary:
    """The tokens and merge rules of one vocabulary file, ready to encode words."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.is_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.letters = byte_letters()
        # Pieces at a token's edges, each with the rank of the merge that swallows it, and then the smaller ones.
        self.right_edge: dict[int, tuple] = {}
        self.left_edge: dict[int, tuple] = {}
        merged = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(merged)}
        unreachable = set()
        for rank, (a, b, whole) in enumerate(merged):
            if a in unreachable or b in unreachable or self.crossed(a, b, rank):
                unreachable.add(whole)
            self.right_edge[whole] = b, rank, self.right_edge.get(b)
            self.left_edge[whole] = a, rank, self.left_edge.get(a)
        self.automaton = ahocorasick.Automaton()
        for string, i in ids.items():
            if i not in unreachable:
                key = string.removesuffix(self.suffix) + WORD_END if string.endswith(self.suffix) else string
                self.automaton.add_word(key, (i, len(key)))
        self.automaton.make_automaton()
        self.compatible = Compatible(self)
        rules = {**spec, "model": {**model, "vocab": {}, "merges": [], "unk_token": None}, "added_tokens": [], "post_processor": None}
        self.rules = json.dumps(rules)

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own tokenizer without its tokens, for texts that need its normaliser."""
        return Tokenizer.from_str(self.rules)

    def crossed(self, a: int, b: int, before: int) -> bool:
        """Whether a merge across the border of a and b comes first, up to rank ``before``.

        Equal merges run from left to right, so the border's merge loses a tie
        against its left neighbour and wins one against its right neighbour.
        """
        rank_of = self.ranks.get
        lefts = a, before, self.right_edge.get(a)
        while lefts:
            left, left_ends, lefts = lefts
            rights = b, before, self.left_edge.get(b)
            while rights:
                right, right_ends, rights = rights
                rank = rank_of(left << 32 | right)
                if rank is not None and rank < left_ends and rank <= right_ends and rank < before:
                    return True
        return False

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in byte letters."""
        word += WORD_END
        last = [-1] * (len(word) + 1)
        start = [0] * (len(word) + 1)
        compatible = self.compatible
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = end - length
                if not before or (previous := last[before]) >= 0 and compatible[previous << 32 | token]:
                    last[end], start[end] = token, before
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = start[at]
        return ids[::-1]


class Compatible(dict):
    """Whether the joined strings of two tokens encode to the same two tokens, by their packed ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHE_SIZE:
            self.clear()
        a, b = pair >> 32, pair & 0xFFFFFFFF
        known = self[pair] = not self.vocabulary.crossed(a, b, len(self.vocabulary.ranks))
        return known


class Words(dict):
    """Packed ids by word in byte letters; a word seen for the first time is encoded."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_SIZE:
            self.clear()
        ids = self.vocabulary.encode_word(word)
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


class Encoder(dict):
    """Packed ids by lower-case chunk between white space; a new chunk is put together from its words."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.words = Words(vocabulary)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHE_SIZE:
            self.clear()
        plain = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
        words = [plain] if plain.isalpha() else SPLIT.findall(plain)
        if not (chunk.isascii() and chunk.isprintable()):
            words = [w.encode().decode("latin-1").translate(self.vocabulary.letters) for w in words]
        packed = self[chunk] = b"".join(map(self.words.__getitem__, words))
        return packed

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        if UNUSUAL.search(text):
            parts = self.vocabulary.tokenizer
            words = parts.pre_tokenizer.pre_tokenize_str(parts.normalizer.normalize_str(text))
            return b"".join(self.words[w] for w, _ in words)
        return b"".join(map(self.__getitem__, text.replace("Σ", "σ").lower().split()))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        special, out, at = self.vocabulary.special, [], 0
        for m in self.vocabulary.is_special.finditer(text) if "<" in text else ():
            out += [self.encode_plain(text[at:m.start()]), np.array([special[m[0]]], "<u4").tobytes()]
            at = m.end()
        return b"".join([*out, self.encode_plain(text[at:])])


_LOADED: dict[str, Encoder] = {}


def encoder(source: str) -> Encoder:
    """The encoder for a vocabulary file's content, built once in each process."""
    if source not in _LOADED:
        _LOADED.clear()
        _LOADED[source] = Encoder(Vocabulary(source))
    return _LOADED[source]


def forget() -> None:
    """Drop the encoder with its caches: workers stay for other tasks, which need the memory more than half a second."""
    _LOADED.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


@functools.lru_cache(1)
def token_strings(source: str) -> list[str]:
    """The string of every id, special tokens included."""
    spec = json.loads(source)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = [""] * (max(ids.values()) + 1)
    for string, i in ids.items():
        strings[i] = string
    return strings


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Content of a vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(text: Column, vocabulary: str) -> Column:
    """``ids`` of a text column, packed as little-endian unsigned 32-bit integers, and ``decoded``, their strings joined by spaces.

    One worker does both and then drops the encoder.
    """
    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, string = encoder(vocabulary), token_strings(vocabulary).__getitem__
        for texts in (batch.slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS)):
            ids = [known.encode(t.as_py() or "") for t in texts]
            decoded = (" ".join(map(string, np.frombuffer(i, "<u4").tolist())) for i in ids)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])
        del known
        forget()

    return tokens(text)


def tokenize(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with its packed ``ids``, ``n_tokens`` and ``decoded`` text."""
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(key), encode_and_decode(F.col(text), vocabulary).alias("tokens"))
    return rows.select(key, "tokens.ids", (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"), "tokens.decoded")


def token_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_tokens``, SHA-256 digests of the packed ids and of the decoded text, and the ``ids``."""
    return tokenize(docs, vocabulary, key, text).select(
        key, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "ids")


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return token_digests(load(spark, folder, "documents"), read_vocabulary()).drop("ids")
