"""Finding passages of benchmark items in training documents.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower
case.  Every run of ``WINDOW_WORDS`` words of an item is a test phrase; a
shorter item is one phrase.  Each task indexes its documents shard by shard with
an FM-index, searches it for all phrases backwards, locates the occurrences and
merges them into spans to remove.

A phrase can only lie in a run of words that all occur in the benchmark, so only
such runs, if long enough, enter the index.  A null or empty text has no words.
An item without an id still marks documents, but is not listed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fm_index import FmIndex
from tessera.llm.tables import load
from tessera.llm.workers import prepare_workers

WINDOW_WORDS = 10
# Words of text that make up one indexed shard.
SHARD_WORDS = 2_000_000
# Characters of benchmark items that a task receives, and those whose phrases it holds at a time.
PASS_CHARS, BLOCK_CHARS = 20_000_000, 1_000_000

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
# Bytes of words in lower case; all others become spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases:
    """The distinct test phrases of some benchmark items, as numbers of words from 1 on."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + window]), set()).update([item] if item is not None else [])
        by_length: dict[int, list] = {}
        for phrase in owners:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(phrases), [owners[p] for p in phrases]) for phrases in by_length.values()]
        self.shortest = min(by_length, default=0)

    def runs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words of a document, and the start and end of each run that could hold a phrase."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(numbers > 0, prepend=False, append=False)).reshape(-1, 2)
        return numbers, edges[edges[:, 1] - edges[:, 0] >= self.shortest]


class Shard:
    """Some documents' word runs, indexed together."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.batches: list[pa.RecordBatch] = []
        self.pieces: list[np.ndarray] = []
        self.origins: list[tuple[int, int]] = []  # document and word at which each piece starts
        self.n_words: list[int] = []

    def add(self, batch: pa.RecordBatch) -> None:
        for text in batch.column("text"):
            words = words_of(text.as_py())
            if self.phrases.shortest:
                numbers, runs = self.phrases.runs(words)
                for start, end in runs:
                    self.pieces.append(np.append(numbers[start:end], 0))
                    self.origins.append((len(self.n_words), start))
            self.n_words.append(len(words))
        self.batches.append(batch)

    def hits(self) -> tuple[dict[int, np.ndarray], dict[int, set[str]]]:
        """By document: the positions of its hit words, and the items found in it."""
        if not self.pieces:
            return {}, {}
        index = FmIndex(np.concatenate(self.pieces))
        begins = np.cumsum([0, *map(len, self.pieces)])
        document, word = np.array(self.origins).T
        hit, items = np.zeros(begins[-1] + 1, np.int64), {}
        for patterns, owners in self.phrases.groups:
            low, high = index.search(patterns)
            count = high - low
            phrase = np.repeat(np.arange(len(patterns)), count)
            at = index.locate(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
            np.add.at(hit, at, 1)
            np.add.at(hit, at + patterns.shape[1], -1)
            found = document[np.searchsorted(begins, at, "right") - 1]
            for d, p in np.unique(np.stack([found, phrase]), axis=1).T.tolist():
                items.setdefault(d, set()).update(owners[p])
        at = np.flatnonzero(np.cumsum(hit))
        piece = np.searchsorted(begins, at, "right") - 1
        owner, place = document[piece], word[piece] + at - begins[piece]
        cuts = np.flatnonzero(np.diff(owner)) + 1
        return {int(o[0]): p for o, p in zip(np.split(owner, cuts), np.split(place, cuts)) if len(o)}, items

    def results(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The documents with what was found in them, joined with what earlier blocks of items found."""
        hits, items = self.hits()
        first = 0
        for batch in self.batches:
            columns = {name: batch.column(name) for name in schema.names}
            spans, owners = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for row in range(batch.num_rows):
                if (places := hits.get(first + row)) is not None:
                    known = {w for s in spans[row] for w in range(s["first_word"], s["last_word"] + 1)}
                    spans[row] = spans_of(batch.column("text")[row].as_py(), sorted(known.union(places.tolist())))
                    owners[row] = sorted({*owners[row], *items[first + row]})
            columns["n_words"] = pa.array(self.n_words[first:first + batch.num_rows], pa.int64())
            columns["spans"] = pa.array(spans, schema.field("spans").type)
            columns["items"] = pa.array(owners, schema.field("items").type)
            yield pa.RecordBatch.from_arrays([columns[n].cast(schema.field(n).type) for n in schema.names], schema=schema)
            first += batch.num_rows


def spans_of(text: str, places: list[int]) -> list[dict[str, int]]:
    """Maximal runs of hit words, with the characters they cover."""
    words = list(WORD.finditer(text))
    edges = np.flatnonzero(np.diff(places, prepend=-2) != 1).tolist() + [len(places)]
    return [{"first_word": places[a], "last_word": places[b - 1],
             "start": words[places[a]].start(), "end": words[places[b - 1]].end()} for a, b in zip(edges, edges[1:])]


SPAN = "struct<first_word: long, last_word: long, start: long, end: long>"


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Each document's ``key`` and ``n_words``, the ``spans`` to remove from it, and the ``items`` they come from.

    A large benchmark is searched for in passes over the documents, and each shard of documents is searched
    for one block of a pass after the other, so that what a task holds does not follow the benchmark's size.
    """
    prepare_workers(docs.sparkSession)
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(f"array<{SPAN}>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        out = rows.select("key", *(["text"] if number < passes - 1 else []), "n_words", "spans", "items")
        rows = rows.mapInArrow(searcher([tuple(r) for r in part.collect()], window, out.columns), out.schema)
    return rows.withColumnRenamed("key", key)


def blocks_of(items: list[tuple[str | None, str | None]]) -> list[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, or of one longer item; at least one block."""
    blocks, size = [[]], 0
    for item in items:
        size += len(item[1] or "")
        if size > BLOCK_CHARS and blocks[-1]:
            blocks.append([])
            size = len(item[1] or "")
        blocks[-1].append(item)
    return blocks


def searcher(items: list[tuple[str | None, str | None]], window: int, columns: list[str]):
    """A function that searches the documents of one partition, shard by shard, and returns ``columns``."""
    blocks = blocks_of(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        span = pa.struct([(n, pa.int64()) for n in ("first_word", "last_word", "start", "end")])
        types = {"n_words": pa.int64(), "spans": pa.list_(span), "items": pa.list_(pa.string())}
        phrases = Phrases(blocks[0], window)

        def found(shard: Shard) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([(f.name, types.get(f.name, f.type)) for f in shard.batches[0].schema])
            for block in blocks[1:]:
                done, shard = list(shard.results(schema)), Shard(Phrases(block, window))
                for batch in done:
                    shard.add(batch)
            yield from (batch.select(columns) for batch in shard.results(schema))

        shard = Shard(phrases)
        for batch in batches:
            shard.add(batch)
            if sum(shard.n_words) >= SHARD_WORDS:
                yield from found(shard)
                shard = Shard(phrases)
        if shard.batches:
            yield from found(shard)

    return search


def run_contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = find_passages(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
