"""Byte-level byte-pair encoding of many pieces at once in padded matrices, and decoding.

Texts are split into pieces: contractions, words, numbers, symbols and white
space.  Pieces that are new to a task are sorted into buckets by length, and
each bucket is a matrix with one piece a line, padded at the end.  In each round
every line merges its leftmost pair of the smallest rank, closes the gap, and
leaves the matrix when no pair is left.  Pairs are looked up in a hash table.
Very long pieces, such as a page of letters without a space, would need as many
rounds as they have bytes, so their pairs wait in a heap instead.

A null or empty text has no tokens and decodes to nothing.  The strings of
special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import load
from tessera.llm.workers import prepare_workers

RANKS_FILE = "byte_bpe_50k.tiktoken"

# How a text falls into pieces, with L and N for a letter and a digit.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?[^\sLN]+|\s+(?!\S)|\s+"
USUAL_SPLIT = regex.compile(SPLIT.replace("L", r"\p{L}").replace("N", r"\p{N}"))
# Characters whose class depends on the version of Unicode.
UNUSUAL = regex.compile("[^\x00-ԯḀ-ỿ‐-‧‰-⁞、-〩一-龥\U0001f300-\U0001f6d7]")
# Where a long text can be cut without cutting a piece.
BREAK = regex.compile(r"(?<=\S) (?=\S)")
# Characters that are split and pieces that are encoded at a time, and pieces whose ids a task remembers.
CHUNK_CHARS, CHUNK_PIECES, CACHE_SIZE = 500_000, 200_000, 300_000
# Bytes from which on a piece is encoded by itself.
LONG = 512
NEVER = np.int32(2 ** 31 - 1)


@functools.cache
def exact_split() -> regex.Pattern:
    """The splitting pattern with the letters and digits of the reference library's version of Unicode."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    classes = []
    for name in "LN":
        known = tiktoken.Encoding(name, pat_str=rf"\p{{{name}}}", mergeable_ranks=single, special_tokens={})
        codes = np.array(list(map(ord, known.decode_bytes(known.encode_ordinary(everything)).decode())))
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
        classes.append("".join(f"{chr(r[0])}-{chr(r[-1])}" for r in runs))
    letters, digits = classes
    return regex.compile(SPLIT.replace("LN", letters + digits).replace("L", f"[{letters}]").replace("N", f"[{digits}]"))


def pieces(text: str) -> Iterator[list[str]]:
    """The pieces of a text, some hundred thousand characters at a time."""
    split = exact_split() if UNUSUAL.search(text) else USUAL_SPLIT
    at = 0
    while len(text) - at > CHUNK_CHARS and (cut := BREAK.search(text, at + CHUNK_CHARS)):
        yield split.findall(text, at, cut.start())
        at = cut.start()
    yield split.findall(text, at)


class Pairs:
    """A hash table from pairs of neighbouring tokens to the token that they merge into."""

    EMPTY = -1

    def __init__(self, ranks: dict[bytes, int]):
        merges = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        pairs, merged = np.array(list(merges), np.int64), np.array(list(merges.values()), np.int32)
        self.bits = max(4, int(4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, self.EMPTY)
        self.values = np.full(1 << self.bits, NEVER)
        place = self.slot(pairs)
        while len(pairs):
            free = self.keys[place] == self.EMPTY
            self.keys[place[free]] = pairs[free]  # of several, one gets the slot
            settled = self.keys[place] == pairs
            self.values[place[settled]] = merged[settled]
            pairs, merged, place = pairs[~settled], merged[~settled], self.following(place[~settled])

    def slot(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def following(self, place: np.ndarray) -> np.ndarray:
        return (place + 1) & ((1 << self.bits) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, ``NEVER`` if it doesn't merge; padding is negative and never does."""
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        place = self.slot(pairs)
        found = self.values[place]
        missed = np.flatnonzero(self.keys[place] != pairs)
        while len(missed):
            here = place[missed]
            found[missed] = np.where(self.keys[here] == pairs[missed], self.values[here], NEVER)
            missed = missed[(self.keys[here] != pairs[missed]) & (self.keys[here] != self.EMPTY)]
            place[missed] = self.following(place[missed])
        found[pairs < 0] = NEVER
        return found.reshape(left.shape)


class Encoder(dict):
    """Packed ids by piece.  A token's id is its rank."""

    def __init__(self, source: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.splitlines())}
        self.pairs = Pairs(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers.

        Texts are gathered until they have ``CHUNK_PIECES`` pieces, so that many new pieces share a matrix.
        """
        waiting, size = [[]], 0
        for text in texts:
            for part in pieces(text):
                waiting[-1].append(part)
                size += len(part)
                if size >= CHUNK_PIECES:
                    *done, rest = self.pack(waiting)
                    yield from done
                    waiting, size = [[rest]], 0
            waiting.append([])
        yield from self.pack(waiting[:-1])

    def pack(self, texts: list[list[list[str] | bytes]]) -> list[bytes]:
        """The ids of each text, given in parts: lists of pieces, or ids already."""
        wanted = set().union(*(part for parts in texts for part in parts if isinstance(part, list)))
        new = [p for p in wanted if p not in self]
        if len(self) + len(new) > CACHE_SIZE:
            self.clear()
            new = wanted
        self.learn(new)
        return [b"".join(part if isinstance(part, bytes) else b"".join(map(self.__getitem__, part)) for part in parts) for parts in texts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def learn(self, new: Iterable[str]) -> None:
        """Encode pieces, those of similar length together."""
        new = np.array([*new, None], object)[:-1]
        data = [piece.encode() for piece in new]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        starts = np.cumsum(sizes) - sizes
        singles = self.single[np.frombuffer(b"".join(data), np.uint8)]
        for i in np.flatnonzero(sizes > LONG):
            self[new[i]] = self.merge_long(singles[starts[i]:starts[i] + sizes[i]]).tobytes()
        most = 1
        while most <= LONG:
            rows = np.flatnonzero((sizes > most // 2) & (sizes <= most))
            place = np.arange(most)
            tokens = np.where(place < sizes[rows, None], singles.take(starts[rows, None] + place, mode="clip"), np.int32(-1)) if len(rows) else None
            for lines, ids in self.merge(tokens) if len(rows) else ():
                kept = ids >= 0
                ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
                packed = ids[kept].tobytes()
                self.update(zip(new[rows[lines]], (packed[a:b] for a, b in zip([0, *ends], ends))))
            most *= 2

    def merge(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The numbers of the lines that are done after each round, and their padded ids."""
        lines = np.arange(len(tokens))
        ranks = self.pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(lines), np.int64)
            best = ranks[np.arange(len(lines)), at] if ranks.shape[1] else np.full(len(lines), NEVER)
            done = best == NEVER
            yield lines[done], tokens[done]
            if done.all():
                return
            lines, tokens, ranks, at, best = (x[~done] for x in (lines, tokens, ranks, at, best))
            row, place = np.arange(len(lines)), np.arange(tokens.shape[1] - 1)
            tokens[row, at] = best
            tokens = np.take_along_axis(tokens, place + (place > at[:, None]), axis=1)
            place = place[:-1]
            ranks = np.take_along_axis(ranks, place + (place >= at[:, None]), axis=1)
            for shift in (1, 0):  # the pairs that the new token ends and begins
                inside = np.flatnonzero((at >= shift) & (at - shift < len(place)))
                left = at[inside] - shift
                ranks[inside, left] = self.pairs.ranks(tokens[inside, left], tokens[inside, left + 1])

    def merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Ids of one long piece, whose pairs wait in a heap by rank and place."""
        ranks = self.pairs.ranks(tokens[:-1], tokens[1:])
        at = np.flatnonzero(ranks != NEVER)
        heap = list(zip(ranks[at].tolist(), at.tolist(), tokens[at].tolist(), tokens[at + 1].tolist()))
        heapq.heapify(heap)
        ids, size = tokens.tolist(), len(tokens)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        known: dict[tuple[int, int], int] = {}

        def propose(left: int, right: int) -> None:
            pair = ids[left], ids[right]
            if pair not in known:
                known[pair] = int(self.pairs.ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
            if known[pair] != NEVER:
                heapq.heappush(heap, (known[pair], left, *pair))

        while heap:
            rank, left, first, second = heapq.heappop(heap)
            right = after[left]
            if right == size or ids[left] != first or ids[right] != second:
                continue  # one of the two has been merged since
            ids[left], ids[right] = rank, -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
                propose(left, after[left])
            if before[left] >= 0:
                propose(before[left], left)
        ids = np.array(ids, np.int32)
        return ids[ids >= 0]


_LOADED: dict[bytes, Encoder] = {}


def encoder(source: bytes) -> Encoder:
    """The encoder for a rank file's content, built once in each process."""
    if source not in _LOADED:
        _LOADED.clear()
        _LOADED[source] = Encoder(source)
    return _LOADED[source]


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a rank file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(encoder(ranks).encode(t.as_py() or "" for t in texts), pa.binary())

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that packed token ids stand for."""
    @F.arrow_udf("binary")
    def data(packed: pa.Array) -> pa.Array:
        decode_ids = encoder(ranks).decode
        return pa.array((decode_ids(p.as_py() or b"") for p in packed), pa.binary())

    return data(ids)


def tokenize(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key with its packed ``ids``, ``n_tokens`` and the ``decoded`` bytes."""
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(key), encode(F.col(text), ranks).alias("ids"))
    return rows.select(key, "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), decode(F.col("ids"), ranks).alias("decoded"))


def run_byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and the decoded bytes of every document."""
    return tokenize(load(spark, folder, "documents"), read_ranks()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
