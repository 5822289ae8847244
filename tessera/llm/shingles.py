"""Word shingles of texts as sets of 64-bit hashes, and minhash signatures of these sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5

LOWER = bytes(range(256)).lower()
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Characters hashed at a time, so that a batch of long texts stays small in memory.
CHUNK_BYTES = 1_000_000

_RANDOM = np.random.default_rng(20240229)
BASE = np.uint64(_RANDOM.integers(2 ** 62, 2 ** 63) | 1)
PLACES = _RANDOM.integers(1, 2 ** 63, 16, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, a hash of every word: a run of characters other than ASCII white space."""
    codes = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~SPACE[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    powers = np.cumprod(np.full(int((ends - starts).max()), BASE, np.uint64))
    letters = codes[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(ends - starts) - (ends - starts)
    letters *= powers[np.arange(len(letters)) - np.repeat(first, ends - starts)]
    words = mix(np.add.reduceat(letters, first))
    borders = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts[:-1]]))
    return np.split(words, borders)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct runs of ``size`` words, hashed and sorted; of fewer words, the whole sequence; of none, nothing."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs += words[i:len(words) - size + 1 + i] * PLACES[i]
    return np.unique(mix(runs))


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The shingle set of every text, with A-Z in lower case."""
    chunk, length = [], 0
    for text in texts:
        chunk.append((text or "").encode().translate(LOWER))
        length += len(chunk[-1])
        if length > CHUNK_BYTES:
            yield from (shingle_set(w, size) for w in word_hashes(chunk))
            chunk, length = [], 0
    if chunk:
        yield from (shingle_set(w, size) for w in word_hashes(chunk))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Minhash signature of a set: for each factor, 16 bits of the smallest product."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(factors), 2 ** 32 - 1, np.uint32)
    for i in range(0, len(values), 4096):
        np.minimum(smallest, (values[i:i + 4096, None] * factors).min(axis=0), out=smallest)
    return (smallest * np.uint32(2654435769) >> np.uint32(16)).astype(np.uint16)
