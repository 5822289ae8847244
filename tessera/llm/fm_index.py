"""An FM-index over a sequence of integer symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, length = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:-length] = rank[length:] + 1
        pair = rank * (n + 2) + following
        order = np.argsort(pair, kind="stable")
        rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) > 0)
        if rank[order[-1]] == n - 1:
            return order
        length *= 2


class FmIndex:
    """Counts and locates patterns in ``symbols``, which are positive; 0 separates the pieces of the sequence.

    The last column of the sorted rotations is held as a wavelet tree: one
    vector of bits for each binary digit, stored as running counts.  Every
    ``step``-th position is kept; others are found by walking back to one.
    """

    def __init__(self, symbols: np.ndarray, step: int = 8):
        symbols = np.append(symbols, -1) + 1  # the end sorts first
        order = suffix_array(symbols)
        last = symbols[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.size = len(symbols)
        self.ones, self.zeros = [], []
        for digit in reversed(range(int(symbols.max()).bit_length())):
            bits = last >> digit & 1
            self.ones.append((digit, np.concatenate([[0], np.cumsum(bits)])))
            self.zeros.append(len(bits) - int(bits.sum()))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        self.last = symbols[order - 1]
        kept = order % step == 0
        self.kept_before = np.concatenate([[0], np.cumsum(kept)])
        self.kept = order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each row of the last column."""
        begin = np.zeros_like(row)
        for (digit, ones), zeros in zip(self.ones, self.zeros):
            one = (symbol >> digit & 1).astype(bool)
            row = np.where(one, zeros + ones[row], row - ones[row])
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
        return row - begin

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-last row of the suffixes that start with each pattern, one pattern a line."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.size)
        for symbol in patterns.T[::-1] + 1:
            known = symbol < len(self.starts) - 1
            symbol = np.where(known, symbol, 0)
            start = self.starts[symbol]
            low, high = start + self.rank(symbol, low), start + self.rank(symbol, high)
            high = np.where(known, high, low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence at which each row's suffix starts."""
        at, steps = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        while len(left):
            rank = self.kept_before[rows]
            found = self.kept_before[rows + 1] > rank
            at[left[found]] = self.kept[rank[found]] + steps[left[found]]
            left, rows = left[~found], rows[~found]
            steps[left] += 1
            symbol = self.last[rows]
            rows = self.starts[symbol] + self.rank(symbol, rows)
        return at
