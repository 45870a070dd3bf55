"""Compressed full-text index over sequences of integers."""

import numpy as np


class FmIndex:
    """FM-index of a sequence: its Burrows-Wheeler transform in a wavelet
    matrix of packed bits. ``order`` lists the positions of the sequence by
    the ``depth`` symbols from there on, so patterns of up to ``depth``
    symbols can be searched. Symbols are dense integers from 0; the sequence must
    end with 0, and patterns must not hold it."""

    def __init__(self, sequence: np.ndarray, depth: int = 16):
        n = len(sequence)
        rank, step = sequence.astype(np.int64), 1
        while step < depth:
            ahead = np.full(n, -1)
            ahead[:n - step] = rank[step:]
            _, rank = np.unique(rank * (n + 1) + ahead + 1, return_inverse=True)
            step *= 2
        self.order = np.argsort(rank, kind="stable")
        last = sequence[self.order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        self._levels = []
        for bit in reversed(range(max(1, int(sequence.max()).bit_length()))):
            ones = (last >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -n % 64, bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)])
            self._levels.append((bit, packed, counts, n - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        symbols = np.arange(len(self.starts) - 1)
        self._first = self._descend(symbols, np.zeros_like(symbols))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self._levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[word] + np.bitwise_count(packed[word] & below)
            at = np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of ``order`` for patterns with ``symbol`` put in front of
        those of the ranges ``lo`` to ``hi``."""
        base = self.starts[symbol] - self._first[symbol]
        return base + self._descend(symbol, lo), base + self._descend(symbol, hi)
