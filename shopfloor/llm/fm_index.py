"""Full-text index of one shard: suffix order, wavelet-tree ranks and sampled positions."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Rank and access over a sequence of small integers, one bit vector per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []  # from the highest bit: ones before each place, number of zeros
        for shift in range(max(1, int(alphabet).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bits))).astype(np.int32)
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``place``, for arrays of both."""
        start = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            right = ((symbol >> shift) & 1).astype(bool)
            place = np.where(right, zeros + ones[place], place - ones[place])
            start = np.where(right, zeros + ones[start], start - ones[start])
        return place - start

    def access(self, place: np.ndarray) -> np.ndarray:
        """The symbols at the given places."""
        symbol = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            right = ones[place + 1] > ones[place]
            symbol |= right.astype(symbol.dtype) << shift
            place = np.where(right, zeros + ones[place], place - ones[place])
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Each 0 ends a run and sorts as a symbol of its own, so no comparison goes
    past the end of a run and the rounds follow the longest run, not the shard.
    """
    n, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum()) - 1).astype(np.int64)
    step = 0
    while True:
        after = np.zeros(n, np.int64)
        if step:
            after[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], np.diff(key[order]) > 0)))
        if rank[order[-1]] == n - 1:
            return order
        step = 2 * step or 1


class FmIndex:
    """Index over runs of positive symbols, each run ended by a 0; the last symbol is a 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int, sample: int = 8):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.tree = WaveletTree(before, alphabet)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet + 1))))
        self.size = len(symbols)
        self.sampled = (order % sample == 0) | (before == 0)  # a walk never leaves its run
        self.slot = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of many patterns at once: the rows [low, high) that begin with each.

        ``patterns`` has a row per pattern, padded with 0 on the left.
        """
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        live = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            live = live[(column[live] > 0) & (high[live] > low[live])]
            symbol = column[live]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step back through the text to the next sampled position."""
        rows, out = rows.copy(), np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            done = self.sampled[rows[open_]]
            out[open_[done]] = self.positions[self.slot[rows[open_[done]]]] + steps
            open_ = open_[~done]
            symbol = self.tree.access(rows[open_])
            rows[open_] = self.first[symbol] + self.tree.rank(symbol, rows[open_])
            steps += 1
        return out
