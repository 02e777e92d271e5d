"""A full-text index in small space (FM-index) over a sequence of word numbers.

Patterns are searched backwards, all at once, with ranks from a wavelet
matrix; positions come from a sample of the suffix array.
"""

from __future__ import annotations

import numpy as np

_SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling."""
    rank, step, n = symbols.astype(np.int64), 1, len(symbols)
    while True:
        then = np.zeros(n, np.int64)
        then[: max(0, n - step)] = rank[step:] + 1
        pair = rank * (int(then.max(initial=0)) + 1) + then
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)]) if n else order
        rank = np.empty(n, np.int64)
        rank[order] = new
        if not n or new[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of ``symbols``: whole numbers from 0, where 0 never matches."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols + 1, 0)  # the end is smaller than all
        order = suffix_order(symbols)
        self._last = symbols[order - 1]
        self._below = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        sampled = order % _SAMPLE == 0
        self._sampled, self._sample_rank, self._positions = sampled, np.cumsum(sampled) - 1, order[sampled]
        self._levels, row = [], self._last
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1
            self._levels.append((bit, np.concatenate([[0], np.cumsum(ones)])))
            row = np.concatenate([row[ones == 0], row[ones == 1]])

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before row ``at`` of the last column."""
        first = np.zeros_like(at)
        for bit, ones in self._levels:
            one, zeros = ((symbol >> bit) & 1).astype(bool), len(ones) - 1 - ones[-1]
            at = np.where(one, zeros + ones[at], at - ones[at])
            first = np.where(one, zeros + ones[first], first - ones[first])
        return at - first

    def search(self, words: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each pattern: the ``lengths`` symbols of ``words`` before ``ends``."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self._last))
        for k in range(1, int(lengths.max(initial=0)) + 1):
            live = np.flatnonzero((lengths >= k) & (low < high))
            symbol = words[ends[live] - k].astype(np.int64) + 1
            known = (symbol > 1) & (symbol < len(self._below) - 1)
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self._below[symbol] + self._rank(symbol, low[live])
            high[live] = self._below[symbol] + self._rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these rows start, walking back to a sampled one."""
        rows, steps = rows.copy(), np.zeros_like(rows)
        while len(open_ := np.flatnonzero(~self._sampled[rows])):
            symbol = self._last[rows[open_]]
            rows[open_] = self._below[symbol] + self._rank(symbol, rows[open_])
            steps[open_] += 1
        return self._positions[self._sample_rank[rows]] + steps
