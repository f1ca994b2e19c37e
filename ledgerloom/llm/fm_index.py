"""A compressed full-text index over word numbers, for many phrases at once.

The text is cut into runs; each run ends with a separator of its own, and phrases never
cross one. The index holds the Burrows-Wheeler transform of the runs as a wavelet tree
laid out level by level, whose rank queries drive the backward search, and the text
positions of sampled suffixes, from which all others are reached by walking left.
All queries take arrays and advance every phrase together.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order. Symbol 0 separates runs.

    Separators count as different from each other, in text order, so comparing ends at
    the end of a run and the number of doublings follows the longest run.
    """
    n = len(symbols)
    ends = symbols == 0
    separators = int(ends.sum())
    rank = symbols.astype(np.int64) + separators
    rank[ends] = np.arange(separators)
    width = 1
    while True:
        after = np.full(n, -1, dtype=np.int64)
        after[: n - width] = rank[width:]
        pair = rank * (int(max(rank.max(), n)) + 2) + after + 1
        order = np.argsort(pair, kind="stable")
        found = pair[order]
        fresh = np.concatenate(([0], np.cumsum(found[1:] != found[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = fresh
        if fresh[-1] == n - 1:
            return order
        width *= 2


class WaveletRanks:
    """How often a symbol occurs before a position, for arrays of symbols and positions."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.bits = range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1)
        self.zeros: list[np.ndarray] = []
        rest = symbols
        for bit in self.bits:
            one = (rest >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~one))).astype(np.int64))
            rest = np.concatenate((rest[~one], rest[one]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first = np.zeros_like(position)
        for bit, zeros in zip(self.bits, self.zeros):
            one = (symbol >> bit & 1).astype(bool)
            first = np.where(one, zeros[-1] + first - zeros[first], zeros[first])
            position = np.where(one, zeros[-1] + position - zeros[position], zeros[position])
        return position - first


class FMIndex:
    """Finds phrases in runs of word numbers. ``symbols`` uses 1 and up for words and ends with a 0."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.ranks = WaveletRanks(self.last, alphabet)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        starts = np.concatenate(([True], symbols[:-1] == 0))
        self.sampled = ((order % SAMPLE_EVERY == 0) | starts[order])
        self.position = np.where(self.sampled, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the suffixes that begin with each phrase.

        ``phrases`` has one row per phrase, filled from the left; backward search reads
        each from its last word to its first.
        """
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > step) & (low < high))
            if not len(live):
                break
            word = phrases[live, lengths[live] - 1 - step]
            low[live] = self.before[word] + self.ranks.rank(word, low[live])
            high[live] = self.before[word] + self.ranks.rank(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk left until a sampled suffix, then add the steps."""
        rows = rows.copy()
        steps = np.zeros(len(rows), dtype=np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            word = self.last[at]
            rows[walking] = self.before[word] + self.ranks.rank(word, at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.position[rows] + steps
