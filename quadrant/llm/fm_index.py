"""A full-text index over a sequence of symbols, built and asked with numpy.

The index is the Burrows-Wheeler transform of the sequence with a wavelet
matrix for ranks. Symbol 0 separates runs; patterns never contain it.
"""

from __future__ import annotations

import numpy as np

from quadrant.llm.arrays import ranges

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions ordered by the suffixes that start there. Separators differ
    from each other, so a comparison ends at the next one."""
    n = len(symbols)
    separators = symbols == 0
    rank = symbols.astype(np.int64) + n
    rank[separators] = np.arange(int(separators.sum()))
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        order = np.lexsort((following, rank))
        new = np.empty(n, np.int64)
        changed = (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)
        new[order] = np.append(0, np.cumsum(changed))
        rank, step = new, step * 2
        if changed.all() or step >= n:
            return order


class FMIndex:
    def __init__(self, symbols: np.ndarray):
        """``symbols`` starts and ends with a separator."""
        self.order = suffix_order(symbols)
        before = symbols[self.order - 1]
        self.below = np.append(0, np.cumsum(np.bincount(symbols)))
        self.levels = []
        current = before
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = current >> bit & 1
            self.levels.append((bit, np.append(0, np.cumsum(1 - ones)), np.append(0, np.cumsum(ones))))
            current = np.concatenate([current[ones == 0], current[ones == 1]])
        self.before = before
        # Positions after a separator are kept too: no walk has to cross one.
        self.sampled = (self.order % SAMPLE_EVERY == 0) | (before == 0)
        self.positions = np.where(self.sampled, self.order, -1)
        del self.order

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        begin, end = np.zeros_like(rows), rows
        for bit, zeros, ones in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            begin = np.where(one, zeros[-1] + ones[begin], zeros[begin])
            end = np.where(one, zeros[-1] + ones[end], zeros[end])
        return end - begin

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that start with each pattern.
        Patterns are aligned to the right of the matrix."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.before))
        for step in range(1, patterns.shape[1] + 1):
            at = np.flatnonzero((lengths >= step) & (high > low))
            symbols = patterns[at, -step]
            known = symbols < len(self.below) - 1
            low[at[~known]] = high[at[~known]] = 0
            at, symbols = at[known], symbols[known]
            low[at] = self.below[symbols] + self.rank(symbols, low[at])
            high[at] = self.below[symbols] + self.rank(symbols, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start in the sequence."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        left = np.flatnonzero(~self.sampled[rows])
        while len(left):
            symbols = self.before[rows[left]]
            rows[left] = self.below[symbols] + self.rank(symbols, rows[left])
            steps[left] += 1
            left = left[~self.sampled[rows[left]]]
        return self.positions[rows] + steps

    def occurrences(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern number and position of every occurrence."""
        low, high = self.search(patterns, lengths)
        found = np.maximum(high - low, 0)
        return np.repeat(np.arange(len(patterns)), found), self.locate(ranges(low, found))
