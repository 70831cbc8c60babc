"""An FM-index over integer sequences: finds many patterns at once by backward search."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


class WaveletTree:
    """How often a symbol occurs before a position, from one row of bits per binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.ones, self.zeros, self.digits = [], [], digits
        for d in range(digits - 1, -1, -1):
            bit = (symbols >> d) & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(symbols) - int(ones[-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """For each pair, the occurrences of the symbol among the first ``before``."""
        start, end = np.zeros_like(before), before
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = (symbols >> (self.digits - 1 - level)) & 1 == 1
            a, b = ones[start], ones[end]
            start, end = np.where(bit, zeros + a, start - a), np.where(bit, zeros + b, end - b)
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at some positions."""
        found = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            a = ones[at]
            bit = ones[at + 1] > a
            found = found * 2 + bit
            at = np.where(bit, zeros + a, at - a)
        return found


def _suffix_order(text: np.ndarray, longest_run: int) -> np.ndarray:
    """Positions in the order of their suffixes; each 0 ends a run and counts as unlike every other 0."""
    ends = np.flatnonzero(text == 0)
    rank = text + len(ends)
    rank[ends] = np.arange(len(ends))
    n, width = len(text), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        width *= 2
        if width > longest_run or int(rank.max()) == n - 1:
            return order


class FMIndex:
    """Index of runs of symbols above 0, each run ended by a 0."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        text = text.astype(np.int64)
        ends = np.flatnonzero(text == 0)
        run_start = np.concatenate([[0], ends + 1])
        order = _suffix_order(text, int(np.diff(run_start).max(initial=1)))
        self.tree = WaveletTree(text[order - 1], max(1, int(n_symbols).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        # Every run's start is a sample, so no walk to the left leaves its run.
        at = np.arange(len(text)) - run_start[np.searchsorted(run_start, np.arange(len(text)), "right") - 1]
        sampled = at[order] % SAMPLE == 0
        self.sampled, self.samples = np.concatenate([[0], np.cumsum(sampled)]), order[sampled]
        self.size = len(text)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one rows of each pattern's suffixes. Patterns fill their rows from the right."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        live = np.arange(len(patterns))
        for step in range(1, patterns.shape[1] + 1):
            live = live[(lengths[live] >= step) & (low[live] < high[live])]
            if not len(live):
                break
            symbols = patterns[live, -step]
            low[live] = self.smaller[symbols] + self.tree.rank(symbols, low[live])
            high[live] = self.smaller[symbols] + self.tree.rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk left until a sampled one."""
        found, steps, left = np.zeros_like(rows), 0, np.arange(len(rows))
        while len(rows):
            known = self.sampled[rows + 1] > self.sampled[rows]
            found[left[known]] = self.samples[self.sampled[rows[known]]] + steps
            left, rows = left[~known], rows[~known]
            symbols = self.tree.access(rows)
            rows = self.smaller[symbols] + self.tree.rank(symbols, rows)
            steps += 1
        return found
