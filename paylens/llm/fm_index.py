"""A full-text index of a sequence of numbers, built and searched with numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank, width = symbols.astype(np.int64), 1
    while True:
        second = np.zeros_like(rank)
        second[:-width] = rank[width:] + 1
        pair = rank * (second.max() + 1) + second
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        width *= 2
        if rank[order[-1]] == len(rank) - 1 or width >= len(rank):
            return order


class WaveletRanks:
    """How often a symbol occurs before a position, from one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for bit in reversed(range((alphabet - 1).bit_length())):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def __call__(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            first = np.where(one, zeros + ones[first], first - ones[first])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - first


class FMIndex:
    """Finds every occurrence of many patterns at once.

    ``symbols`` are positive numbers below ``alphabet``. Every ``sampling``-th
    text position is kept; others are reached by steps back through the text.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, sampling: int = 8):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last, alphabet)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=alphabet))))
        self.sampled = order % sampling == 0
        self.sample_number = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each pattern, by backward search.

        Pattern i is the ``lengths[i]`` symbols of ``text`` from ``starts[i]`` on.
        """
        last = text[starts + lengths - 1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for step in range(1, lengths.max(initial=0)):
            rows = np.flatnonzero((step < lengths) & (low < high))
            symbol = text[starts[rows] + lengths[rows] - 1 - step]
            low[rows] = self.smaller[symbol] + self.ranks(symbol, low[rows])
            high[rows] = self.smaller[symbol] + self.ranks(symbol, high[rows])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the sorted order."""
        at, steps = suffixes.copy(), np.zeros_like(suffixes)
        while len(rows := np.flatnonzero(~self.sampled[at])):
            symbol = self.last[at[rows]]
            at[rows] = self.smaller[symbol] + self.ranks(symbol, at[rows])
            steps[rows] += 1
        return self.samples[self.sample_number[at]] + steps
