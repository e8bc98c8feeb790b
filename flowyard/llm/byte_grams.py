"""Runs of five bytes, each as one integer: the terms of the toxicity index and
the n-grams of the language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
_SLICE = 1 << 20


def grams(text: bytes) -> Iterator[np.ndarray]:
    """The text's runs of five bytes in order, about a million at a time."""
    for start in range(0, max(0, len(text) - WIDTH + 1), _SLICE):
        part = np.frombuffer(text[start:start + _SLICE + WIDTH - 1], np.uint8).astype(np.int64)
        codes = part[:len(part) - WIDTH + 1].copy()
        for place in range(1, WIDTH):
            codes = codes << 8 | part[place:len(part) - WIDTH + 1 + place]
        yield codes


class GramTable:
    """Looks up which of a text's runs are among the given ones."""

    _FACTOR, _BITS = np.uint64(0x9E3779B97F4A7C15), 20

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values)
        # Most runs are not in the table, which one look at a flag shows.
        self.flags = np.zeros(1 << self._BITS, bool)
        self.flags[self._place(self.values)] = True

    def _place(self, codes: np.ndarray) -> np.ndarray:
        return (codes.view(np.uint64) * self._FACTOR) >> np.uint64(64 - self._BITS)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Places in ``values`` of the codes that are there, repeats included."""
        if not len(self.values):
            return np.zeros(0, np.int64)
        codes = codes[self.flags[self._place(codes)]]
        found = np.minimum(np.searchsorted(self.values, codes), len(self.values) - 1)
        return found[self.values[found] == codes]
