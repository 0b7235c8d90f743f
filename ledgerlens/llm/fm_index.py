"""An FM-index over numbered words, searched for many patterns at once with numpy."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A bit vector that counts its set bits before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words))[:-1]].astype(np.int32)

    def __call__(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers kept as one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, size: int) -> None:
        self.levels = []
        for digit in reversed(range(max(1, int(size - 1).bit_length()))):
            ones = (values >> digit & 1).astype(bool)
            self.levels.append((digit, BitRanks(ones), int((~ones).sum())))
            values = np.concatenate([values[~ones], values[ones]])
        self.first = self._walk(np.arange(size), np.zeros(size, np.int64))

    def _walk(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, ranks, zeros in self.levels:
            ones = ranks(at)
            at = np.where(values >> digit & 1, zeros + ones, at - ones)
        return at

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its position."""
        return self._walk(values, at) - self.first[values]


class FmIndex:
    """Counts the occurrences of patterns of up to ``depth`` numbers in ``text``.

    Suffixes are ordered by their first ``depth`` numbers only, which is all that such
    patterns can tell apart.
    """

    def __init__(self, text: np.ndarray, size: int, depth: int) -> None:
        text, size = np.r_[text.astype(np.int64), size], size + 1  # an end mark, so that no pattern runs on at the start
        self.text = text
        ranks, reach = text, 1
        while True:
            keys = ranks * (ranks.max(initial=0) + 2)
            keys[: len(text) - reach] += ranks[reach:] + 1
            order = np.argsort(keys, kind="stable")
            reach *= 2
            ordered = keys[order]
            ranks = np.empty(len(text), np.int64)
            ranks[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
            if reach >= min(depth, len(text)) or ranks.max() == len(text) - 1:
                break
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=size))]
        self.tree = WaveletMatrix(text[order - 1], size)

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Whether each piece of the text of this length occurs elsewhere too, by backward search."""
        found = np.zeros(len(starts), bool)
        last = self.text[starts + length - 1]
        rows, low, high = np.arange(len(starts)), self.starts[last], self.starts[last + 1]
        for step in range(length - 2, -1, -1):
            several = high - low > 1
            rows, low, high = rows[several], low[several], high[several]
            value = self.text[starts[rows] + step]
            low, high = (self.starts[value] + self.tree.rank(value, at) for at in (low, high))
        found[rows[high - low > 1]] = True
        return found
