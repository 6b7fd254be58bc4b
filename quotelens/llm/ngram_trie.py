"""A two-level n-gram trie in Elias-Fano form: each word, and below it the words that stood before it."""

from __future__ import annotations

from pathlib import Path

import numpy as np


class Monotone:
    """A non-decreasing sequence. Low parts take whole bytes; high parts are counted out in a bit vector, with a zero after each value of the high part."""

    def __init__(self, low: np.ndarray, high: np.ndarray, shift: int):
        self.low, self.high, self.shift = low, high, shift
        zeros = np.flatnonzero(np.unpackbits(high) == 0)
        # How many members have a high part below h.
        self.first = np.concatenate([[0], zeros - np.arange(len(zeros))])

    @staticmethod
    def encode(values: np.ndarray, folder: Path, name: str) -> Monotone:
        """Write the sequence to two files and map them into memory."""
        spread = int(values[-1]) // len(values) if len(values) else 0
        kind = next(k for k in (np.uint8, np.uint16, np.uint32) if spread < np.iinfo(k).max or k is np.uint32)
        shift = np.iinfo(kind).bits
        high = (values >> shift).astype(np.int64)
        bits = np.zeros((int(high[-1]) + 1 if len(high) else 0) + len(values), dtype=np.uint8)
        bits[high + np.arange(len(values))] = 1
        padded = np.packbits(np.concatenate([bits, np.ones(-len(bits) % 8, np.uint8)]))
        return Monotone(mapped(values.astype(kind), folder / f"{name}.low"), mapped(padded, folder / f"{name}.high"), shift)

    def decode(self) -> np.ndarray:
        high = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return high << self.shift | self.low

    def find(self, values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place of each value between its ``start`` and ``stop``, or -1: the first member not below it, if equal."""
        high = np.minimum(values >> self.shift, len(self.first) - 2)
        low = (values & ((1 << self.shift) - 1)).astype(self.low.dtype)
        a, b = np.maximum(self.first[high], start), np.minimum(self.first[high + 1], stop)
        end = b.copy()
        open_ = np.flatnonzero(a < b)
        while len(open_):
            middle = (a[open_] + b[open_]) // 2
            below = self.low[middle] < low[open_]
            a[open_[below]] = middle[below] + 1
            b[open_[~below]] = middle[~below]
            open_ = open_[a[open_] < b[open_]]
        hit = (a < end) & (values >> self.shift == high)
        hit[hit] = self.low[a[hit]] == low[hit]
        return np.where(hit, a, -1)


def mapped(values: np.ndarray, path: Path) -> np.ndarray:
    """The array, kept in a file and read from there as needed."""
    if not len(values):
        return values
    values.tofile(path)
    return np.memmap(path, values.dtype, "r")


class Trie:
    """Values of (word, context) pairs, both numbered from 0, kept as 16-bit steps between the least and the greatest value."""

    def __init__(self, word: np.ndarray, context: np.ndarray, values: np.ndarray, words: int, contexts: int, folder: Path):
        """Pairs must be sorted and distinct."""
        self.contexts = contexts
        self.pointers = Monotone.encode(np.searchsorted(word, np.arange(words + 1)), folder, "pointers").decode()
        # A word's contexts start where the previous word's end, so the whole level is one rising sequence.
        self.level = Monotone.encode(word * contexts + context, folder, "contexts")
        self.least, greatest = (float(values.min()), float(values.max())) if len(values) else (0.0, 0.0)
        self.step = (greatest - self.least) / 65535 or 1.0
        self.codes = mapped(np.round((values - self.least) / self.step).astype(np.uint16), folder / "values")

    def values(self, word: np.ndarray, context: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """The value of each pair, or that of ``missing`` where the trie doesn't have it."""
        if not len(self.codes):
            return missing
        at = self.level.find(word * self.contexts + context, self.pointers[word], self.pointers[word + 1])
        return np.where(at >= 0, self.least + self.step * self.codes[at], missing)
