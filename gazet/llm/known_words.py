"""Texts as numbers of the words of a known, bounded set of texts.

Words are told apart by white space and compared by their letters and digits alone, in
lower case. Words of no known text are all -1, so long texts shrink to short arrays.
"""

from __future__ import annotations

import re

import numpy as np

MARKS = re.compile(r"[\W_]+")
KEPT_WORDS = 400_000


def plain(word: str) -> str:
    return MARKS.sub("", word).lower()


class KnownWords:
    def __init__(self, texts: list[str]):
        self.numbers: dict[str, int] = {}
        for text in texts:
            for word in text.split():
                self.numbers.setdefault(plain(word), len(self.numbers))
        self.numbers[""] = -2  # marks alone aren't words
        self.seen: dict[str, int] = {}

    def all(self, text: str) -> np.ndarray:
        """A number for each stretch between white space; -2 if it has no letter or digit."""
        words = text.split()
        if len(self.seen) > KEPT_WORDS:
            self.seen = {}
        for word in [w for w in set(words) if w not in self.seen]:
            self.seen[word] = self.numbers.get(plain(word), -1)
        return np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, and which stretch between white space it is."""
        numbers = self.all(text)
        at = np.flatnonzero(numbers != -2)
        return numbers[at], at


def windows(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size`` known words in a row, by one pass of multiply and add, and where they start."""
    if len(numbers) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    known = numbers >= 0
    at = np.flatnonzero(np.convolve(known, np.ones(size, np.int64), "valid") == size) if known.any() else np.zeros(0, np.int64)
    total = np.zeros(len(at), np.uint64)
    for n in range(size):
        total = (total + numbers[at + n].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total, at


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``wanted``, in the sorted ``keys``) of every equal pair."""
    first, last = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    times = last - first
    asked = np.repeat(np.arange(len(wanted)), times)
    within = np.arange(len(asked)) - np.repeat(np.cumsum(times) - times, times)
    return asked, np.repeat(first, times) + within
