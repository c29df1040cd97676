"""Hashes of words for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

MAX_WORDS = 200_000  # words whose hashes a task remembers; it forgets them all beyond that


class WordHashes(dict):
    """64-bit hashes of words, given as bytes."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def runs_of(values: np.ndarray, k: int) -> np.ndarray:
    """The hash of every run of ``k`` consecutive hashes."""
    n = len(values) - k + 1
    runs = np.full(max(n, 0), k, np.uint64)
    for j in range(k if n > 0 else 0):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + values[j : j + n]
        runs ^= runs >> np.uint64(29)
    return runs * np.uint64(0xBF58476D1CE4E5B9)
