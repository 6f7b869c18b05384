"""Words of many documents at once, as hashes in one flat array.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  ``bytes.split`` cuts UTF-8 text at exactly
these characters.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

WORD = r"[^\x20\x09-\x0D]+"


class WordHashes(dict):
    """XXH64 of a word's bytes, remembered for the words seen lately."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        h = self[word] = xxhash.xxh64_intdigest(word)
        return h

    def flat(self, docs: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each document's words start (one more entry than documents)."""
        hashes, counts = [], [0]
        for words in docs:
            hashes.append(np.fromiter(map(self.__getitem__, words), np.uint64, len(words)))
            counts.append(len(words))
        return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.cumsum(counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))
