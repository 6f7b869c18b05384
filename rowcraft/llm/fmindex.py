"""A compressed FM-index over word numbers, for many searches at once.

The index keeps the Burrows-Wheeler transform of a sequence as a wavelet matrix:
one row of packed bits for each bit of the symbols, with counts every 64 bits.
Backward search narrows the range of suffixes that begin with a pattern, one
symbol at a time from the pattern's end.  All patterns take each step together.

Matching statistics go on from there: the suffixes that begin with the pattern one
place further left are found by one more step, after which the range is widened
again to all suffixes that agree in ``depth`` symbols.  The suffix array itself is
not kept, only one bit for each suffix that starts a new range.
"""

from __future__ import annotations

import numpy as np


class BitRow:
    """Packed bits that answer how many ones come before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of ``symbols`` (numbers from 0) for patterns of ``depth`` symbols.

    The last symbol must be one that no pattern holds.  Suffixes that agree in
    ``depth`` symbols form a group; ``least`` has for each group the least of the
    ``values`` that belong to its suffixes' first symbols.
    """

    def __init__(self, symbols: np.ndarray, depth: int, values: np.ndarray):
        n = len(symbols)
        order = symbols.astype(np.int64)
        reach = 1
        while reach < depth:
            # Suffixes ranked by ``reach`` symbols from here and from a little further on are ranked by more.
            step = min(reach, depth - reach)
            later = np.zeros(n, np.int64)
            later[: n - step] = order[step:] + 1
            order = np.unique(order * (int(order.max()) + 2 if n else 1) + later, return_inverse=True)[1]
            reach += step
        suffixes = np.argsort(order, kind="stable")
        begins = np.diff(order[suffixes], prepend=-1) != 0
        self.begins = BitRow(begins)
        self.firsts = np.flatnonzero(begins)
        self.least = np.minimum.reduceat(values[suffixes], self.firsts) if n else values
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        rest = symbols[suffixes - 1]
        self.rows: list[tuple[int, int, BitRow]] = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length() if n else 1))):
            ones = (rest >> bit & 1).astype(bool)
            self.rows.append((bit, n - int(ones.sum()), BitRow(ones)))
            rest = np.concatenate([rest[~ones], rest[ones]])
        known = np.arange(len(self.smaller) - 1)
        self.start = self._place(known, np.zeros(len(known), np.int64))

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, row in self.rows:
            ones = row.ones(at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes begin that have ``symbol`` before those from ``at`` on."""
        return self.smaller[symbol] - self.start[symbol] + self._place(symbol, at)

    def groups(self, patterns: np.ndarray) -> np.ndarray:
        """For each row of ``patterns`` the group of suffixes that begin with it; -1 if there are none."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self.smaller[-1])
        for symbol in patterns.T[::-1]:
            low, high = self.step(symbol, low), self.step(symbol, high)
        return np.where(low < high, self._group(low), -1)

    def _group(self, at: np.ndarray) -> np.ndarray:
        return self.begins.ones(at + 1) - 1

    def further_left(self, group: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The group of the pattern one place further left, which begins with ``symbol``; it must occur there."""
        return self._group(self.step(symbol, self.firsts[group]))
