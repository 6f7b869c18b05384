"""Groups of linked rows within one task."""

from __future__ import annotations

import numpy as np


class Groups:
    """Groups of the numbers 0..n-1, merged by links given as arrays."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := root[root], root):
                root[:] = up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each number that is not its group's least, and that least number."""
        moved = np.flatnonzero(self.root != np.arange(len(self.root)))
        return moved, self.root[moved]
