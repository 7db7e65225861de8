"""A minimal perfect hash over a fixed set of keys.

Each level throws the keys that are left at a bit array. A key that lands alone keeps its
bit, the others go on to the next level. The number of a key is the number of set bits
before its own, so n keys get the numbers 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

from ledgerframe.llm.text import mix

SPACE = 2  # bits of a level for each key


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers distinct 64-bit keys; an unknown key gets any number, or -1."""

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("keys repeat")
        self.sizes, bits = [], [np.zeros(0, bool)]
        while len(keys):
            size = SPACE * len(keys) + 1
            place = _place(keys, len(self.sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            self.sizes.append(size)
            bits.append(alone)
            keys = keys[~alone[place]]
        self.bits = np.concatenate(bits)
        self.before = np.cumsum(self.bits) - self.bits

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            place = first + _place(keys[left], level, size)
            hit = self.bits[place]
            found[left[hit]] = self.before[place[hit]]
            left, first = left[~hit], first + size
        return found
