"""Suffix order of many short strings, built column by column in sequential files.

The collection starts with the empty suffix of every string. Each round puts one more
symbol in front of the newest suffix of every string and inserts the results; suffixes
of earlier rounds stay as they are. A suffix `cS` stands after all `cT` with `T` before
`S`, so it is found among the suffixes that start with `c` by the place of `S` alone.
The common prefix of neighbours `cS`, `cT` is one more than that of `S` and `T`: the
minimum of the common prefixes between them. Every round reads one set of files from
front to end and writes the other.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

MAX_PREFIX = 250


def _between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of `values` over each range [first, last]."""
    out = values[first]
    level = (np.frexp((last - first + 1).astype(np.float32))[1] - 1).astype(np.uint8)
    order = np.argsort(level, kind="stable")
    bounds = np.searchsorted(level[order], np.arange(int(level.max(initial=0)) + 2))
    low, span = values, 1
    for begin, end in zip(bounds, bounds[1:]):
        if end > begin and span > 1:
            own = order[begin:end]
            out[own] = np.minimum(low[first[own]], low[last[own] - (span - 1)])
        low, span = np.minimum(low[:-span], low[span:]) if len(low) > span else low, 2 * span
    return out


class _Files:
    """The suffixes found so far, in order, with one file for each property:
    where a suffix begins (`at`), the bytes it shares with the one before it (`prefix`),
    and its first symbol with the place of the rest (`key`)."""

    def __init__(self, folder: str, size: int):
        os.mkdir(folder)
        kinds = {"at": np.int32, "prefix": np.uint8, "key": np.int64}
        self.at, self.prefix, self.key = (np.memmap(os.path.join(folder, name), kind, "w+", shape=size).view(np.ndarray)
                                          for name, kind in kinds.items())


def suffix_order(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the strings data[starts[i]:starts[i + 1]] in sorted order: where
    each begins in `data`, and the bytes it shares with the one before it (up to 250)."""
    begins, ends = (x[np.diff(starts) > 0].astype(np.int32) for x in (starts[:-1], starts[1:]))
    if not len(ends):
        return np.zeros(0, np.int32), np.zeros(0, np.uint8)
    first = np.zeros(len(data) + 1, bool)  # no symbol stands before these
    first[begins] = True
    total = len(ends) + int((ends - begins).sum())
    place_of = (1 << 40) - 1  # the lower bits of a key
    with tempfile.TemporaryDirectory() as folder:
        old, new = (_Files(os.path.join(folder, name), total) for name in ("even", "odd"))
        size = len(ends)
        old.at[:size], old.prefix[:size], old.key[:size] = ends, 0, 0
        newest = np.arange(size)  # places of the suffixes that grow, in order
        while len(newest):
            at = old.at[newest] - 1
            key = ((data[at].astype(np.int64) + 1) << 40) + newest
            order = np.argsort(data[at], kind="stable")
            at, key = at[order], key[order]
            before = np.searchsorted(old.key[:size], key)
            places, grown = before + np.arange(len(key)), size + len(key)

            kept = np.ones(grown, bool)
            kept[places] = False
            for name in ("at", "prefix", "key"):
                getattr(new, name)[:grown][kept] = getattr(old, name)[:size]
            new.at[places], new.key[places] = at, key

            # Neighbours changed at the new suffixes and right behind them.
            changed = np.concatenate([places, places[places + 1 < grown] + 1])
            left, right = new.key[changed - 1], new.key[changed]
            same = np.flatnonzero(left >> 40 == right >> 40)
            shared = np.zeros(len(changed), np.uint8)
            between = _between(old.prefix[:size], (left[same] & place_of) + 1, right[same] & place_of)
            shared[same] = np.minimum(between, MAX_PREFIX - 1) + 1
            new.prefix[changed] = shared

            # Keys name places of this round's order from here on.
            moved = np.repeat(np.arange(len(before) + 1), np.diff(before, prepend=0, append=size))
            new.key[:grown] += np.take(moved, new.key[:grown] & place_of, mode="clip")
            old, new, size = new, old, grown
            newest = places[~first[at]]
        return old.at[len(ends):size].copy(), old.prefix[len(ends):size].copy()
