"""A minimal acyclic transducer that maps words to token ids, kept in one flat file.

Words that end alike share states. Every edge has a number; their sum along a word's path
is the word's place in sorted order, which leads to its ids.
"""

from __future__ import annotations

import numpy as np


def build_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """Compile `words` (not empty) into the array that `Lexicon` reads."""
    states: dict[tuple, int] = {}  # what follows a state -> its number
    follows: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def settle(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in states:
            states[key] = len(follows)
            follows.append(key)
        return states[key]

    path, last = [[False, []]], b""  # the states of the last word, still open
    for word in sorted(words):
        same = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        while len(path) > same + 1:
            done = settle(path.pop())
            path[-1][1].append((last[len(path) - 1], done))
        path += [[False, []] for _ in word[same:]]
        path[-1][0], last = True, word
    while len(path) > 1:
        done = settle(path.pop())
        path[-1][1].append((last[len(path) - 1], done))
    root = settle(path[0])
    size, edges = [0] * len(follows), []  # words below each state; a state's followers come before it
    for state, (final, after) in enumerate(follows):
        size[state] = int(final)
        for byte, target in after:
            edges.append((state << 8 | byte, target, size[state]))
            size[state] += size[target]
    ids = [words[w] for w in sorted(words)]
    parts = [np.array(edges, np.int32).reshape(-1, 3).T.ravel(), np.array([f for f, _ in follows], np.int32),
             np.append(0, np.cumsum([len(x) for x in ids])), np.array([i for x in ids for i in x])]
    return np.concatenate([[root, len(edges), len(follows), len(ids)], *parts]).astype(np.int32)


class Lexicon:
    """Looks up many words at a time."""

    def __init__(self, flat: np.ndarray):
        self.root, edges, states, words = flat[:4].tolist()
        self.keys, self.targets, self.outputs, self.final, self.ends, self.ids = np.split(
            flat[4:], np.cumsum([edges, edges, edges, states, words + 1]))

    def find(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of each word data[starts[i]:starts[i + 1]], or -1."""
        lengths = np.diff(starts)
        state, number = np.full(len(lengths), self.root, np.int32), np.zeros(len(lengths), np.int64)
        alive = np.arange(len(lengths)) if len(self.keys) else np.zeros(0, np.int64)
        if not len(self.keys):
            state[:] = -1
        for k in range(int(lengths.max(initial=0))):
            alive = alive[(lengths[alive] > k) & (state[alive] >= 0)]
            if not len(alive):
                break
            key = (state[alive] << 8) | data[starts[alive] + k]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            state[alive] = np.where(known, self.targets[edge], -1)
            number[alive] += np.where(known, self.outputs[edge], 0)
        return np.where((state >= 0) & (self.final[np.maximum(state, 0)] > 0), number, -1)
