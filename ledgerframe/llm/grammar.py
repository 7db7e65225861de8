"""Re-Pair grammars over arrays of token ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ledgerframe.llm.text import ranges

COUNTER_BITS = 18
_SPREAD = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)


@dataclass
class Grammar:
    """`symbols` with rules: symbol `terminals + k` stands for the pair `pairs[k]` and
    expands to `lengths[k]` ids."""

    terminals: int
    pairs: np.ndarray  # (rules, 2) int32
    lengths: np.ndarray  # int64
    symbols: np.ndarray  # int32

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while len(symbols) and int(symbols.max()) >= self.terminals:
            rule = symbols >= self.terminals
            at = np.cumsum(1 + rule) - (1 + rule)
            wider = np.empty(len(symbols) + int(rule.sum()), np.int32)
            wider[at[~rule]] = symbols[~rule]
            pairs = self.pairs[symbols[rule] - self.terminals]
            wider[at[rule]], wider[at[rule] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = wider
        return symbols

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids at positions [start, end). Every rule is expanded once, then the symbols that
        hold these positions copy what they stand for."""
        lengths = np.append(np.ones(self.terminals, np.int64), self.lengths)
        sizes = lengths[self.symbols]
        ends = np.cumsum(sizes)
        end = int(ends[-1]) if end is None and len(ends) else end or 0
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, [start, end - 1], side="right")
        skip = start - int(ends[first] - sizes[first])
        ids = self._expand(np.arange(len(lengths), dtype=np.int32)).astype(np.uint32)
        begin = (np.cumsum(lengths) - lengths)[self.symbols[first:last + 1]]
        return ids[ranges(begin, sizes[first:last + 1])][skip:skip + end - start]


def compress(ids: np.ndarray, terminals: int, min_uses: int = 24, rounds: int = 6) -> Grammar:
    """Replace every pair found at least `min_uses` times by a new symbol, and repeat on
    the result. Within a round all frequent pairs are replaced at once, from left to
    right where they overlap."""
    symbols = ids.astype(np.int32)
    pairs, lengths = [np.zeros((0, 2), np.int32)], np.ones(terminals, np.int64)
    for _ in range(rounds):
        if len(symbols) < 2 * min_uses:
            break
        # A frequent pair makes its counter frequent too, so only pairs of such counters are told apart.
        left, right = symbols[:-1].view(np.uint32), symbols[1:].view(np.uint32)
        counter = (left * _SPREAD[0] + right * _SPREAD[1]) >> np.uint32(32 - COUNTER_BITS)
        likely = np.flatnonzero((np.bincount(counter.view(np.int32), minlength=1 << COUNTER_BITS) >= min_uses)[counter])
        coded = pa.array((symbols[likely].astype(np.int64) << 32) | symbols[likely + 1]).dictionary_encode()
        found, pair = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        frequent = np.bincount(pair, minlength=len(found)) >= min_uses
        found = found[frequent]
        if not len(found):
            break
        hit = frequent[pair]
        at, rule = likely[hit], (np.cumsum(frequent) - 1)[pair[hit]]
        # In a run of overlapping pairs every second one is taken.
        index = np.arange(len(at))
        run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, index, 0))
        taken = (index - run_start) % 2 == 0
        at, rule = at[taken], rule[taken]
        new = np.stack([found >> 32, found & 0xFFFFFFFF], axis=1).astype(np.int32)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False  # the second symbol of a pair goes
        symbols[at] = len(lengths) + rule
        symbols = symbols[keep]
        pairs.append(new)
        lengths = np.append(lengths, lengths[new].sum(axis=1))
    return Grammar(terminals, np.concatenate(pairs), lengths[terminals:], symbols)
