"""Decision diagrams whose leaves hold counts.

A diagram has one level for each filter. At every node a document passes or fails that
filter; equal subdiagrams are stored once. Exchanging two neighbouring levels changes only
the nodes of these levels, so all orders of the filters follow from one diagram.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

Counts = tuple[int, ...]


class Node(NamedTuple):
    passed: "Node | None"
    failed: "Node | None"
    total: Counts  # of all documents below


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels k to exchange with k + 1, one after the other, to meet all orders of n levels
    once: the last one sweeps through the others, which take one step of their own at each end."""
    if n < 2:
        return
    down = True
    for step in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if step is not None:
            yield step + down
        down = not down


class Diagram:
    """The counts of every mask of failed filters, for any order of the filters."""

    def __init__(self, filters: str, counts: dict[int, Counts]):
        """`counts` holds the counts for each mask, whose bit k stands for filters[k];
        all have the same number of entries, and missing masks count nothing."""
        self.order, self.nodes = list(filters), {}  # nodes by what lies below them
        zero = (0,) * len(next(iter(counts.values()), ()))

        def build(level: int, mask: int) -> Node:
            if level == len(filters):
                total = counts.get(mask, zero)
                return self.nodes.setdefault(total, Node(None, None, total))
            return self._node(build(level + 1, mask), build(level + 1, mask | 1 << level))

        self.root = build(0, 0)

    def _node(self, passed: Node, failed: Node) -> Node:
        key = id(passed), id(failed)
        if key not in self.nodes:
            self.nodes[key] = Node(passed, failed, tuple(a + b for a, b in zip(passed.total, failed.total)))
        return self.nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters at `level` and below it."""
        done: dict[int, Node] = {}

        def exchange(node: Node, depth: int) -> Node:
            if id(node) not in done:
                if depth < level:
                    new = self._node(exchange(node.passed, depth + 1), exchange(node.failed, depth + 1))
                else:
                    new = self._node(self._node(node.passed.passed, node.failed.passed),
                                     self._node(node.passed.failed, node.failed.failed))
                done[id(node)] = new
            return done[id(node)]

        self.root = exchange(self.root, 0)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """For each filter in order, the counts that it lets through and that it removes,
        of the documents that passed all filters before it."""
        node = self.root
        for name in self.order:
            yield name, node.passed.total, node.failed.total
            node = node.passed

    def orders(self) -> Iterator[tuple[str, list[tuple[str, Counts, Counts]]]]:
        """Every order of the filters with its steps."""
        yield "".join(self.order), list(self.steps())
        for level in neighbour_swaps(len(self.order)):
            self.swap(level)
            yield "".join(self.order), list(self.steps())
