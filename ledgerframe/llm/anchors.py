"""Content-defined pieces of texts: equal byte strings fall into pieces with equal keys."""

from __future__ import annotations

import numpy as np

from ledgerframe.llm.text import span_hashes

ANCHOR_BYTES = 40


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(values) - width + 1], low[width - span:]) if width > span else low


def cut_pieces(data: np.ndarray, starts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Cut every text's strings of `length` bytes into pieces.

    Each string has an anchor: of the short strings inside it the one with the lowest
    hash (the first of equals). Neighbouring strings with the same anchor are a piece.
    So equal strings have equal anchors, wherever they stand. Returns for every piece
    the text, the start of its first string in that text, the number of strings, and
    hashes of the anchor and of all its bytes.
    """
    n, width = len(data), length - ANCHOR_BYTES + 1
    none = np.zeros(0, np.int64)
    if n < length:
        return {"text": none, "at": none, "strings": none, "anchor": none.view(np.uint64), "content": none.view(np.uint64)}
    where = np.arange(n - ANCHOR_BYTES + 1)
    hashes = span_hashes(data, where, where + ANCHOR_BYTES)
    lowest = _window_minimum((hashes & np.uint64(0xFFFFFFFF00000000)) | where.astype(np.uint64), width) & np.uint64(0xFFFFFFFF)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = text[:n - length + 1] == text[length - 1:]
    key = np.where(inside, lowest.astype(np.int64), -1)
    edge = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:len(key)] != text[:len(key) - 1])))
    after = np.append(edge[1:], len(key))
    use = key[edge] >= 0
    edge, after = edge[use], after[use]
    return {"text": text[edge], "at": edge - starts[text[edge]], "strings": after - edge,
            "anchor": hashes[key[edge]], "content": span_hashes(data, edge, after + length - 1)}
