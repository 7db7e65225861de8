"""Whole columns of text as flat byte arrays, so NumPy can work on many texts at once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more
    entry than texts, the last being the end). A null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def release_memory() -> None:
    """Give memory that this Python process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of about `size` bytes of text; a longer text is a block
    of its own. This bounds the memory of what is computed for each byte."""
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Random odd-free values, fixed by the seed: one per byte, so similar words hash far apart.
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    if n:
        powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_power_tables: dict[str, np.ndarray] = {}


def _power_pair(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _power_tables or len(_power_tables["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _power_tables.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    return _power_tables["up"], _power_tables["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [begin, end), equal for equal bytes wherever
    they stand: a polynomial hash from running sums."""
    up, down = _power_pair(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word (a run of bytes other than ASCII white space), and
    for each text the number of words before it (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text border cuts a word: both sides are words of their own.
    border = starts[1:-1]
    border = border[(border > 0) & (border < len(data))]
    border = border[inside[border] & inside[border + 1]]
    begins[border] = True
    ends[border] = True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return begin, end, np.searchsorted(begin, starts)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word after lower-casing A-Z, and the words before each text."""
    begin, end, first = word_spans(data, starts)
    return span_hashes(lower_ascii(data), begin, end), first


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
