"""Best-fit packing of tokenized documents into sequences of a fixed length.

Pieces are placed by the sum-of-squares rule: of all open sequences a piece fits into,
choose the one that makes the sum over all gaps of (open sequences with that gap)^2
smallest. This keeps the gaps varied, so that later pieces find one they fill exactly.
A new sequence is opened only for a piece that fits into none.

Pieces are dealt to blocks that are packed in parallel. Sequences left with a gap are
taken apart, and their pieces are packed again in fewer blocks until one block is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.tables import new_store
from ledgerframe.llm.text import flat_bytes, text_blocks
from ledgerframe.llm.tokens import WordTokenizer, tokenizer_path

SEQUENCE_TOKENS = 2048
END_ID = 0
BLOCK_PIECES = 40_000
BLOCK_TEXT_BYTES = 4 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, placed from the longest to the shortest."""
    open_count = np.zeros(capacity + 1, np.int64)  # by gap; gap 0 is full and never counts
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by this (up to a factor of 2).
        change = open_count[:capacity + 1 - size] - open_count[size:] + 1
        change[0] = -open_count[size]
        change[open_count[size:] == 0] = len(lengths) + 1
        best = int(change.argmin())
        if change[best] <= len(lengths):
            gap = best + size
            chosen = open_by_gap[gap].pop()
            open_count[gap] -= 1
        else:
            gap, chosen, made = capacity, made, made + 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(chosen)
            open_count[gap - size] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every whole text, end it with id 0, and cut it into pieces of `capacity`
    ids, of which the first may be shorter: doc_id, piece, start, length, ids_crc32."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for block in text_blocks(batches, size=BLOCK_TEXT_BYTES):
            ids, first = encoder.encode(*flat_bytes(block.column("text")))
            rows = []
            for doc, begin, end in zip(block.column("doc_id").to_pylist(), first.tolist(), first[1:].tolist()):
                own = np.append(ids[begin:end], np.uint32(END_ID)).astype("<u4")
                edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(own[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """`pieces` (any columns, `length` from 1 to `capacity`) with sequence_id and offset.

    Every row gets a place, repeated rows one each; a sequence has no gap before its
    end. An empty table stays empty.
    """
    store = new_store(spark, "packing")
    # Row numbers must not change when a task is repeated, so they are written.
    pieces = store.write(pieces.withColumn("_item", F.monotonically_increasing_id()), "pieces")

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        sequence, rows["offset"] = sum_of_squares(rows["length"].to_numpy(), capacity)
        # The smallest item number names the sequence: unique, whatever the block.
        rows["sequence_id"] = rows["item"].groupby(sequence).transform("min")
        rows["total"] = rows["length"].groupby(sequence).transform("sum")
        return rows[["item", "length", "sequence_id", "offset", "total"]]

    left, done, before = pieces.select(F.col("_item").alias("item"), "length"), [], None
    while True:
        blocks = max(1, -(-left.count() // block_pieces))
        block = F.pmod(F.xxhash64("item", F.lit(len(done))), F.lit(blocks))
        filled = store.write(left.withColumn("block", block).groupBy("block").applyInPandas(
            fill, "item long, length long, sequence_id long, offset long, total long"), f"filled_{len(done)}")
        if blocks == 1 or before and blocks > before / 2:  # the last block, or too little gained
            break
        done.append(filled.where(F.col("total") == capacity))
        left, before = filled.where(F.col("total") < capacity).select("item", "length"), blocks
    placed = reduce(DataFrame.union, done, filled).select(F.col("item").alias("_item"), "sequence_id", "offset")
    return pieces.join(placed, "_item").drop("_item")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.

    A null or empty text is the end id alone. Documents that share an id are packed one
    by one. Other columns are ignored.
    """
    return pack(spark, token_pieces(docs, tokenizer, capacity), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
