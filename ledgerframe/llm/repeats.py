"""Passages that occur more than once, found and removed over all documents.

A passage is a string of 100 bytes. A document loses every byte covered by a passage
that also starts earlier: in a document with a smaller id, or before it in the same one.

1. Texts are cut into pieces by content (see `anchors`), so equal passages have the same
   anchor. A piece with the same bytes as an earlier one is repeated as a whole.
2. Different pieces with the same anchor may share some passages. Their bytes are brought
   together by anchor, and a suffix order of the collection (see `collection_bwt`) shows
   which passages are equal. An anchor with very many pieces is divided by the passages.
3. Each document gets its repeated passages and is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.anchors import cut_pieces
from ledgerframe.llm.collection_bwt import MAX_PREFIX, suffix_order
from ledgerframe.llm.tables import new_store, starts_in_order
from ledgerframe.llm.text import flat_bytes, ranges, span_hashes, text_blocks
from ledgerframe.sources.store import TableStore

PASSAGE_BYTES = 100
COLLECTION_BYTES = 250_000
STRINGS_AT_ONCE = 10_000
PIECES = "anchor long, content long, row long, at int, strings int, again boolean"
FOUND = "anchor long, row long, at int, strings int"
BODIES = f"{FOUND}, body binary"
CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def _numbered(store: TableStore, docs: DataFrame) -> DataFrame:
    """`docs` with `row`, a number in order of doc_id that no two rows share: the id itself,
    or, if ids are null or repeat, the position. Positions are written once: rows with equal
    ids have no order of their own, and every later step has to see the same one."""
    known = docs.select("doc_id").groupBy("doc_id").count()
    if known.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    return store.write(starts_in_order(store, docs.withColumn("_one", F.lit(1)), "doc_id", "_one", "row").drop("_one"), "numbered")


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """All pieces of all texts. Of equal pieces in a block of texts only the first still
    has to be compared; the others are marked, which keeps hot passages small."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = cut_pieces(*flat_bytes(block.column("text")), length)
            row = block.column("row").to_numpy()[found["text"]]
            order = np.lexsort((found["at"], row, found["content"], found["anchor"]))
            row, anchor, content, at, strings = row[order], *(found[k][order] for k in ("anchor", "content", "at", "strings"))
            again = np.zeros(len(row), bool)
            again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            # Marked pieces need no company, so their own content spreads them.
            anchor = np.where(again, content + at.astype(np.uint64) + row.astype(np.uint64), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(row), pa.array(at, pa.int32()),
                 pa.array(strings, pa.int32()), pa.array(again)], ["anchor", "content", "row", "at", "strings", "again"])

    return texts.mapInArrow(cut, PIECES)


def _sort_out(pieces: DataFrame) -> DataFrame:
    """Pieces that are repeated as a whole (anchor null), and the first of each kind where
    an anchor has several kinds. Memory stays constant: only the last row is kept back."""

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(part: pa.Table | pa.RecordBatch, keep: np.ndarray, anchored: bool) -> pa.RecordBatch:
            part = part.select(["anchor", "row", "at", "strings"]).filter(pa.array(keep))
            anchor = part.column("anchor") if anchored else pa.nulls(part.num_rows, pa.int64())
            return pa.RecordBatch.from_arrays([anchor, *(part.column(k) for k in ("row", "at", "strings"))], ["anchor", "row", "at", "strings"])

        held, held_shares = None, False  # the last first-of-its-kind, and if an earlier one has its anchor
        for batch in batches:
            again = batch.column("again").to_numpy(zero_copy_only=False)
            yield rows(batch, again, False)
            batch = batch.filter(pa.array(~again)).select(["anchor", "content", "row", "at", "strings"])
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if not batch.num_rows:
                continue
            anchor, content = (batch.column(k).to_numpy() for k in ("anchor", "content"))
            repeated = np.append(False, (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]))
            yield rows(batch, repeated, False)
            firsts = batch.filter(pa.array(~repeated))
            anchor = firsts.column("anchor").to_numpy()
            same = anchor[1:] == anchor[:-1]
            shares = np.append(held_shares, same) | np.append(same, False)
            held, held_shares = firsts.slice(len(anchor) - 1), bool(same[-1]) if len(same) else held_shares
            shares[-1] = False
            yield rows(firsts, shares, True)
        if held is not None:
            yield rows(held, np.array([held_shares]), True)

    return (pieces.repartition("anchor").sortWithinPartitions("anchor", "content", "row", "at").mapInArrow(sort_out, FOUND))


def _binary(data: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The spans of `data` that start at `begin`, as values of their own."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data[ranges(begin, sizes)])])


def _bodies(texts: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """The bytes of the pieces to compare, read from their texts.

    Pieces of an anchor that has more of them than one comparison holds are taken apart
    into their strings, with the hash of a string as its anchor: only equal strings have
    to meet. Of equal ones in a block of texts the first is compared; the others are
    repeated and have no body.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(anchor: np.ndarray, row: np.ndarray, at: np.ndarray, strings: np.ndarray, body: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(row), pa.array(at, pa.int32()),
                                               pa.array(strings, pa.int32()), body], ["anchor", "row", "at", "strings", "body"])

        for block in text_blocks(batches):
            data, starts = flat_bytes(block.column("text"))
            text = pc.list_parent_indices(block.column("parts")).to_numpy()
            anchor, at, strings, hot = (x.to_numpy(zero_copy_only=False) for x in block.column("parts").flatten().flatten())
            row, at = block.column("row").to_numpy()[text], at.astype(np.int64)
            begin, few = starts[text] + at, ~hot
            yield rows(anchor[few], row[few], at[few], strings[few], _binary(data, begin[few], strings[few] + length - 1))
            if not hot.any():
                continue
            begin, at, row = ranges(begin[hot], strings[hot]), ranges(at[hot], strings[hot]), np.repeat(row[hot], strings[hot])
            content = span_hashes(data, begin, begin + length)
            order = np.lexsort((at, row, content))
            begin, at, row, content = begin[order], at[order], row[order], content[order]
            first = np.append(True, content[1:] != content[:-1])
            again = np.flatnonzero(~first)[np.argsort(begin[~first])]
            edge = np.flatnonzero(np.diff(begin[again], prepend=-2) != 1)
            strings, again = np.diff(np.append(edge, len(again))), again[edge]
            # Repeated strings need no company, so their hashes and places spread them.
            yield rows(content[again] + row[again].astype(np.uint64), row[again], at[again], strings, pa.nulls(len(again), pa.binary()))
            firsts = np.flatnonzero(first)
            for part in np.split(firsts, range(STRINGS_AT_ONCE, len(firsts), STRINGS_AT_ONCE)):
                yield rows(content[part], row[part], at[part], np.ones(len(part)), _binary(data, begin[part], np.full(len(part), length)))

    hot = mixed.groupBy("anchor").count().where(F.col("count") * (2 * length) > COLLECTION_BYTES).select("anchor", F.lit(True).alias("hot"))
    # Each of these anchors has over a thousand pieces, so they are few.
    parts = (mixed.join(F.broadcast(hot), "anchor", "left").groupBy("row")
             .agg(F.collect_list(F.struct("anchor", "at", "strings", F.coalesce("hot", F.lit(False)).alias("hot"))).alias("parts")))
    return texts.join(parts, "row").select("row", "text", "parts").mapInArrow(read, BODIES)


def _repeated_inside(rows: list[dict], length: int) -> pa.RecordBatch:
    """Passages of these pieces that another of them holds earlier."""
    data = np.frombuffer(b"".join(r["body"] for r in rows), np.uint8)
    starts = np.append(0, np.cumsum([len(r["body"]) for r in rows]))
    begin, shared = suffix_order(data, starts)
    piece = np.searchsorted(starts, begin, side="right") - 1
    row = np.array([r["row"] for r in rows], np.int64)[piece]
    at = np.array([r["at"] for r in rows], np.int64)[piece] + begin - starts[piece]
    long = starts[piece + 1] - begin >= length
    # Suffixes with the same first `length` bytes stand together.
    kind = np.cumsum(shared < length)[long]
    row, at = row[long], at[long]
    order = np.lexsort((at, row, kind))
    kind, row, at = kind[order], row[order], at[order]
    later = np.append(False, kind[1:] == kind[:-1])[:len(kind)]
    order = np.lexsort((at[later], row[later]))
    row, at = row[later][order], at[later][order]
    edge = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))[:len(row)])
    return pa.RecordBatch.from_arrays([pa.nulls(len(edge), pa.int64()), pa.array(row[edge]), pa.array(at[edge], pa.int32()), pa.array(
        np.diff(np.append(edge, len(row))), pa.int32())], ["anchor", "row", "at", "strings"])


def _compare(bodies: DataFrame, length: int) -> DataFrame:
    """Repeated strings of all pieces, compared in collections of bounded size. Pieces with
    the same anchor are in one collection, or are equal strings (see `_bodies`): then the
    earliest stands for the others in the next collection."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last, alone = [], 0, None, False
        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("body")))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(known), pa.int64()), *(known.column(k) for k in ("row", "at", "strings"))],
                                             ["anchor", "row", "at", "strings"])
            for row in batch.filter(pc.is_valid(batch.column("body"))).to_pylist():
                if row["anchor"] != last:
                    if alone:  # nothing to compare it with
                        size -= len(waiting.pop()["body"])
                    if size > COLLECTION_BYTES:
                        yield _repeated_inside(waiting, length)
                        waiting, size = [], 0
                elif size > 2 * COLLECTION_BYTES:
                    yield _repeated_inside(waiting, length)
                    first = {r["body"]: r for r in reversed(waiting) if r["anchor"] == last}
                    waiting, size = sorted(first.values(), key=lambda r: (r["row"], r["at"])), sum(map(len, first))
                alone = row["anchor"] != last
                waiting.append(row)
                size, last = size + len(row["body"]), row["anchor"]
        if len(waiting) > alone:
            yield _repeated_inside(waiting[:len(waiting) - alone], length)

    return bodies.repartition("anchor").sortWithinPartitions("anchor", "row", "at").mapInArrow(compare, FOUND)


def _cut(texts: DataFrame, length: int, whole_characters: bool) -> DataFrame:
    """Cut every text by its `parts`; other columns pass through."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            out = []
            for text, parts in zip(block.column("text").to_pylist(), block.column("parts").to_pylist()):
                whole = (text or "").encode()
                if not parts:
                    out.append((len(whole), 0, 0, whole))
                    continue
                body = np.frombuffer(whole, np.uint8)
                change = np.zeros(len(body) + 2, np.int32)
                at = np.array([p["at"] for p in parts])
                np.add.at(change, at + 1, 1)
                np.add.at(change, at + np.array([p["strings"] for p in parts]) + length, -1)
                gone = np.cumsum(change)[:-1] > 0  # with one entry before the text
                kept = body[~gone[1:]].tobytes()
                if whole_characters:
                    kept = kept.decode("utf-8", "ignore").encode()
                out.append((len(body), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), *(pa.array([x[k] for x in out], pa.int64()) for k in range(3)), pa.array([x[3] for x in out], pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = texts.select("doc").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return texts.select("doc", "text", "parts").mapInArrow(cut, schema)


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = PASSAGE_BYTES, whole_characters: bool = False) -> DataFrame:
    """Every row of `docs` without the passages of `length` bytes that start earlier too.

    Returns `doc` (a struct of all columns but text), n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept (the bytes left). Null counts as empty; texts shorter than a
    passage stay whole. Of rows with equal ids one counts as the earlier; null ids come
    first. A later copy of a text disappears entirely. `length` is at most MAX_PREFIX.
    With `whole_characters`, what a cut leaves of a split character is not kept either.
    """
    if length > MAX_PREFIX:
        raise ValueError(f"passages of more than {MAX_PREFIX} bytes cannot be compared")
    store = new_store(spark, "repeats")
    docs = _numbered(store, docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"),
                                        "doc_id", "text"))
    texts = docs.select("row", "text")
    found = store.write(_sort_out(_pieces(texts, length)), "found")
    inside = store.write(_compare(_bodies(texts, found.where("anchor is not null"), length), length), "inside")
    repeated = found.where("anchor is null").union(inside)
    parts = repeated.groupBy("row").agg(F.collect_list(F.struct("at", "strings")).alias("parts"))
    return _cut(docs.join(parts, "row", "left"), length, whole_characters)


def drop_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`docs`, all columns in order, with the repeated passages cut from the texts. Where a
    cut splits a character, its remaining bytes go as well."""
    # The step that cuts also drops these bytes: each Python step of a stage has workers of its own, which keep their memory.
    cut = remove_repeats(spark, docs, whole_characters=True)
    return cut.select(*(F.col("kept").cast("string").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when repeated passages of 100 bytes are removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(spark, docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
