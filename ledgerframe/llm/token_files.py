"""Token ids of all documents in compressed files, in order of doc_id.

A shard holds one range of ids in order; its rows are blocks of whole documents. Each
block is a Re-Pair grammar: rules, the length each rule expands to, and the symbols.
The lengths lead to any document of a block without decoding those before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.grammar import Grammar, compress
from ledgerframe.llm.tables import new_store
from ledgerframe.llm.text import flat_bytes, text_blocks
from ledgerframe.llm.tokens import tokenizer_path, word_tokenizer

END_ID = 0
BLOCK_TEXT_BYTES = 3 << 20
BLOCKS = ("shard int, block int, before long, terminals int, doc_ids binary, doc_ends binary, "
          "pairs binary, lengths binary, symbols binary")
DOCUMENTS = "doc_id long, shard int, in_shard long, n_tokens long, ids_crc32 long"
_ID_TYPE, _NO_ID = np.dtype("<i8"), np.iinfo(np.int64).min


def _ids_with_ends(encoder, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block's documents, each followed by the end id, and where each ends."""
    ids, first = encoder.encode(*flat_bytes(block.column("text")))
    return np.insert(ids, first[1:], END_ID), first[1:] + np.arange(1, len(first))


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the ids of every whole text, each text ended by id 0, as a table of blocks.

    A null text is the end id alone. Rows that share a doc_id follow one another; a null
    doc_id comes first.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        size = encoder.tokenizer.get_vocab_size()
        for k, block in enumerate(text_blocks(batches, size=BLOCK_TEXT_BYTES)):
            ids, ends = _ids_with_ends(encoder, block)
            grammar = compress(ids, size)
            doc_ids = block.column("doc_id").fill_null(int(_NO_ID)).to_numpy(zero_copy_only=False)
            arrays = (doc_ids.astype(_ID_TYPE), ends.astype("<i8"), grammar.pairs.astype("<i4"),
                      grammar.lengths.astype("<i8"), grammar.symbols.astype("<i4"))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([k], pa.int32()),
                "before": pa.array([before], pa.int64()), "terminals": pa.array([size], pa.int32()),
                **{name: pa.array([a.tobytes()], pa.binary()) for name, a in
                   zip(("doc_ids", "doc_ends", "pairs", "lengths", "symbols"), arrays)}})
            before += len(ids)

    order = F.col("doc_id").asc_nulls_first()
    (docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order)
     .mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def block_grammar(row: dict) -> Grammar:
    return Grammar(row["terminals"], np.frombuffer(row["pairs"], "<i4").reshape(-1, 2),
                   np.frombuffer(row["lengths"], "<i8"), np.frombuffer(row["symbols"], "<i4"))


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, decoded alone; None when the files do not hold it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for k in np.flatnonzero(np.frombuffer(row["doc_ids"], _ID_TYPE) == doc_id)[:1]:
                    ends = np.frombuffer(row["doc_ends"], "<i8")
                    ids = block_grammar(row).decode(int(ends[k - 1]) if k else 0, int(ends[k]))
                    yield pa.RecordBatch.from_pydict({"ids": pa.array([ids.tolist()], pa.list_(pa.int32()))})

    found = spark.read.parquet(path).mapInArrow(find, "ids array<int>").first()
    return found and found["ids"]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all files: doc_id, start (ids before the document), n_tokens, ids_crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids, ends = block_grammar(row).decode().astype("<u4"), np.frombuffer(row["doc_ends"], "<i8")
                starts = np.append(0, ends[:-1])
                doc_ids = np.frombuffer(row["doc_ids"], _ID_TYPE)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64(), mask=doc_ids == _NO_ID),
                    pa.array(np.full(len(ends), row["shard"]), pa.int32()),
                    pa.array(row["before"] + starts), pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64()),
                ], ["doc_id", "shard", "in_shard", "n_tokens", "ids_crc32"])

    found = new_store(spark, "token-documents").write(spark.read.parquet(path).mapInArrow(documents, DOCUMENTS), "documents")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = (found.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")))
    return (found.join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("base") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, and read them back."""
    path = new_store(spark, "token-files").path("blocks")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path(), path)
    return read_token_files(spark, path)
