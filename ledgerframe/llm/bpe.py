"""Byte-pair encoding and decoding of whole texts with a compiled lexicon.

The words of all documents are counted. The most frequent ones and their ids are compiled
into a transducer, which every Python worker maps into memory from one file. Other words
are merged pair by pair, by the ranks of the vocabulary.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.lexicon import Lexicon, build_lexicon
from ledgerframe.llm.text import flat_bytes, ranges, text_blocks
from ledgerframe.llm.tokens import cut_words, tokenizer_path

LEXICON_WORDS = 60_000
REMEMBERED_WORDS = 600_000
BLOCK_BYTES = 4 << 20
# How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself if
    printable, else the next free one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, model = byte_letters(), content["model"]
        ids = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        self.bytes_of = {i: token for token, i in ids.items()}
        self.single = [ids[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.split = regex.compile(SPLIT)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """Merge the lowest-ranked pair (the first of equals) until none is left. A heap
        keeps this near linear for words of any length."""
        ids = [self.single[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*self.merges[pair], k, *pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            _, merged, k, left, right = heapq.heappop(heap)
            r = after[k]
            if ids[k] != left or r >= len(ids) or ids[r] != right:
                continue  # one of them has gone into another pair
            ids[k], ids[r], after[k] = merged, -1, after[r]
            if after[r] < len(ids):
                before[after[r]] = k
                if (pair := (merged, ids[after[r]])) in self.merges:
                    heapq.heappush(heap, (*self.merges[pair], k, *pair))
            if before[k] >= 0 and (pair := (ids[before[k]], merged)) in self.merges:
                heapq.heappush(heap, (*self.merges[pair], before[k], *pair))
        return [i for i in ids if i >= 0]

    def encode(self, part: bytes) -> list[int]:
        text, ids = part.decode(), []
        for piece in self.at_special.split(text) if self.at_special else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
            else:
                for word in self.split.findall(piece):
                    ids += self.merge(word.encode())
        return ids


vocabulary = lru_cache(maxsize=1)(Vocabulary)


class Encoder:
    """Encodes and decodes many texts at a time."""

    def __init__(self, words: Vocabulary, flat: np.ndarray):
        self.words, self.lexicon, self.merged = words, Lexicon(flat), {}
        pieces = [words.bytes_of.get(i, b"") for i in range(max(words.bytes_of) + 1)]
        self.token_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.token_ends = np.append(0, np.cumsum([len(p) for p in pieces]))

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids before each text."""
        distinct, index, first = distinct_words(data, starts)
        if not len(index):
            return np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        number = self.lexicon.find(*flat_bytes(distinct.cast(pa.large_string())))
        new = np.flatnonzero(number < 0)
        if len(self.merged) > REMEMBERED_WORDS:
            self.merged = {}
        other = []
        for word in distinct.take(pa.array(new)).to_pylist():
            if word not in self.merged:
                self.merged[word] = np.array(self.words.encode(word), np.int32)
            other.append(self.merged[word])
        # Ids of words outside the lexicon follow those of the lexicon.
        ids = np.concatenate([self.lexicon.ids, *other])
        lengths = np.array([len(x) for x in other], np.int64)
        begin, count = self.lexicon.ends[number], self.lexicon.ends[number + 1] - self.lexicon.ends[number]
        begin, count = begin.astype(np.int64), count.astype(np.int64)
        begin[new], count[new] = len(self.lexicon.ids) + np.cumsum(lengths) - lengths, lengths
        before = np.append(0, np.cumsum(count[index]))
        return ids[ranges(begin[index], count[index])], before[first]

    def decode(self, ids: np.ndarray) -> str:
        starts = self.token_ends[ids]
        return self.token_bytes[ranges(starts, self.token_ends[ids + 1] - starts)].tobytes().decode("utf-8", "replace")


def distinct_words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct parts that texts can be cut into (see `cut_words`), the part at each
    place, and the number of places before each text."""
    cuts, first = cut_words(data, starts)
    parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    return parts.dictionary, parts.indices.to_numpy(), first


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[bytes]:
    """The `limit` most frequent words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=BLOCK_BYTES):
            words, index, _ = distinct_words(*flat_bytes(block.column("text")))
            yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(np.bincount(index, minlength=len(words)))], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect() if r["word"]]


def share_lexicon(spark: SparkSession, words: list[bytes], path: str) -> str:
    """Compile the words and hand the file to all executors; returns its name there."""
    encode = vocabulary(path).encode
    with tempfile.NamedTemporaryFile(prefix="lexicon-", suffix=".npy", delete=False) as file:
        np.save(file, build_lexicon({w: encode(w) for w in words}))
    spark.sparkContext.addFile(file.name)
    return os.path.basename(file.name)


@lru_cache(maxsize=1)
def shared_encoder(name: str, path: str) -> Encoder:
    return Encoder(vocabulary(path), np.load(SparkFiles.get(name), mmap_mode="r"))


def token_round_trip(spark: SparkSession, docs: DataFrame, path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Encode every whole text and decode its ids: doc_id, n_tokens, ids_sha256 (ids as
    little-endian 32-bit integers) and decoded_sha256 (UTF-8), one row per row of `docs`.
    Null counts as empty, and an empty text has no ids. Other columns are ignored."""
    name = share_lexicon(spark, frequent_words(docs, lexicon_words), path)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(name, path)
        for block in text_blocks(batches, size=BLOCK_BYTES):
            ids, first = encoder.encode(*flat_bytes(block.column("text")))
            own = [ids[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(np.diff(first)),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in own], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        convert, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_round_trip(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
