"""Byte-level byte-pair encoding by a file of token ranks, with two tiers of lookup.

A pre-token that is itself in the vocabulary is resolved by a minimal perfect hash, many at
a time. Any other one starts as linked bytes, which a heap joins in the order of the ranks.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm.perfect_hash import PerfectHash
from ledgerframe.llm.text import flat_bytes, ranges, span_hashes, text_blocks
from ledgerframe.llm.tokens import cut_words

# Splits a text into pre-tokens; no token reaches over their borders.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_BYTES = 4 << 20
REMEMBERED = 300_000  # parts outside the vocabulary whose ids a worker keeps
LONGEST_REMEMBERED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids: a base64 text and a number per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(pieces), np.uint8), np.append(0, np.cumsum([len(p) for p in pieces], dtype=np.int64))


class RankEncoder:
    """Encodes and decodes many texts at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.split = regex.compile(PRE_TOKENS)
        self.known: dict[bytes, bytes] = {}
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.pairs = [ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)]
        by_id = {rank: token for token, rank in ranks.items()}
        self.size = max(by_id) + 1
        self.token_bytes, self.token_starts = _joined([by_id.get(i, b"") for i in range(self.size)])
        tokens = list(ranks)
        data, starts = _joined(tokens)
        keys = span_hashes(data, starts[:-1], starts[1:])
        self.hash = PerfectHash(keys)
        self.id_at = np.empty(len(tokens), np.int64)
        self.id_at[self.hash.numbers(keys)] = list(ranks.values())
        # Tokens that the pattern would not cut: only these can be looked up as they are.
        self.whole = np.zeros(self.size, bool)
        self.whole[[rank for token, rank in ranks.items() if self.pre_tokens(token) == [token]]] = True

    def pre_tokens(self, part: bytes) -> list[bytes]:
        return [word.encode() for word in self.split.findall(part.decode("utf-8", "replace"))]

    def find(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The id of each word data[starts[i]:starts[i + 1]] that is a token, else -1."""
        number, lengths = self.hash.numbers(span_hashes(data, starts[:-1], starts[1:])), np.diff(starts)
        ids = np.where(number >= 0, self.id_at[number], -1)
        ids[(lengths == 0) | (self.token_starts[ids + 1] - self.token_starts[ids] != lengths)] = -1
        asked = np.flatnonzero(ids >= 0)
        if len(asked):  # the hash says where a word would be; its bytes say whether it is there
            sizes = lengths[asked]
            differs = data[ranges(starts[asked], sizes)] != self.token_bytes[ranges(self.token_starts[ids[asked]], sizes)]
            ids[asked[np.logical_or.reduceat(differs, np.cumsum(sizes) - sizes)]] = -1
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Join the two neighbours of lowest rank, the leftmost of equals, until no two make a token.

        Every token is known by the place where it starts. `pair` holds the heap entry, rank
        and place in one number, that its token and the next one have now; older ones are stale.
        """
        n, rank, longest = len(word), self.ranks.get, self.longest
        token, end, before = [self.single[b] for b in word], list(range(1, n + 1)), list(range(-1, n - 1))
        pair = [self.pairs[a << 8 | b] for a, b in zip(word, word[1:])]
        pair = [r * n + k if r >= 0 else -1 for k, r in enumerate(pair)] + [-1]
        heap = [entry for entry in pair if entry >= 0]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            start = entry % n
            if pair[start] != entry:
                continue
            middle = end[start]
            token[start], stop = entry // n, end[middle]
            end[start], pair[middle], pair[start] = stop, -1, -1
            if stop < n:
                before[stop] = start
                if end[stop] - start <= longest and (r := rank(word[start:end[stop]])) is not None:
                    pair[start] = r * n + start
                    heapq.heappush(heap, pair[start])
            if (left := before[start]) >= 0:
                pair[left] = -1
                if stop - left <= longest and (r := rank(word[left:stop])) is not None:
                    pair[left] = r * n + left
                    heapq.heappush(heap, pair[left])
        ids, k = [], 0
        while k < n:
            ids.append(token[k])
            k = end[k]
        return ids

    def _encode_new(self, parts: list[bytes]) -> list[bytes]:
        """The ids, as bytes, of parts that may hold several pre-tokens."""
        words = [self.pre_tokens(part) for part in parts]
        flat = [word for own in words for word in own]
        found = self.find(*_joined(flat)).tolist()
        ids = iter([[i] if i >= 0 else self.merge(word) for i, word in zip(found, flat)])
        return [array("I", [i for _ in own for i in next(ids)]).tobytes() for own in words]

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids before each text."""
        cuts, first = cut_words(data, starts)
        if len(cuts) < 2:
            return np.zeros(0, np.int64), np.zeros(len(starts), np.int64)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [
            None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct, place = parts.dictionary, parts.indices.to_numpy()
        begin = self.find(*flat_bytes(distinct.cast(pa.large_string())))
        count = np.ones(len(begin), np.int64)
        rest = np.flatnonzero((begin < 0) | ~self.whole[begin])
        words = distinct.take(pa.array(rest)).to_pylist()
        new = [word for word in words if word not in self.known]
        coded = dict(zip(new, self._encode_new(new)))
        other = [coded[word] if word in coded else self.known[word] for word in words]
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.known.update((word, ids) for word, ids in coded.items() if len(word) <= LONGEST_REMEMBERED)
        # Every id stands for itself; the ids of other parts follow.
        pool = np.concatenate([np.arange(self.size), np.frombuffer(b"".join(other), "<u4").astype(np.int64)])
        count[rest] = [len(ids) // 4 for ids in other]
        begin[rest] = self.size + np.cumsum(count[rest]) - count[rest]
        ids_before = np.append(0, np.cumsum(count[place]))
        return pool[ranges(begin[place], count[place])], ids_before[first]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the number of bytes before each id."""
        lengths = self.token_starts[ids + 1] - self.token_starts[ids]
        return self.token_bytes[ranges(self.token_starts[ids], lengths)], np.append(0, np.cumsum(lengths))


@lru_cache(maxsize=1)
def rank_encoder(path: str) -> RankEncoder:
    """The encoder of a rank file, built once per Python worker."""
    return RankEncoder(read_ranks(path))


def rank_round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every whole text by the ranks in `path` and decode its ids: doc_id, n_tokens,
    ids_sha256 (ids as little-endian 32-bit integers) and decoded_sha256 (bytes), one row per
    row of `docs`. Special tokens have no meaning: their text is ordinary text. Null counts
    as empty, and an empty text has no ids. Other columns are ignored."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(path)
        for block in text_blocks(batches, size=BLOCK_BYTES):
            ids, first = encoder.encode(*flat_bytes(block.column("text")))
            text, before = encoder.decode(ids)
            coded, cuts, ends = ids.astype("<u4"), first.tolist(), before[first].tolist()
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(np.diff(first)),
                pa.array([hashlib.sha256(coded[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
                pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        convert, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def rank_file() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded by ranks and decoded again."""
    return rank_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), rank_file())
