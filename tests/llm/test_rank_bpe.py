"""Encoding by token ranks, against the tiktoken library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerframe.llm.perfect_hash import PerfectHash
from ledgerframe.llm.rank_bpe import PRE_TOKENS, rank_encoder, rank_file, rank_round_trip, read_ranks
from ledgerframe.llm.text import flat_bytes
from tests.llm.rows import ODD, documents

PIECES = st.lists(st.sampled_from(["a", "The", " ", "  ", "\n", "\r\n", ".", "...", "'s", "'", "don't", "é", " ", "　", "中", "42", "²",
                                   "<|endoftext|>", "\t", "!?", "ing", "😀", "-", "\x1c", "\x85", "zqxj"]), max_size=14).map("".join)


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("library", pat_str=PRE_TOKENS, mergeable_ranks=read_ranks(rank_file()), special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=4))
def test_encoder_matches_the_library(library, texts):
    encoder = rank_encoder(rank_file())
    ids, first = encoder.encode(*flat_bytes(pa.array(texts)))
    for k, text in enumerate(texts):
        assert ids[first[k]:first[k + 1]].tolist() == library.encode_ordinary(text)
    assert encoder.decode(ids)[0].tobytes().decode() == "".join(texts)


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=60), st.integers(0, 50_000))
def test_merging_bytes_matches_the_library(library, word, k):
    encoder = rank_encoder(rank_file())
    word += list(encoder.ranks)[k] * 2
    assert encoder.merge(word) == library._core_bpe.encode_single_piece(word) or word in encoder.ranks


def test_every_token_has_a_number_of_its_own():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(5000))
    assert PerfectHash(keys[:0]).numbers(keys[:3]).tolist() == [-1] * 3
    with pytest.raises(ValueError):
        PerfectHash(keys[[0, 1, 0]])


def test_odd_documents(spark, tmp_path, library):
    rows = rank_round_trip(documents(spark, tmp_path, ODD, repeat=True), rank_file()).collect()
    assert len(rows) == len(ODD) + 3
    for row in rows:
        text = ODD[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert rank_round_trip(empty, rank_file()).count() == 0
