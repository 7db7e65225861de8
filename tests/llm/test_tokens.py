"""Tokenizing, packing, token files and the compiled lexicon, against the tokenizers library."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerframe.llm import tokens
from ledgerframe.llm.bpe import Encoder, token_round_trip, vocabulary
from ledgerframe.llm.grammar import compress
from ledgerframe.llm.lexicon import Lexicon, build_lexicon
from ledgerframe.llm.packing import pack, pack_documents, sum_of_squares
from ledgerframe.llm.text import flat_bytes
from ledgerframe.llm.token_files import read_document, read_token_files, write_token_files
from ledgerframe.llm.tokens import WordTokenizer, encode_words, token_sizes, tokenizer_path
from tests.llm.rows import ODD, documents

PIECES = st.lists(st.sampled_from(["a", "The", " ", "  ", "\n", "\n\n", ".", "...", "'s", "don't", "é", " ", "中", "42",
                                   "<|endoftext|>", "\t", "!?", "ing", "😀", "-"]), max_size=14).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_words_are_encoded_as_one_text(library):
    words = [b"The", b" a", b".", " naïve\n".encode(), b" <|endoftext|>", b"\n", b" 's  ", " 中文".encode(), b" ", b" ing"]
    sizes = []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    ids, counts = encode_words(Watched(), token_sizes(tokenizer_path()), words)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [ids_of(library, w.decode()) for w in words]
    assert sizes == [5]  # four words apart, and all that start with a space and a character


def test_frequent_words_stay_known(library, monkeypatch):
    encoded = []

    def watched(tokenizer, sizes, words):
        encoded.extend(words.to_pylist())
        return encode_words(tokenizer, sizes, words)

    monkeypatch.setattr(tokens, "encode_words", watched)
    encoder = WordTokenizer(tokenizer_path(), limit=8)
    for k in range(30):
        text = f"The cat{k} sat"
        assert encoder.encode(*flat_bytes(pa.array([text])))[0].tolist() == ids_of(library, text)
    assert encoded.count(b"The") == encoded.count(b" sat") == 1
    assert len(encoder.words) <= 8


@settings(max_examples=300, deadline=None)
@given(st.lists(PIECES, min_size=1, max_size=4))
def test_encoders_match_the_library(texts):
    library, words = WordTokenizer(tokenizer_path()), vocabulary(tokenizer_path())
    own = Encoder(words, build_lexicon({w: words.encode(w) for w in (b"The", b" a", b".", b"ing", b" ")}))
    for encoder in (library, own):
        ids, first = encoder.encode(*flat_bytes(pa.array(texts)))
        for k, text in enumerate(texts):
            assert ids[first[k]:first[k + 1]].tolist() == ids_of(library.tokenizer, text)
    assert own.decode(ids[first[0]:first[1]].astype(np.int64)) == texts[0]


def test_lexicon_finds_exactly_its_words():
    words = {w: [k] for k, w in enumerate([b"a", b"ab", b"abc", b"bc", b"", b"zbc"])}
    lexicon = Lexicon(build_lexicon(words))
    asked = [b"abc", b"", b"b", b"zbc", b"abcd", b"a"]
    found = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum([0] + [len(w) for w in asked]))
    assert [sorted(words)[n] if n >= 0 else None for n in found] == [b"abc", b"", None, b"zbc", None, b"a"]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(0, 300), st.integers(0, 300))
def test_grammar_round_trip(ids, a, b):
    ids = np.array(ids, np.uint32)
    grammar = compress(ids, 4, min_uses=2)
    a, b = sorted((min(a, len(ids)), min(b, len(ids))))
    assert grammar.decode().tolist() == ids.tolist() and grammar.decode(a, b).tolist() == ids[a:b].tolist()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_packing_fits_and_leaves_no_gap(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = sum_of_squares(lengths, 20)
    for name in np.unique(sequence):
        own = sorted(zip(offset[sequence == name], lengths[sequence == name]))
        assert [o for o, _ in own] == list(np.cumsum([0] + [n for _, n in own])[:-1]) and sum(n for _, n in own) <= 20


def test_packing_in_blocks_keeps_every_row(spark):
    # Blocks hold 20 times as many pieces as there are lengths, as in production.
    rows = spark.range(8000).selectExpr("id % 900 as doc_id", "1 + (id * 7919) % 100 as length")
    packed = pack(spark, rows, capacity=100, block_pieces=2000).toPandas()
    total = packed.groupby("sequence_id")["length"].sum()
    assert len(packed) == 8000 and total.max() <= 100 and len(total) < 1.02 * packed["length"].sum() / 100 + 1
    packed = packed.sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert pack(spark, rows.limit(0)).count() == 0


def test_odd_documents_through_all_token_jobs(spark, tmp_path, library):
    docs = documents(spark, tmp_path, ODD, repeat=True)
    packed = pack_documents(spark, docs, tokenizer_path()).toPandas()
    coded = token_round_trip(spark, docs, tokenizer_path(), lexicon_words=50).toPandas()
    path = str(tmp_path / "token-files")
    write_token_files(docs, tokenizer_path(), path)
    read = read_token_files(spark, path).toPandas().sort_values("start")
    assert len(coded) == len(read) == len(ODD) + 3 and (packed["piece"] == 0).sum() == len(ODD) + 3
    assert read["doc_id"].is_monotonic_increasing and (read["n_tokens"].cumsum() - read["n_tokens"] == read["start"]).all()
    for doc_id, text in enumerate(ODD):
        ids = np.array(ids_of(library, text) + [0], "<u4")
        own = coded[coded.doc_id == doc_id].iloc[0]
        assert own.n_tokens == len(ids) - 1 and own.ids_sha256 == hashlib.sha256(ids[:-1].tobytes()).hexdigest()
        assert own.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert (read[read.doc_id == doc_id].ids_crc32 == zlib.crc32(ids)).all()
        for p in packed[packed.doc_id == doc_id].itertuples():
            assert p.length <= 2048 and zlib.crc32(ids[p.start:p.start + p.length]) == p.ids_crc32
    assert read_document(spark, path, 5) == ids_of(library, ODD[5]) + [0] and read_document(spark, path, 99) is None
