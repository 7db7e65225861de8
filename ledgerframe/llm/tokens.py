"""Token ids of whole texts by a public tokenizer, each distinct word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerframe.llm.text import flat_bytes, ranges

# Byte-level tokenizers always end a token before a space that a printable character
# follows. Lead bytes of the blocks that hold Unicode white space are left out.
_WORD_START = np.zeros(256, bool)
_WORD_START[0x21:0x7F] = True
_WORD_START[0xC3:0xE1] = True
_WORD_START[0xE4:0xF5] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True
NEW_WORDS = 20_000


def cut_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut texts so that their parts can be tokenized apart, and the number of
    parts before each text (one more entry than texts).

    Cuts are before a space that starts a word, between a letter and a punctuation mark,
    and on both sides of a single line break between printable characters.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        word, stop = _WORD_START[data], _STOP[data]
        cut[:-2] = (data[:-1] == 0x20) & word[1:]
        cut[1:-1] |= stop[1:] & _LETTER[data[:-1]]
        ascii_end = word & (data < 0x7F)
        line = np.flatnonzero((data[1:-1] == 0x0A) & ascii_end[:-2] & word[2:]) + 1
        cut[line] = cut[line + 1] = True
    cut[starts] = True
    cuts = np.flatnonzero(cut)
    return cuts, np.searchsorted(cuts, starts)


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer of a file, read once per Python worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def token_sizes(path: str) -> np.ndarray:
    """The number of bytes that each id stands for: byte-level tokens have a character for each."""
    vocabulary = load_tokenizer(path).get_vocab(with_added_tokens=True)
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return sizes


def encode_words(tokenizer, sizes: np.ndarray, words: pa.Array | list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has.

    The words are encoded as one text. Those that start with a space and a printable character
    end the token before them wherever they stand; the others come first, each as a text of its own."""
    data, starts = flat_bytes(words if isinstance(words, pa.Array) else pa.array(words, pa.binary()))
    lengths, padded = np.diff(starts), np.append(data, np.zeros(2, np.uint8))
    joins = (lengths > 1) & (padded[starts[:-1]] == 0x20) & _WORD_START[padded[starts[:-1] + 1]]
    apart = [data[starts[k]:starts[k + 1]] for k in np.flatnonzero(~joins).tolist()]
    texts = [*apart, data[np.repeat(joins, lengths)]]
    found = [e.ids for e in tokenizer.encode_batch_fast([t.tobytes().decode() for t in texts], add_special_tokens=False)]
    counts = np.zeros(len(words), np.int64)
    counts[~joins] = [len(x) for x in found[:-1]]
    together = np.array(found[-1], np.uint32)
    counts[joins] = np.diff(np.searchsorted(np.cumsum(sizes[together]), np.cumsum(lengths[joins]), side="right"), prepend=0)
    ids = np.empty(int(counts.sum()), np.uint32)
    own = np.repeat(joins, counts)
    ids[own] = together
    ids[~own] = np.fromiter((i for x in found[:-1] for i in x), np.uint32, int((~own).sum()))
    return ids, counts


class WordTokenizer:
    """Encodes many texts at a time. Ids of words seen before are kept; at `limit` words only
    the most used half stays. With one for each task its memory is free for the next one;
    `word_tokenizer` keeps one, so that later tasks know the words."""

    def __init__(self, path: str, limit: int = 500_000):
        self.tokenizer, self.sizes = load_tokenizer(path), token_sizes(path)
        self.limit = limit
        self.words = pa.array([], pa.large_binary())
        self.uses = np.zeros(0, np.int64)  # how many calls had each word, halved when words go
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the words that most calls had, and none that only one call had."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.limit // 2])
        kept = kept[self.uses[kept] > 1]
        counts = self.ends[kept + 1] - self.ends[kept]
        self.ids, self.ends = self.ids[ranges(self.ends[kept], counts)], np.append(0, np.cumsum(counts))
        self.words, self.uses = self.words.take(pa.array(kept)), self.uses[kept] // 2

    def _add(self, words: pa.Array) -> None:
        found = [encode_words(self.tokenizer, self.sizes, words[k:k + NEW_WORDS]) for k in range(0, len(words), NEW_WORDS)]
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in found)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.concatenate([counts for _, counts in found])))
        self.words = pa.concat_arrays([self.words, words])
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids before each text."""
        cuts, first = cut_words(data, starts)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                      [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = parts.dictionary_encode()
        if len(self.words) + len(coded.dictionary) > self.limit:
            self._forget()
        slot = pc.fill_null(pc.index_in(coded.dictionary, self.words), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(slot < 0)
        if len(new):
            slot[new] = len(self.words) + np.arange(len(new))
            self._add(coded.dictionary.take(pa.array(new)))
        self.uses[slot] += 1
        slot = slot[coded.indices.to_numpy()]
        counts = self.ends[slot + 1] - self.ends[slot]
        before = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ranges(self.ends[slot], counts)], before[first]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
