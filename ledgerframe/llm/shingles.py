"""Sets of word shingles as sorted hashes, and signatures that similar sets share."""

from __future__ import annotations

import math

import numpy as np

from ledgerframe.llm.text import mix, word_hashes

_SALT = np.uint64(0xD1B54A32D192ED03)
COUNTERS = 1 << 18
PARITY_BITS = 256


def shingle_sets(data: np.ndarray, starts: np.ndarray, words: int) -> list[np.ndarray]:
    """For every text the sorted, distinct hashes of its shingles of `words` words (A-Z
    as a-z). A text with fewer words is one shingle, a text without words has none."""
    hashes, first = word_hashes(data, starts)
    joined = hashes.copy()
    for k in range(1, words):
        joined = mix(joined * _SALT + np.append(hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)))
    sets = []
    for begin, end in zip(first.tolist(), first[1:].tolist()):
        if end - begin >= words:
            sets.append(np.unique(joined[begin:end - words + 1]))
        elif end > begin:
            whole = np.array([end - begin], np.uint64)
            for k in range(begin, end):
                whole = mix(whole * _SALT + hashes[k:k + 1])
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def slots(tokens: np.ndarray) -> np.ndarray:
    """The counter of each token, among `COUNTERS` of them."""
    return (tokens >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def signatures(tokens: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of which two sets share one at least, if they are `percent` similar.

    All sets order their tokens alike, rare ones first (by `counts` of their slots, then
    by value). A set then gives one token more than a similar set may lack. Passages that
    many documents share come last, so they seldom bring documents together.
    Sets so small that similar ones must be equal have no signatures.
    """
    if len(tokens) * (100 - percent) < percent:
        return np.zeros(0, np.uint64)
    shared = -(-percent * len(tokens) // 100)
    return tokens[np.lexsort((tokens, counts[slots(tokens)]))[:len(tokens) - shared + 1]]


def first_tokens(size: int, percent: int) -> int:
    """How many of a set's signatures are enough to meet a similar set that is not smaller:
    the two then share more of their tokens than a set may lack at most."""
    return size - -(-2 * percent * size // (100 + percent)) + 1


def size_class(size: int, percent: int) -> int:
    """Sets that are `percent` similar are in the same class of size or in neighbours."""
    return math.floor(math.log(size) / math.log(100 / percent) + 1e-9)


def range_signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Values of which two sets share one at least, if they are `percent` similar.

    The space of hashes is cut into two parts more than the sets can have differences;
    two parts at least are then equal. A part's signature is a hash of what the set has
    there. A set leaves out its first empty part, as empty parts say little.
    Sets so small that similar ones must be equal have no signatures.
    """
    if len(tokens) * (100 - percent) < percent:
        return np.zeros(0, np.uint64)
    found, own = [], size_class(len(tokens), percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
    for scheme in (own - 1, own):  # as the larger and as the smaller (or equal) of a pair
        largest = (100 / percent) ** (scheme + 1)
        parts = math.floor((100 - percent) / (100 + percent) * largest * (1 + 100 / percent) + 1e-9) + 2
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        at = np.concatenate([[0], np.searchsorted(tokens, edges), [len(tokens)]])
        part = mix((sums[at[1:]] - sums[at[:-1]]) * _SALT + np.arange(parts, dtype=np.uint64) + np.uint64(scheme << 32))
        empty = np.flatnonzero(at[1:] == at[:-1])[:1]
        found.append(np.delete(part, empty))
    return np.concatenate(found)


def parity(tokens: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """Whether the number of tokens in each of `bits` slots is odd, as 64-bit values.

    Where the parities of two sets differ, a token is in only one of them. So the sets
    differ by at least as many tokens as their parities do."""
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def long_parity(tokens: np.ndarray) -> np.ndarray:
    """A parity with a slot for each token at least, so that large sets are told apart too."""
    return parity(tokens, max(PARITY_BITS, 1 << (max(len(tokens), 1) - 1).bit_length()))


def slots_apart(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many slots a parity differs from each row of `others`. Where one has more
    slots, they are first put together to as many as the other has."""
    width = min(len(own), others.shape[1])
    own = np.bitwise_xor.reduce(own.reshape(-1, width), axis=0)
    others = np.bitwise_xor.reduce(others.reshape(len(others), -1, width), axis=1)
    return np.bitwise_count((own ^ others).view(np.uint64)).sum(axis=1, dtype=np.int64)  # of signed values it counts abs()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a & b| >= percent * |a | b|."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)
