"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. A byte costs its code
length under the longest context that the trees hold; where a language has not seen it
there, it pays for an escape to the next shorter context. The statistics are frozen
after training, so the cost of a byte is a table entry and a text's cost is a sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerframe.llm.samples import fold, labelled_texts
from ledgerframe.llm.text import flat_bytes, text_blocks

SAMPLE_PER_LANGUAGE = 600
MAX_CONTEXTS = 6000
UNKNOWN = "und"


@dataclass
class ContextTrees:
    languages: list[str]
    contexts: np.ndarray  # codes of up to three bytes, shorter contexts first
    orders: np.ndarray
    bits: np.ndarray  # (contexts, 256, languages) float32

    def node_table(self) -> np.ndarray:
        """For every three-byte history the longest context that it ends with."""
        table = np.zeros((256, 256, 256), np.uint16)
        for node, (code, order) in enumerate(zip(self.contexts.tolist(), self.orders.tolist())):
            own = [code >> 16 & 255, code >> 8 & 255, code & 255]
            table[tuple([slice(None)] * (3 - order) + own[3 - order:])] = node
        return table.reshape(-1)


def _histories(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, text starts, and the three bytes before each byte (zeros, then
    spaces of the text's own, stand before its start)."""
    data, starts = flat_bytes(pc.utf8_lower(column))
    codes = np.zeros(len(data) + 3, np.int64)
    codes[3:] = data
    before = (codes[:-3] << 16) | (codes[1:-2] << 8) | codes[2:-1]
    first = starts[:-1][np.diff(starts) > 0]
    before[first] = 0
    for k, mask in ((1, 0xFF), (2, 0xFFFF)):
        at = first + k
        at = at[at < len(data)]
        before[at] &= mask
    return data, starts, before


def fit_languages(sample: pa.Table, max_contexts: int = MAX_CONTEXTS) -> ContextTrees:
    """Count contexts and the bytes after them, per language, and price every byte."""
    languages = sorted(set(sample["label"].to_pylist()))
    counts = {}
    for name in languages:
        data, _, before = _histories(sample.filter(pc.equal(sample["label"], name))["text"].combine_chunks())
        counts[name] = np.unique((before << 8) | data, return_counts=True)
    grams = np.concatenate([counts[n][0] for n in languages] or [np.zeros(0, np.int64)])
    uses = np.concatenate([counts[n][1] for n in languages] or [np.zeros(0, np.int64)])
    contexts, orders = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for order in (1, 2, 3):
        code, where = np.unique((grams >> 8) & ((1 << 8 * order) - 1), return_inverse=True)
        often = np.argsort(-np.bincount(where, uses, len(code)), kind="stable")[:max_contexts * (order + 1) // 9]
        contexts.append(np.sort(code[often]))
        orders.append(np.full(len(often), order))
    contexts, orders = np.concatenate(contexts), np.concatenate(orders)
    bits = np.full((len(contexts), 256, len(languages)), 8.0)
    node_of = {(int(o), int(c)): k for k, (o, c) in enumerate(zip(orders, contexts))}
    for order in range(4):
        own = np.flatnonzero(orders == order)
        if not len(own):
            continue
        mask = (1 << 8 * order) - 1
        parent = own if order == 0 else np.array(
            [next(node_of[o, int(c) & ((1 << 8 * o) - 1)] for o in range(order - 1, -1, -1)
                  if (o, int(c) & ((1 << 8 * o) - 1)) in node_of) for c in contexts[own]])
        for k, name in enumerate(languages):
            gram, n = counts[name]
            at = np.minimum(np.searchsorted(contexts[own], (gram >> 8) & mask), len(own) - 1)
            here = contexts[own][at] == ((gram >> 8) & mask)
            seen = np.bincount(at[here] * 256 + (gram[here] & 255), n[here], len(own) * 256).reshape(-1, 256)
            total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
                bits[own, :, k] = np.where(seen > 0, -np.log2(seen / (total + distinct)), escape + bits[parent, :, k])
    return ContextTrees(languages, contexts, orders, bits.astype(np.float32))


def code_lengths(trees: ContextTrees, nodes: np.ndarray, column: pa.Array) -> np.ndarray:
    """Bits that each text costs in each language."""
    data, starts, before = _histories(column)
    if not len(data):
        return np.zeros((len(column), len(trees.languages)))
    cost = trees.bits.reshape(-1, len(trees.languages))[nodes[before].astype(np.int64) * 256 + data]
    sums = np.add.reduceat(cost, np.minimum(starts[:-1], len(data) - 1), axis=0, dtype=np.float64)
    return sums * (np.diff(starts) > 0)[:, None]


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """doc_id, lang_pred and score (the posterior of that language at equal priors) for
    every row. Texts that are null or hold no letter are `und` with score 0; ties go to
    the language that comes first by name."""
    shared, held = docs.sparkSession.sparkContext.broadcast(trees), {}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for block in text_blocks(batches):
            if not held:
                held["nodes"] = trees.node_table()
            texts = pc.fill_null(block.column("text"), "")
            known = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & bool(trees.languages)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                bits = code_lengths(trees, held["nodes"], texts)[known]
                names[known] = np.array(trees.languages, object)[bits.argmin(1)]
                scores[known] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -60)).sum(1)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def train_languages(docs: DataFrame, folds: int = 3, held_out: int = 1, sample: int = SAMPLE_PER_LANGUAGE) -> ContextTrees:
    """Fit on at most `sample` documents of each language outside the held-out fold."""
    return fit_languages(labelled_texts(docs, docs.where(fold(folds) != held_out), "lang", sample))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(docs, train_languages(docs)).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
