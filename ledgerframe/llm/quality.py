"""Text quality by a linear model over n-grams weighted with naive Bayes ratios.

An n-gram's indicator is scaled by the log ratio of its frequency in good and in poor
texts; a linear hinge-loss model is then fitted on these values. N-grams are taken over
bytes, and over words described by their form: case, last character, length, and
whether they repeat an earlier word. Forms carry over to words never seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.linear import fit_logistic, hinge_dual_descent, probability
from ledgerframe.llm.samples import fold, labelled_texts
from ledgerframe.llm.text import flat_bytes, lower_ascii, release_memory, span_hashes, text_blocks, word_spans

SAMPLE_PER_LABEL = 4000
FEATURE_BITS = 17
ACCEPT = 0.7
KEEP_BLOCK_BYTES = 1 << 18  # the features of a block take about 70 times its size

_KIND = np.full(256, 7, np.uint64)  # other punctuation
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b".", b",;:?", b"!")):
    _KIND[list(_bytes)] = _kind


def _word_forms(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    hashes = span_hashes(lower_ascii(data), begin, end)
    repeats = np.zeros(len(begin), np.uint64)
    repeats[1:] = hashes[1:] == hashes[:-1]
    length = np.minimum(end - begin, 31).astype(np.uint64) // np.uint64(4)
    parts = (_KIND[data[begin]], _KIND[data[end - 1]], _KIND[data[np.maximum(end - 2, begin)]], length, repeats)
    form = np.zeros(len(begin), np.uint64)
    for part in parts:
        form = form * np.uint64(8) + part
    return form


def ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of every text: where each text starts, and the n-grams."""
    data, starts = flat_bytes(column)
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    found = []
    if len(data) > 2:
        codes = data.astype(np.uint64)
        codes = (codes[:-2] << np.uint64(16)) | (codes[1:-1] << np.uint64(8)) | codes[2:]
        found.append((text_of[:-2], codes, text_of[:-2] == text_of[2:]))
    begin, end, _ = word_spans(data, starts)
    if len(begin):
        forms, owner = _word_forms(data, begin, end), text_of[begin]
        for n in (1, 2, 3):
            codes = np.full(len(begin) - n + 1 if len(begin) >= n else 0, n, np.uint64)
            for k in range(n):
                codes = (codes << np.uint64(15)) | forms[k:len(codes) + k]
            found.append((owner[:len(codes)], codes + np.uint64(1 << 50), owner[:len(codes)] == owner[n - 1:]))
    if not found:
        return np.zeros(len(starts), np.int64), np.zeros(0, np.int64)
    owner = np.concatenate([o[own] for o, _, own in found]).astype(np.uint64)
    codes = np.concatenate([c[own] for _, c, own in found]) * np.uint64(0x9E3779B97F4A7C15)
    keys = np.unique((owner << np.uint64(FEATURE_BITS)) | (codes >> np.uint64(64 - FEATURE_BITS)))
    return (np.searchsorted(keys, np.arange(len(starts), dtype=np.uint64) << np.uint64(FEATURE_BITS)),
            (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64))


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, column: pa.Array) -> np.ndarray:
        starts, features = ngram_features(column)
        return probability(_margins(self.weights, starts, features), self.slope, self.shift)


def _margins(weights: np.ndarray, starts: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The sum of weights of each text, relative to the root of its number of n-grams."""
    sums = np.concatenate([[0.0], np.cumsum(weights[features])])
    return (sums[starts[1:]] - sums[starts[:-1]]) / np.sqrt(np.maximum(np.diff(starts), 1))


def fit_quality(sample: pa.Table) -> QualityModel:
    """Fit on texts with label 0 or 1. Without both labels every text scores their share."""
    labels = sample["label"].to_numpy().astype(np.int64)
    shares = sample["share"].to_numpy()
    width = 1 << FEATURE_BITS
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(width), 0.0, 4.0 if labels.sum() else -4.0 if len(labels) else 0.0)
    rows: list[np.ndarray] = []  # the n-grams of each text, in half the space
    for chunk in sample.select(["text"]).to_batches(max_chunksize=50):
        starts, features = ngram_features(chunk["text"])
        rows += np.split(features.astype(np.int32), starts[1:-1])
    of_good, of_poor = np.ones(width), np.ones(width)
    for row, label in zip(rows, labels.tolist()):
        (of_good if label == 1 else of_poor)[row] += 1  # a text's n-grams are distinct
    ratio = np.log(of_good / of_good.sum()) - np.log(of_poor / of_poor.sum())
    # Margins of texts that the model has not seen give honest probabilities.
    signs, half = np.where(labels == 1, 1, -1), np.arange(len(labels)) % 2 == 0
    held = np.zeros(len(labels))
    for own in (half, ~half):
        weights = hinge_dual_descent([rows[i] for i in np.flatnonzero(own)], ratio, signs[own]) * ratio
        held[~own] = [weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) for i in np.flatnonzero(~own)]
    slope, shift = fit_logistic(held, labels, shares)
    return QualityModel(hinge_dual_descent(rows, ratio, signs) * ratio, slope, shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score` of every row, from its whole text. Empty and null texts have
    no n-grams and get the model's base score; repeated rows get one score each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(shared.value.score(block.column("text")))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_poor(docs: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores `accept` or more.

    Each row is judged by its own text, so null and repeated ids make no difference."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=KEEP_BLOCK_BYTES):
            yield block.filter(pa.array(shared.value.score(block.column("text")) >= accept))

    return docs.mapInArrow(keep, docs.schema)


def train_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                  sample: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on at most `sample` documents of each quality outside the held-out fold."""
    model = fit_quality(labelled_texts(docs, labels.where(fold(folds) != held_out), "quality", sample))
    release_memory()
    return model


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from 0 to 1."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
