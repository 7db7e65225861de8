"""Toxicity by a weighted lexicon matched with Aho-Corasick automata.

Texts are folded first: lower case, look-alike letters and digits as the letters they
stand for, and everything else as a space. The lexicon holds beginnings of words and
whole words that are over-represented in toxic texts. Phrases around them that clean
texts use are exceptions: hits inside such a phrase don't count. The sum of weights is
taken relative to the number of words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.linear import fit_logistic, probability
from ledgerframe.llm.samples import fold, labelled_texts
from ledgerframe.llm.text import text_blocks

SAMPLE_PER_LABEL = 4000
MAX_ENTRIES = 2000
# Cyrillic and Greek letters that look like Latin ones, and digits and signs used for letters.
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
               "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v",
               "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


class _Folding(dict):
    """Translation of single characters, worked out when first met. A sign that stands
    for a letter only does so inside a word, see `fold_text`."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = LOOK_ALIKES.get(char, char if char.isalpha() else " ")
        return self[code]


_FOLDING = _Folding()


def fold_text(text: str | None) -> str:
    """Folded words between single spaces, with one at either end. Trailing `!` marks end
    a sentence and aren't letters."""
    text = (text or "").lower()
    if "!" in text:
        text = " ".join(word.rstrip("!") for word in text.split())
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]  # " beginning" or " word " with its weight
    exceptions: list[str]
    slope: float = 0.0
    shift: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            automaton.add_word(phrase, (len(phrase), None))
        for entry, weight in self.lexicon.items():
            automaton.add_word(entry, (len(entry), weight))
        if len(automaton):
            automaton.make_automaton()
        return automaton


def toxic_density(automaton: ahocorasick.Automaton, text: str | None) -> float:
    """Log of the lexicon weight per word of a text; a low constant without hits."""
    folded = fold_text(text)
    hits = list(automaton.iter(folded)) if len(automaton) else []
    allowed = [(end - length + 1, end) for end, (length, weight) in hits if weight is None]
    total = sum(weight for end, (length, weight) in hits if weight is not None
                and not any(a <= end - length + 1 and end <= b for a, b in allowed))
    return math.log(max(total, 0) / (folded.count(" ") + 20) + 1e-5)


def _candidates(text: str) -> set[str]:
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in (4, 5, 6) if len(w) > k}


def fit_toxicity(sample: pa.Table, max_entries: int = MAX_ENTRIES) -> ToxicityModel:
    """Learn lexicon, exceptions and calibration from texts with label 0 or 1."""
    texts, labels = [fold_text(t) for t in sample["text"].to_pylist()], sample["label"].to_numpy().astype(np.int64)
    if len(np.unique(labels)) < 2:
        return ToxicityModel({}, [], 0.0, 4.0 if labels.sum() else -4.0)
    seen = Counter(), Counter()
    for text, label in zip(texts, labels):
        seen[label].update(_candidates(text))
    n_clean, n_toxic = np.bincount(labels)
    weights = {}
    for entry, n in seen[1].items():
        if n >= 8:
            weight = math.log((n + 0.5) / (n_toxic + 1)) - math.log((seen[0][entry] + 0.5) / (n_clean + 1))
            if weight > 2.5:
                weights[entry] = weight
    lexicon: dict[str, float] = {}
    # Short entries first: a longer one adds nothing where its beginning is listed already.
    for entry in sorted(weights, key=lambda e: (len(e), e)):
        if not any(entry[:k] in lexicon for k in range(5, len(entry))):
            lexicon[entry] = weights[entry]
    lexicon = dict(sorted(lexicon.items(), key=lambda x: (-x[1] * seen[1][x[0]], x[0]))[:max_entries])
    model = ToxicityModel(lexicon, [])
    automaton, phrases = model.automaton(), (Counter(), Counter())
    for text, label in zip(texts, labels):
        near = set()
        for end, (length, _) in automaton.iter(text) if len(automaton) else ():
            start, stop = end - length + 1, text.find(" ", end if text[end] == " " else end + 1)
            near |= {text[start:text.find(" ", stop + 1) + 1], text[text.rfind(" ", 0, start):stop + 1] if start else ""}
        phrases[label].update(p for p in near if p.count(" ") == 3)
    model.exceptions = sorted(p for p, n in phrases[0].items() if n >= 3 and n / n_clean > 2 * phrases[1][p] / n_toxic)
    automaton = model.automaton()
    density = np.array([toxic_density(automaton, t) for t in sample["text"].to_pylist()])
    model.slope, model.shift = fit_logistic(density, labels, sample["share"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id` and `score` of every row, from its whole text. Null and empty texts have
    no hits and score as clean; repeated rows get one score each."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        automaton = model.automaton()
        for block in text_blocks(batches):
            density = np.array([toxic_density(automaton, t) for t in block.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(probability(density, model.slope, model.shift))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def train_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                   sample: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on at most `sample` toxic and clean documents each outside the held-out fold."""
    return fit_toxicity(labelled_texts(docs, labels.where(fold(folds) != held_out), "toxic", sample))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, from 0 to 1."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
