"""Classifiers on held-out texts, and vector search against brute force."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerframe.llm.language import fit_languages, identify_languages
from ledgerframe.llm.neighbours import nearest_vectors
from ledgerframe.llm.quality import fit_quality, score_quality
from ledgerframe.llm.toxicity import fit_toxicity, fold_text, score_toxicity
from tests.llm.rows import ODD, documents

WORDS = {"aa": "the and of ring thing other", "bb": "der und schlag ung lich über", "cc": "que los ción para ñoño está"}


def talk(pick, lang="aa", n=60, extra=()):
    """Made-up sentences of one language's words."""
    return " ".join(pick.choice([*WORDS[lang].split(), *extra]) for _ in range(n))


def sample(rows):
    texts, labels = zip(*rows)
    return pa.table({"text": list(texts), "label": list(labels), "share": [1.0] * len(texts)})


def test_languages(spark, tmp_path):
    pick = random.Random(1)
    trees = fit_languages(sample([(talk(pick, lang), lang) for lang in WORDS for _ in range(20)]))
    texts = [talk(pick, lang, 15) for lang in WORDS for _ in range(10)] + ODD + ["12 34 !"]
    rows = identify_languages(documents(spark, tmp_path, texts), trees).toPandas().set_index("doc_id")
    assert [rows.lang_pred[i] for i in range(30)] == [lang for lang in WORDS for _ in range(10)]
    assert [rows.lang_pred[30 + i] for i in (0, 1, 2, 10, 11)] == ["und"] * 5 and rows.score.between(0, 1).all()


def test_quality(spark, tmp_path):
    pick = random.Random(2)
    junk = lambda: " ".join(w.upper() + "!!" for w in talk(pick).split())
    model = fit_quality(sample([(talk(pick), 1) for _ in range(40)] + [(junk(), 0) for _ in range(40)]))
    rows = score_quality(documents(spark, tmp_path, [talk(pick), junk(), *ODD], repeat=True), model).toPandas()
    scores = rows.groupby("doc_id").score.first()
    assert len(rows) == len(ODD) + 5 and scores[0] > 0.8 > 0.2 > scores[1] and scores.between(0, 1).all()
    assert fit_quality(sample([("one label only", 1)])).score(pa.array(["x", None])).min() > 0.9


def test_fitting_quality_takes_little_memory():
    pick = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = sample([(" ".join("".join(pick.choices(letters, k=6)) for _ in range(300)), k % 2) for k in range(1200)])
    fit_quality(rows.slice(0, 10))  # what is set up once doesn't count
    tracemalloc.start()
    fit_quality(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6


def test_toxicity(spark, tmp_path):
    """`grumpf` and `zonk` are made-up insults; `zonk party` is a harmless phrase."""
    pick = random.Random(3)
    bad = lambda: talk(pick, extra=["grumpf", "zonk"])
    clean = lambda: talk(pick) + " zonk party " + talk(pick)
    model = fit_toxicity(sample([(bad(), 1) for _ in range(60)] + [(clean(), 0) for _ in range(60)]))
    texts = [bad(), clean(), talk(pick) + " GRUMPF " + talk(pick), talk(pick) + " 20nk grуmpf", *ODD]
    assert fold_text("Grуmpf!! 4nd") == " grympf and "
    scores = score_toxicity(documents(spark, tmp_path, texts), model).toPandas().set_index("doc_id").score
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5 and all(scores[4 + i] < 0.5 for i in range(len(ODD)))


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(4)
    vectors = random_.normal(size=(3000, 8)).astype(np.float32)
    vectors[500:900] = vectors[500]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5100, [0.0] * 8, "x"), (5200, [float("nan")] * 8, "x"), (5300, [None] * 8, "x"), (5400, [1.0], "x")]
    table = spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<float>, name string")
    found = nearest_vectors(spark, table).toPandas()
    assert found.query_id.nunique() == 30 and (found.groupby("query_id").size() == 10).all()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        own = own.sort_values("rank")
        assert np.allclose(own.score, far[own.vec_id]) and own.score.is_monotonic_increasing
        hits += len(set(best) & set(own.vec_id))
        if 500 <= query < 900:
            assert own.vec_id.tolist() == best.tolist()
    assert hits >= 270
    assert nearest_vectors(spark, table.limit(0)).count() == 0
    few = nearest_vectors(spark, table.where("vec_id < 4")).toPandas()
    assert few.query_id.tolist() == [0, 0, 0]


def test_tight_groups_still_give_enough_neighbours(spark):
    random_ = np.random.default_rng(6)
    centres = np.repeat(random_.normal(size=(333, 8)) * 100, 12, axis=0)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(centres + random_.normal(size=centres.shape) / 100)],
                                  "vec_id long, embedding array<double>")
    found = nearest_vectors(spark, table).groupBy("query_id").count().collect()
    assert len(found) == 40 and {r["count"] for r in found} == {10}
