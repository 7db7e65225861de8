"""Known documents on their way through the corpus pipeline. All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import SCHEMA

pick = random.Random(3)


def sentence():
    words = ["".join(pick.choice("abcdefghilmnorstu") for _ in range(pick.randrange(2, 9))) for _ in range(12)]
    return " ".join(words).capitalize() + ". "


def good(n=8):
    return "".join(sentence() for _ in range(n))


def poor():
    return " ".join(pick.choice(["BUY NOW!!!", "$$$", "click", "###", "WIN 1000"]) for _ in range(60))


def test_documents_through_all_stages(spark, tmp_path):
    texts = {k: good() if k % 2 else poor() for k in range(400)}
    labels = [(k, k % 2, 0) for k in range(400)]
    original, passage, missing, twin = good(60), good(3), good(), good()
    texts |= {1000: original, 1001: original.replace(" ", "  "), 1002: original + "one more word",
              1003: good() + passage + good(), 1004: good() + passage + good(), 1005: "", 1006: None}
    rows = [(k, text, "en", "made-up", 0, 1, 2, True) for k, text in texts.items()]
    rows += [(i, text, "en", "made-up", 0, 1, 2, True) for i, text in ((None, missing), (None, poor()), (2000, twin), (2000, poor()))]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert name == "packing" or docs.columns == columns
        after[name] = docs.collect()

    kept = [(r.doc_id, r.text) for r in after["quality"]]
    assert {k for k, _ in kept if k is not None and k < 400} == set(range(1, 400, 2))
    assert [t for k, t in kept if k is None] == [missing] and [t for k, t in kept if k == 2000] == [twin]
    left = {name: {r.doc_id for r in found} for name, found in after.items()}
    assert {1000, 1001, 1002} & left["exact duplicates"] == {1001, 1002}
    assert {1000, 1001, 1002} & left["similar documents"] == {1001} and None in left["similar documents"]
    cut = {r.doc_id: r.text for r in after["repeated passages"]}
    assert passage.strip() in cut[1003] and passage.strip() not in cut[1004] and len(cut[1004]) > 500
    assert left["packing"] == left["repeated passages"]
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048
