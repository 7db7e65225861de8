"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame. `run` writes each result
as Parquet on shared storage and reads it again, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import exact_dedup, jaccard, packing, quality, repeats
from ledgerframe.llm.tables import new_store
from ledgerframe.llm.tokens import tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model scores below its threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.drop_poor(docs, quality.train_quality(docs, labels))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, whatever its white space."""
    return exact_dedup.drop_exact_duplicates(spark, docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.drop_similar(spark, docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go."""
    return repeats.drop_repeats(spark, docs).where(F.length(F.trim("text")) > 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all remaining texts in sequences of 2048 tokens."""
    return packing.pack_documents(spark, docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", keep_distinct_texts),
    ("similar documents", keep_dissimilar_texts),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    store = new_store(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = store.write(stage(spark, docs, folder), f"stage_{k}")
    return docs
