"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> pa.Table:
    """At most `limit` documents of every label, chosen by a hash of their ids: text,
    label and `share`, the number of labelled rows that each of them stands for.

    Only ids and labels are ranked; the chosen ids, of bounded number, then meet the texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    # Thinned by hash before ranking: with a margin, so enough rows are left of each label.
    chance = F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) / float(1 << 30)
    thinned = known.join(F.broadcast(sizes), "label").where(chance * F.col("size") <= 2.0 * limit + 100)
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (thinned.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= limit)
              .withColumn("share", F.greatest(F.lit(1.0), F.col("size") / limit)).select("doc_id", "label", "share"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "share").toArrow()
