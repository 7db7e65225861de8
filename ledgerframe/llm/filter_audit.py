"""How document filters interact: what each one removes, in every order they can run in.

Spark counts the documents of each part by the set of filters they fail. From these counts,
at most 32 sets for each part, a decision diagram yields the steps of all orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.diagrams import Diagram
from ledgerframe.llm.tables import new_store

FILTERS = "ABCDE"  # few words, few distinct words, many capitals, symbols, repeated text
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SPACES = r"[\x20\x09-\x0D]+"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as a number with one bit for each."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < MIN_WORDS,
             100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.char_length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones by part and by set of failed filters (`mask`).

    All copies of a text fail filter E but the one with the smallest id. So documents are
    counted twice, once all of them and once only the first of each text, and no row has to
    meet its copies: both counts are added up before the shuffle. Texts are read once.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    facts = new_store(docs.sparkSession, "filter-audit").write(
        docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
                    text_failures(text).alias("mask")), "facts")
    rows = facts.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    measures = [F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "mask", "good", "toxic")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.*").groupBy("part", "mask").agg(*measures)
    repeated = F.lit(1 << FILTERS.index("E"))
    names = ["documents", "good", "toxic"]
    moved = firsts.select("part", (F.col("mask") + repeated).alias("mask"), *[(-F.col(n)).alias(n) for n in names])
    everything = rows.groupBy("part", "mask").agg(*measures).withColumn("mask", F.col("mask") + repeated)
    return (everything.unionByName(firsts).unionByName(moved).groupBy("part", "mask")
            .agg(*[F.sum(n).alias(n) for n in names]))


def interaction_steps(part: str, counts: dict[int, tuple[int, int, int]]) -> Iterator[tuple]:
    """The report rows of one part from its (documents, good, toxic) by failed filters."""
    fails = {name: sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k, name in enumerate(FILTERS)}
    alone = {name: counts.get(1 << k, (0,))[0] for k, name in enumerate(FILTERS)}
    orders = list(Diagram(FILTERS, counts).orders())
    shapley = dict.fromkeys(FILTERS, 0)
    for _, steps in orders:
        for name, _, removed in steps:
            shapley[name] += removed[0]
    for order, steps in orders:
        for k, (name, kept, removed) in enumerate(steps):
            yield (part, order, k + 1, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2],
                   shapley[name])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each part of the corpus.

    A part is a value of `lang`; a null one is the empty text. Filters fail texts with under
    200 words (A), under 50 % distinct words (B), over 3 % capitals (C), a symbol of #$%&*|
    (D), or the text of a document with a smaller id (E). A null text is empty and so fails
    A only, or A and E. A null id comes after all others, and rows of equal id and text
    count as copies of one of them. Labels that are missing, null or other than 1 count as 0; if a
    document has several, the highest counts. No rows give no report. Other columns are ignored.

    Columns: part, filter_order, step, then numbers of documents: `kept` after the step,
    `removed` by it, `redundant` (failing too, but removed before), `unique_fails` (failing no
    other filter), `good_lost` and `toxic_lost` (removed here and labelled so), and `shapley`
    (removed by this filter, summed over all orders).
    """

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = {int(r.mask): (int(r.documents), int(r.good), int(r.toxic)) for r in rows.itertuples()}
        return pd.DataFrame(list(interaction_steps(key[0], counts)))

    return count_failures(docs, labels).groupBy("part").applyInPandas(report, REPORT)


def filter_interactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction report of all documents."""
    return filter_interactions(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
