"""Exact deduplication of texts by a stream with keyed state on disk.

Every text arrives as a narrow row: its digest, its id, and where it lies (file and
row). The stream keeps, for each digest and without expiry, the row that stays and the
number of rows seen. The state lives in RocksDB, so it may exceed an executor's memory.
Each hit is then read back at both places and compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.tables import new_store, settings
from ledgerframe.sources.store import TableStore

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Else each of the many small stores reserves megabytes of disk in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
PLACE = ["file", "row"]


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(body: Column) -> Column:
    return F.sha2(body, 256)


def _placed(docs: DataFrame) -> DataFrame:
    meta = docs.metadataColumn("_metadata")
    return docs.select(docs["doc_id"], docs["text"], meta["file_path"].alias("file"), meta["row_index"].alias("row"))


def _first_row() -> Column:
    """Order of preference: most code points, then the smallest id, then the place."""
    return F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE)


def _remember(spark: SparkSession, store: TableStore, arrivals: DataFrame) -> DataFrame:
    """Run all arrivals through the keyed state and read that state."""
    checkpoint = store.path("state")
    with settings(spark, STATE_SETTINGS):
        seen = (spark.readStream.schema(arrivals.schema).parquet(store.path("arrivals"))
                .groupBy("digest").agg(F.min(_first_row()).alias("keep"), F.count(F.lit(1)).alias("group_size")))
        (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        state = spark.read.format("statestore").load(checkpoint)
        keep, size = state.schema["value"].dataType.names
        state = state.select("key.digest", F.col("value")[keep].alias("keep"), F.col("value")[size].alias("group_size"))
        return store.write(state, "seen")


def _same_text(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """For each hit its digest, and whether its text equals that of the row that stays."""
    bodies = _placed(docs).select(*PLACE, without_spaces(F.col("text")).alias("body"))
    kept = bodies.select(F.col("file").alias("keep_file"), F.col("row").alias("keep_row"), F.col("body").alias("keep_body"))
    return (hits.join(bodies, PLACE).join(kept, ["keep_file", "keep_row"])
            .select("digest", (F.col("body") == F.col("keep_body")).alias("same")))


def _regroup(docs: DataFrame, rows: DataFrame, clashes: DataFrame) -> DataFrame:
    """Group the rows whose digests stand for several texts by the texts themselves."""
    bodies = _placed(docs).select(*PLACE, without_spaces(F.col("text")).alias("body"))
    clashing = rows.join(clashes, "digest", "left_semi").drop("keep", "group_size").join(bodies, PLACE)
    groups = clashing.groupBy("body").agg(F.min(_first_row()).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(clashes, "digest", "left_anti").unionByName(clashing.join(groups, "body").drop("body"))


def find_exact_duplicates(spark: SparkSession, docs: DataFrame,
                          digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of `docs`: doc_id, digest, keep_id, group_size, kept, file, row.

    Texts are equal when they are identical without ASCII white space; a null text is
    empty, and empty texts equal each other. Of equal texts the one with the most code
    points stays, then the smallest doc_id (a null id comes last), then the first
    place; so exactly one row of each group is kept, also where rows repeat in full.
    `docs` must be read from files, as the state refers to a row by its file and
    position. Other columns are ignored. Should two texts ever share a digest, they are
    told apart by their bytes.
    """
    store = new_store(spark, "exact-dedup")
    body = without_spaces(F.col("text"))
    arrivals = store.write(_placed(docs).select(
        "doc_id", digest(body).alias("digest"), F.coalesce(F.char_length("text"), F.lit(0)).alias("points"), *PLACE), "arrivals")
    rows = store.write(arrivals.join(_remember(spark, store, arrivals), "digest"), "rows")
    hits = (rows.select("digest", *PLACE, F.col("keep.file").alias("keep_file"), F.col("keep.row").alias("keep_row"))
            .where("file != keep_file or row != keep_row"))
    clashes = store.write(_same_text(docs, hits).where("not same").select("digest").distinct(), "clashes")
    if not clashes.isEmpty():
        rows = _regroup(docs, rows, clashes)
    return rows.select("doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), "group_size",
                       ((F.col("keep.file") == F.col("file")) & (F.col("keep.row") == F.col("row"))).alias("kept"), *PLACE)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that stay after exact deduplication."""
    kept = find_exact_duplicates(spark, docs).where("kept").select(F.struct(*PLACE).alias("_place"))
    meta = docs.metadataColumn("_metadata")
    here = docs.withColumn("_place", F.struct(meta["file_path"].alias("file"), meta["row_index"].alias("row")))
    return here.join(kept, "_place", "left_semi").drop("_place")


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    found = find_exact_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
