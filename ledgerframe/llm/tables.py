"""Tables that the operators write on their way, and sums over ordered rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.session import run_folder
from ledgerframe.sources.store import TableStore


def new_store(spark: SparkSession, job: str) -> TableStore:
    """A folder for one run, on the storage that all executors share."""
    return TableStore(spark, run_folder(spark, job))


ID_BITS = 1 << 25
_BITMAP = 1 << 15  # bits in each value of bitmap_construct_agg


def with_likely(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """`rows` with `likely`: false only where `key` is null or not among `ids`.

    The ids are hashed into a bitmap of fixed size, which goes to all tasks. So most rows
    that a join with `ids` would drop need no shuffle, however many ids there are."""
    slot = F.xxhash64(key).bitwiseAND(ID_BITS - 1)
    part, bit = F.shiftright(slot, 15).alias("_part"), slot.bitwiseAND(_BITMAP - 1)
    found = (ids.where(F.col(key).isNotNull()).select(part, bit.alias("_bit")).repartition("_part")
             .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1
    return (rows.withColumn("_part", part).join(F.broadcast(found), "_part", "left")
            .withColumn("likely", F.col(key).isNotNull() & F.coalesce(hit, F.lit(False))).drop("_part", "_bits"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of one step."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def starts_in_order(store: TableStore, rows: DataFrame, key: str, size: str, start: str) -> DataFrame:
    """`rows` with the sum of `size` over all rows before each, in order of `key`.

    Rows are sorted into ranges; each task sums its own range and adds the totals of
    earlier ranges (one row per range), so no task sees all rows.
    """
    ranged = store.write(rows.repartitionByRange(F.col(key).asc_nulls_first())
                         .withColumn("_range", F.spark_partition_id()), f"ranged_{start}")
    own = Window.partitionBy("_range").orderBy(F.col(key).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(size).alias("_total"))
    earlier = (totals.withColumn("_before", F.coalesce(F.sum("_total").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_range", "_before"))
    return (ranged.withColumn("_own", F.coalesce(F.sum(size).over(own), F.lit(0)))
            .join(F.broadcast(earlier), "_range")
            .withColumn(start, F.col("_before") + F.col("_own")).drop("_range", "_before", "_own"))
