"""Key generation that stays correct and parallel at any table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_keys(df: DataFrame, order_by: list[str], name: str = "id",
                after: int | DataFrame = 0, partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, 3, ... (plus `after`) in the order of `order_by`.

    `order_by` must be a unique key of `df`; the numbering is then the global rank
    and does not depend on how the data is split. A global `row_number` would put
    every row in one task, so instead the rows are range-partitioned on the key,
    sorted inside each partition, numbered by position, and shifted by the sizes of
    the partitions before them. Only one row per partition (the size table) is
    broadcast.

    Range bounds come from sampling, and a second evaluation could sample other
    bounds, so the numbered partitions are checkpointed (to the shared checkpoint
    folder) before their sizes are taken: positions and sizes then describe the same
    split, and a lost executor cannot change it.

    `after` continues an existing key: an integer, or a one-row, one-column
    DataFrame holding the current maximum (NULL counts as 0).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_kid", F.monotonically_increasing_id())
              .withColumn("_kpart", F.shiftright("_kid", _POS_BITS))
              .withColumn("_kpos", F.col("_kid").bitwiseAND((1 << _POS_BITS) - 1))
              .checkpoint(eager=True))
    sizes = placed.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kpart", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    if isinstance(after, DataFrame):
        shift: Column = after.select(F.coalesce(F.col(after.columns[0]).cast("bigint"), F.lit(0))).scalar()
    else:
        shift = F.lit(int(after))
    keyed = placed.join(F.broadcast(offsets), "_kpart")
    return (keyed.withColumn(name, (F.col("_koff") + F.col("_kpos") + 1 + shift).cast("bigint"))
            .drop("_kid", "_kpart", "_kpos", "_koff"))


def rank_in_groups(df: DataFrame, by: list[str], order_by: list[str], name: str) -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... in the order of `order_by`.

    A window over `by` would sort a very large group in one task. Here all rows are
    numbered at once, across tasks, and the number before the group's first row is taken
    off. `by` and `order_by` together must be a unique key; rows with a NULL in `by` are
    left out.
    """
    numbered = assign_keys(df.dropna(subset=by), [*by, *order_by], name="_number")
    first = numbered.groupBy(*by).agg(F.min("_number").alias("_first"))
    return numbered.join(first, by).withColumn(name, F.col("_number") - F.col("_first") + 1).drop("_number", "_first")
