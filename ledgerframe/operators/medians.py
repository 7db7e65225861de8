"""Exact medians of groups that may be too large for one task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, by: list[str], value: str, bin_width: int) -> DataFrame:
    """by, `n` and `median` (double) of a non-NULL integer column.

    The values are counted in bins of `bin_width`. The running count over a group's bins
    shows which one or two hold the middle values, and only the values of these bins are
    put in order. The median of an even number of values is the mean of the middle two.
    """
    counts = rows.groupBy(*by, F.floor(F.col(value) / bin_width).alias("_bin"), F.col(value).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    bins = counts.groupBy(*by, "_bin").agg(F.sum("_n").alias("_size"))
    group = Window.partitionBy(*by)
    placed = (bins.withColumn("_before", F.sum("_size").over(group.orderBy("_bin")) - F.col("_size"))
              .withColumn("n", F.sum("_size").over(group))
              .withColumn("_low", F.floor((F.col("n") + 1) / 2)).withColumn("_high", F.floor((F.col("n") + 2) / 2)))
    middle = placed.where("_high > _before and _low <= _before + _size").select(*by, "_bin", "_before", "n", "_low", "_high")
    within = Window.partitionBy(*by, "_bin").orderBy("_v")
    ends = counts.join(middle, [*by, "_bin"]).withColumn("_end", F.col("_before") + F.sum("_n").over(within))
    start = F.col("_end") - F.col("_n")

    def at(rank: str):
        return F.max(F.when((start < F.col(rank)) & (F.col(rank) <= F.col("_end")), F.col("_v")))

    return ends.groupBy(*by).agg(F.max("n").alias("n"), ((at("_low") + at("_high")) / 2).alias("median"))
