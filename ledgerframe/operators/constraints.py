"""Declared constraints re-aimed as data-quality counts.

Plain Parquet tables enforce no keys or checks, so each rule becomes a count of
offending rows. Every rule of a table is counted in one pass over that table.
SQL semantics are kept: NULL passes CHECK, UNIQUE and foreign-key rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """(rule, violations) for each boolean condition that marks a bad row.

    A NULL condition is not a violation, like a CHECK constraint.
    """
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule)
                      for rule, cond in rules.items()])
    return unpivot_counts(counts, list(rules))


def unpivot_counts(counts: DataFrame, rules: list[str]) -> DataFrame:
    return counts.unpivot([], rules, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations"))


def duplicates(df: DataFrame, key: list[str], rule: str) -> DataFrame:
    """Rows beyond the first per key value; rows with a NULL key part are skipped."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
    per_key = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, rule: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    missing = child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def fixed_count(df: DataFrame, rule: str) -> DataFrame:
    """All rows of `df` counted as violations of `rule`."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def union_rules(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
