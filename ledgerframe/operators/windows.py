"""Window operators that stay parallel when one partition key is very large."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_lead(df: DataFrame, by: list[str], order: list[str], value: str, block: Column, out: str) -> DataFrame:
    """`df` with `out` = `value` of the next row in `order` within `by`, NULL for the last.

    A plain `lead` over `partitionBy(by)` sorts each key's rows in one task. Here the
    rows of a key are cut into blocks (`block` must never decrease along `order`,
    e.g. the week of a date); `lead` runs inside each block, and the last row of a
    block takes the first value of the key's next non-empty block, found with a
    second `lead` over one row per block. `value` must be non-NULL.
    """
    blocked = df.withColumn("_blk", block)
    inner = Window.partitionBy(*by, "_blk").orderBy(*order)
    local = blocked.withColumn(out, F.lead(value).over(inner))
    firsts = blocked.groupBy(*by, "_blk").agg(F.min(F.struct(*order, F.col(value).alias("_v"))).alias("_first"))
    across = Window.partitionBy(*by).orderBy("_blk")
    following = firsts.select(*by, "_blk", F.lead(F.col("_first")["_v"]).over(across).alias("_next_first"))
    return (local.join(following, [*by, "_blk"], "left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_next_first")))
            .drop("_blk", "_next_first"))


def as_of(events: DataFrame, versions: DataFrame, by: list[str], at: str, value: str,
          block: Callable[[Column], Column]) -> DataFrame:
    """`events` with `value`: that of the latest version at or before each event, else NULL.

    `versions` has one row per (by, at), with a non-NULL value. Events and versions of a
    key lie in one order, and the last value is carried forward. So that no task sorts all
    events of a busy key, the order is cut into blocks (`block` maps `at`, and never
    decreases), and each block opens with the value in force before it. Openings come
    from one row per key and block. An event without a time gets no value.
    """
    placed = events.withColumn("_blk", block(F.col(at))).withColumn("_event", F.lit(True))
    known = versions.select(*by, at, value, block(F.col(at)).alias("_blk"), F.lit(False).alias("_event"))
    closing = known.groupBy(*by, "_blk").agg(F.max_by(value, at).alias(value))
    asked = placed.where(F.col(at).isNotNull()).select(*by, "_blk").distinct()
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    openings = (closing.unionByName(asked, allowMissingColumns=True).groupBy(*by, "_blk").agg(F.max(value).alias(value))
                .withColumn(value, F.last(value, ignorenulls=True).over(before)).where(F.col(value).isNotNull())
                .withColumn("_event", F.lit(False)))
    so_far = (Window.partitionBy(*by, "_blk").orderBy(F.col(at).asc_nulls_first(), "_event")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.unionByName(known, allowMissingColumns=True).unionByName(openings, allowMissingColumns=True)
            .withColumn(value, F.last(value, ignorenulls=True).over(so_far))
            .where("_event").drop("_blk", "_event"))


def sessions(events: DataFrame, by: str, at: str, gap: str, day: str = "_day") -> DataFrame:
    """`events` with `session_no`: 1, 2, 3, ... for each `by`, a new one after more than `gap`.

    Gaps are found within each day. One row per key and day then tells how many sessions
    began before it and whether its first event continues the last one, so no task sorts
    all events of a busy key. If `events` have their date in `day` and are partitioned by
    key and day, they are not shuffled again.
    """
    gap = F.expr(f"INTERVAL {gap}")
    inside = Window.partitionBy(by, day).orderBy(at)
    dated = events if day in events.columns else events.withColumn(day, F.to_date(at))
    cut = dated.withColumn(
        "_new", F.coalesce((F.col(at) > F.lag(at).over(inside) + gap).cast("long"), F.lit(0)))
    local = cut.withColumn("_local", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = cut.groupBy(by, day).agg(F.min(at).alias("_first"), F.max(at).alias("_last"), F.sum("_new").alias("_cuts"))
    across = Window.partitionBy(by).orderBy(day)
    opens = F.coalesce((F.col("_first") > F.lag("_last").over(across) + gap).cast("long"), F.lit(1))
    started = (days.withColumn("_opens", opens)
               .withColumn("_base", F.sum(F.col("_opens") + F.col("_cuts")).over(across) - F.col("_cuts")).select(by, day, "_base"))
    return (local.join(started, [by, day]).withColumn("session_no", F.col("_base") + F.col("_local"))
            .drop(day, "_new", "_local", "_base"))


def running_totals(df: DataFrame, by: list[str], at: str, values: list[str], block: Callable[[Column], Column]) -> DataFrame:
    """by, `at` and the sums of `values` over all rows of the key up to and including that time.

    One row per key and time. Rows are added up by time, then summed within blocks (see
    `as_of`), and the totals of earlier blocks, one row for each, are added."""
    steps = df.groupBy(*by, at).agg(*[F.sum(v).alias(v) for v in values]).withColumn("_blk", block(F.col(at)))
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy(*by, "_blk").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = blocks.select(*by, "_blk", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(*by, "_blk").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = steps.select(*by, at, "_blk", *[F.sum(v).over(inside).alias(v) for v in values])
    return local.join(earlier, [*by, "_blk"]).select(*by, at, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
