"""A stored daily report on orders and payments that is brought up to date day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.plans import calls as K
from ledgerframe.plans.delivery import distinct_orders
from ledgerframe.session import configure, run_folder
from ledgerframe.sources.raw import read_raw
from ledgerframe.streaming.sink import BatchFolders

REPORT_SCHEMA = "day date, city_id int, orders bigint, billed decimal(24,2), payments bigint, paid decimal(24,2)"
FIRST_RUN = "2024-03-25 00:00:00"


class StoredReport:
    """A report with a `day` column, found by its name below `root`.

    Each run stores the days that it worked out, then the list of these days, which makes
    them count. A reader takes every day from the last run that lists it, so unchanged days
    are neither read nor written by a refresh, and a run that broke off leaves no trace.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        self.schema = schema
        self.rows, self.days = (BatchFolders(spark, f"{root}/{name}/{part}") for part in ("rows", "days"))

    def exists(self) -> bool:
        return self.days.last() is not None

    def store(self, rows: DataFrame, days: DataFrame) -> None:
        """Add or replace the report rows of all `days`."""
        run = 0 if (last := self.days.last()) is None else last + 1
        self.rows.write(rows, run)
        self.days.write(days.select("day"), run)

    def read(self) -> DataFrame:
        """The whole report; `refreshed` marks the days that the last refresh worked out."""
        current = self.days.numbered("day date").groupBy("day").agg(F.max("batch").alias("batch"))
        return (self.rows.numbered(self.schema).alias("r").join(
            current.alias("c"), F.col("r.day").eqNullSafe(F.col("c.day")) & (F.col("r.batch") == F.col("c.batch")))
            .select("r.*").withColumn("refreshed", (F.col("batch") > 0) & (F.col("batch") == F.lit(self.days.last()))).drop("batch"))


def dated_orders(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders, ["order_dt", "city_id", "final_cost"]).withColumn("day", F.to_date("order_dt"))


def daily_report(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, their cost, and the payments for them per day and city. Payments are added up
    by order before they meet the orders."""
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("payment_sum").alias("_paid"))
    none = F.lit(0).cast("decimal(24,2)")
    return orders.join(paid, "order_id", "left").groupBy("day", "city_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("final_cost"), none).cast("decimal(24,2)").alias("billed"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("payments"), F.coalesce(F.sum("_paid"), none).cast("decimal(24,2)").alias("paid"))


def refresh_report(report: StoredReport, orders: DataFrame, payments: DataFrame, since: str) -> DataFrame:
    """Build the report if it isn't stored yet, else work out anew the days whose orders have
    payments called from `since` on; then read it."""
    dated = dated_orders(orders)
    if report.exists():
        new = payments.where(F.col("called_at") >= F.lit(since).cast("timestamp_ntz")).select("order_id").distinct()
        days = dated.join(new, "order_id", "left_semi").select("day").distinct()
        dated = dated.join(days.withColumnRenamed("day", "_day"), F.col("day").eqNullSafe(F.col("_day")), "left_semi")
    else:
        days = dated.select("day").distinct()
    report.store(daily_report(dated, payments), days)
    return report.read()


def order_report_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the report with the payments of a first run, find it again and bring in the later ones."""
    configure(spark)
    orders, payments = read_raw(spark, folder, "food_orders"), K.payment_args(read_raw(spark, folder, "routine_calls"))
    root = run_folder(spark, "reports")
    early = payments.where(F.col("called_at") < F.lit(FIRST_RUN).cast("timestamp_ntz"))
    refresh_report(StoredReport(spark, root, "daily_orders", REPORT_SCHEMA), orders, early, FIRST_RUN)
    return refresh_report(StoredReport(spark, root, "daily_orders", REPORT_SCHEMA), orders, payments, FIRST_RUN)
