"""Streaming ingest jobs: venue reports, the event log, payments, work entries and
order statuses.

Each job is a function (spark, source folder, state folder) that starts the stream
with `trigger(availableNow=True)`, waits for it, and returns the resulting table.
Calling it again with the same state folder resumes from the last committed batch.
`max_files` limits the files per micro-batch, so a source folder of several files
is consumed in several batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.expr import UUID_PATTERN
from ledgerframe.operators.keys import assign_keys
from ledgerframe.plans import cafes, delivery, payroll
from ledgerframe.plans import calls as K
from ledgerframe.session import configure, run_folder
from ledgerframe.sources.raw import RAW_SCHEMAS, read_raw
from ledgerframe.streaming.sink import BatchFolders, run_to_end

LOG_BUCKETS = 3
STATUS_SCHEMA = "order_id bigint, status_id int, status_name string, status_dt timestamp_ntz"


def _stream(spark: SparkSession, source: tuple[str, str], name: str, max_files: int | None) -> DataFrame:
    """A file stream over the Parquet files of directory source[0] whose names match
    the glob source[1]; new files arriving there become new batches."""
    directory, pattern = source
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(directory)


def source_path(folder: str, name: str) -> tuple[str, str]:
    """The stream source for raw table `name` stored as one file in `folder`."""
    return folder.rstrip("/"), f"{name}.parquet"


# Venue reports -> daily checks -----------------------------------------------------------------

def cafe_checks_stream(spark: SparkSession, reports_source: tuple[str, str], menus: DataFrame, state: str,
                       max_files: int | None = None) -> DataFrame:
    """Daily checks from streamed venue reports; menus are a table.

    Repeated raw rows are dropped across batches (streaming deduplication keeps one
    key per distinct row), invalid rows go to quarantine per batch, and each
    accepted row joins the distinct menus of its venue name.
    """
    configure(spark)
    raw = _stream(spark, reports_source, "cafe_reports", max_files).dropDuplicates(cafes.REPORT_COLUMNS)
    menu_keys = cafes.distinct_menus(menus).select("cafe_name", "menu_key")
    checks = BatchFolders(spark, f"{state}/checks")
    quarantine = BatchFolders(spark, f"{state}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        reason = cafes._report_reason()
        tagged = batch.withColumn("reason", reason)
        quarantine.write(tagged.where(F.col("reason").isNotNull()), batch_id)
        ok = tagged.where(F.col("reason").isNull()).drop("reason")
        rows = ok.join(menu_keys, "cafe_name").select(
            cafes.venue_uuid("cafe_name", "longitude", "latitude").alias("restaurant_uuid"),
            F.col("cafe_name").alias("name"), F.col("report_date").alias("date"), "avg_check")
        checks.write(rows, batch_id)

    run_to_end(raw, handle, f"{state}/_checkpoint")
    return checks.read("restaurant_uuid string, name string, date date, avg_check decimal(9,2)")


# Event log -> bucketed log table ---------------------------------------------------------------

def logs_ingest_stream(spark: SparkSession, logs_source: tuple[str, str], state: str, max_files: int | None = None) -> DataFrame:
    """The event log ingested into a table hash-bucketed by user_id.

    Repeated deliveries are dropped by log_id across batches and restarts; rows with
    a malformed visitor id are quarantined. The bucket of a row is
    pmod(hash(user_id), 3), stored as the folder level `bucket=`, so one user's rows
    always share a bucket and a lookup by user reads one bucket.
    """
    configure(spark)
    raw = _stream(spark, logs_source, "user_logs", max_files).dropDuplicates(["log_id"])
    table = BatchFolders(spark, f"{state}/user_logs", partition_by=["bucket"])
    quarantine = BatchFolders(spark, f"{state}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = F.coalesce(F.col("visitor_uuid").rlike(UUID_PATTERN), F.lit(False))
        quarantine.write(batch.where(~good), batch_id)
        rows = batch.where(good).select(
            F.lower("visitor_uuid").alias("visitor_uuid"), "user_id", "event", "datetime", "log_id",
            F.pmod(F.hash("user_id"), F.lit(LOG_BUCKETS)).alias("bucket"))
        table.write(rows, batch_id)

    run_to_end(raw, handle, f"{state}/_checkpoint")
    return table.read("visitor_uuid string, user_id string, event string, datetime timestamp_ntz, "
                      "log_id bigint, bucket int")


# Payment calls -> payments and paid statuses ---------------------------------------------------

def payment_stream(spark: SparkSession, calls_source: tuple[str, str], state: str, max_files: int | None = None) -> DataFrame:
    """Payments recorded as payment calls stream in.

    Each batch stores its valid payment calls and their paid-status rows. Payment
    ids follow call_id order over everything stored, so they are assigned when the
    table is read and do not depend on how the log was split into batches.
    """
    configure(spark)
    raw = _stream(spark, calls_source, "routine_calls", max_files).where(F.col("routine") == "add_payment")
    calls_out = BatchFolders(spark, f"{state}/payment_calls")
    statuses = BatchFolders(spark, f"{state}/paid_statuses")

    def handle(batch: DataFrame, batch_id: int) -> None:
        args = K.payment_args(batch)
        calls_out.write(args.select("call_id", "order_id", "payment_sum"), batch_id)
        statuses.write(delivery.paid_statuses(args), batch_id)

    run_to_end(raw, handle, f"{state}/_checkpoint")
    stored = calls_out.read("call_id bigint, order_id bigint, payment_sum decimal(14,2)")
    return assign_keys(stored, ["call_id"], name="payment_id").select("payment_id", "order_id", "payment_sum")


def paid_statuses_of(spark: SparkSession, state: str) -> DataFrame:
    return BatchFolders(spark, f"{state}/paid_statuses").read(
        "order_id bigint, status_id int, status_dt timestamp_ntz")


# Work entries -> accepted work logs and rejections -----------------------------------------------

def work_log_stream(spark: SparkSession, calls_source: tuple[str, str], projects: DataFrame, state: str,
                    max_files: int | None = None) -> DataFrame:
    """Work entries validated as the call log streams in; projects are a table."""
    configure(spark)
    raw = _stream(spark, calls_source, "routine_calls", max_files).where(F.col("routine") == "log_work")
    accepted_out = BatchFolders(spark, f"{state}/accepted")
    rejected_out = BatchFolders(spark, f"{state}/rejected")

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = payroll.log_work(K.log_work_args(batch), projects)
        accepted_out.write(accepted, batch_id)
        rejected_out.write(rejected, batch_id)

    run_to_end(raw, handle, f"{state}/_checkpoint")
    return accepted_out.read("call_id bigint, employee_id string, project_id string, work_date date, "
                             "work_hours int, required_review boolean, is_paid boolean")


def rejected_work_of(spark: SparkSession, state: str) -> DataFrame:
    return BatchFolders(spark, f"{state}/rejected").read("call_id bigint, routine string, message string")


# Order status events -> current status per order ---------------------------------------------

def _current(rows: DataFrame) -> DataFrame:
    """Per order, the status with the latest time (larger status id on ties); NULL
    times lose to any time and, among themselves, the larger status id wins."""
    best = F.max(F.struct(F.col("status_dt").isNotNull().alias("timed"), "status_dt", "status_id", "status_name"))
    return rows.groupBy("order_id").agg(best.alias("b"))


def _newest(tables: tuple[BatchFolders, BatchFolders], before: int | None = None) -> DataFrame:
    """The status table as of batch `before`: the last full version, and what changed since."""
    full, changes = tables
    base = full.last(before)
    rows = full.one(STATUS_SCHEMA, base).withColumn("batch", F.lit(-1)).unionByName(
        changes.numbered(STATUS_SCHEMA, after=base, before=before))
    newest = F.max_by(F.struct("status_id", "status_name", "status_dt"), "batch")
    return rows.groupBy("order_id").agg(newest.alias("b")).select("order_id", "b.*")


def order_status_stream(spark: SparkSession, statuses_source: tuple[str, str], state: str, max_files: int | None = None,
                        full_every: int = 20) -> DataFrame:
    """Current status per order from the status event stream.

    The stream keeps one best row per order in its state store and emits, per batch, the
    orders whose best row changed. A batch writes only these; the table is read as the
    newest row of each order. Every `full_every` batches the table is written in full, so
    that readers never look at more batches than that. The best row is a maximum, so
    repeated or late events cannot move it backwards.
    """
    configure(spark)
    raw = _stream(spark, statuses_source, "order_statuses", max_files)
    tables = BatchFolders(spark, f"{state}/current_status"), BatchFolders(spark, f"{state}/changed_status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables[1].write(batch.select("order_id", "b.status_id", "b.status_name", "b.status_dt"), batch_id)
        if (batch_id + 1) % full_every == 0:
            tables[0].write(_newest(tables, before=batch_id + 1), batch_id)

    query = (_current(raw).writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{state}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return _newest(tables)


# New orders -> numbered orders -----------------------------------------------------------------

NEW_ORDER_SCHEMA = ("order_id bigint, call_id bigint, order_dt timestamp_ntz, user_id string, device_type string, "
                    "total_cost decimal(14,2)")


def orders_stream(spark: SparkSession, calls_source: tuple[str, str], orders: DataFrame, state: str,
                  max_files: int | None = None) -> DataFrame:
    """New orders as their calls stream in, numbered after the largest id of `orders`.

    Calls must arrive in the order of their ids. Each batch stores its orders and, last, the
    id it ended with; the next one goes on from there. A batch that is repeated after a stop
    starts from the batch before it again, so its ids stay the same, without gaps or repeats.
    """
    configure(spark)
    raw = _stream(spark, calls_source, "routine_calls", max_files).where(F.col("routine") == "add_order")
    added, counters = BatchFolders(spark, f"{state}/orders"), BatchFolders(spark, f"{state}/last_ids")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = counters.last(batch_id)
        used = orders.agg(F.max("order_id").alias("last_id")) if before is None else counters.one("last_id bigint", before)
        used = used.agg(F.coalesce(F.max("last_id"), F.lit(0)).alias("last_id"))
        rows = assign_keys(K.add_order_args(batch), ["call_id"], name="order_id", after=used)
        added.write(rows.select("order_id", "call_id", F.col("called_at").alias("order_dt"), "user_id", "device_type", "total_cost"),
                    batch_id)
        new = added.one(NEW_ORDER_SCHEMA, batch_id).select(F.col("order_id").alias("last_id"))
        counters.write(used.unionByName(new).agg(F.max("last_id").alias("last_id")), batch_id)

    run_to_end(raw, handle, f"{state}/_checkpoint")
    return added.read(NEW_ORDER_SCHEMA)


# Jobs over a folder of raw tables ------------------------------------------------------------
# Each keeps its checkpoint and output below `state`, by default a new folder under
# the session's checkpoint root; pass the same `state` again to resume.

def _state(spark: SparkSession, state: str | None, name: str) -> str:
    return state or run_folder(spark, name)


def cafe_checks_stream_job(spark, folder, state=None):
    return cafe_checks_stream(spark, source_path(folder, "cafe_reports"), read_raw(spark, folder, "cafe_menus"),
                              _state(spark, state, "cafe_checks_stream"))


def logs_ingest_stream_job(spark, folder, state=None):
    return logs_ingest_stream(spark, source_path(folder, "user_logs"), _state(spark, state, "logs_ingest_stream"))


def payment_stream_job(spark, folder, state=None):
    return payment_stream(spark, source_path(folder, "routine_calls"), _state(spark, state, "payment_stream"))


def work_log_stream_job(spark, folder, state=None):
    return work_log_stream(spark, source_path(folder, "routine_calls"), read_raw(spark, folder, "projects"),
                           _state(spark, state, "work_log_stream"))


def order_status_stream_job(spark, folder, state=None):
    return order_status_stream(spark, source_path(folder, "order_statuses"), _state(spark, state, "order_status_stream"))


def orders_stream_job(spark, folder, state=None):
    return orders_stream(spark, source_path(folder, "routine_calls"), read_raw(spark, folder, "food_orders"),
                         _state(spark, state, "orders_stream"))
