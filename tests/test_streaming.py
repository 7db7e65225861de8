"""Streams over a source split into several files, restarted half way, must end with
exactly the rows of the batch jobs."""

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import cafes, delivery, order_report, payroll
from ledgerframe.plans import calls as K
from ledgerframe.sources.raw import RAW_SCHEMAS, read_raw
from ledgerframe.streaming import jobs
from ledgerframe.streaming.sink import BatchFolders
from tests.oracle import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_order_status_stream_matches_batch(spark, sf001, work):
    half1 = read_raw(spark, sf001, "order_statuses").where(F.col("order_id") % 2 == 0)
    half2 = read_raw(spark, sf001, "order_statuses").where(F.col("order_id") % 2 == 1)
    src, state = f"{work}/src", f"{work}/state"
    half1.coalesce(1).write.parquet(src)
    jobs.order_status_stream(spark, (src, "*.parquet"), state, max_files=1)
    half2.repartition(3).write.mode("append").parquet(src)
    half1.limit(100).write.mode("append").parquet(src)  # a repeated delivery
    got = jobs.order_status_stream(spark, (src, "*.parquet"), state, max_files=1)
    all_rows = read_raw(spark, sf001, "order_statuses")
    want = jobs._current(all_rows).select("order_id", "b.status_id", "b.status_name", "b.status_dt")
    assert got.count() == all_rows.select("order_id").distinct().count()
    assert rows(got) == rows(want)


def test_late_earlier_event_does_not_replace_later(spark, work):
    schema = "order_id bigint, status_id int, status_dt timestamp_ntz, status_name string"
    src, state = f"{work}/src", f"{work}/state"
    spark.createDataFrame([(1, 5, "2023-01-02 10:00:00", "delivered"), (2, 1, None, "created"),
                           (2, 2, None, "paid")], "order_id bigint, status_id int, status_dt string, status_name string") \
        .withColumn("status_dt", F.col("status_dt").cast("timestamp_ntz")).select(*[c.split()[0] for c in schema.split(", ")]) \
        .write.parquet(src)
    jobs.order_status_stream(spark, (src, "*.parquet"), state)
    spark.createDataFrame([(1, 4, "2023-01-02 09:00:00", "delivering")], "order_id bigint, status_id int, status_dt string, status_name string") \
        .withColumn("status_dt", F.col("status_dt").cast("timestamp_ntz")).write.mode("append").parquet(src)
    got = {r.order_id: (r.status_id, r.status_name) for r in jobs.order_status_stream(spark, (src, "*.parquet"), state).collect()}
    assert got == {1: (5, "delivered"), 2: (2, "paid")}


def test_payment_and_work_streams_match_batch(spark, sf001, work):
    calls = read_raw(spark, sf001, "routine_calls")
    src = f"{work}/calls"
    calls.where(F.col("call_id") <= 70).write.parquet(src)
    pay_state, work_state = f"{work}/pay", f"{work}/work"
    projects = read_raw(spark, sf001, "projects")
    jobs.payment_stream(spark, (src, "*.parquet"), pay_state, max_files=1)
    jobs.work_log_stream(spark, (src, "*.parquet"), projects, work_state, max_files=1)
    calls.where(F.col("call_id") > 70).repartition(2).write.mode("append").parquet(src)
    payments = jobs.payment_stream(spark, (src, "*.parquet"), pay_state, max_files=1)
    accepted = jobs.work_log_stream(spark, (src, "*.parquet"), projects, work_state, max_files=1)
    want_payments, want_paid = delivery.record_payments(calls)
    assert rows(payments) == rows(want_payments)
    assert rows(jobs.paid_statuses_of(spark, pay_state)) == rows(want_paid)
    want_acc, want_rej = payroll.log_work(K.log_work_args(calls), projects)
    assert rows(accepted) == rows(want_acc)
    assert rows(jobs.rejected_work_of(spark, work_state)) == rows(want_rej)


def test_log_and_check_streams_drop_repeats(spark, sf001, work):
    logs = read_raw(spark, sf001, "user_logs")
    src, state = f"{work}/logs", f"{work}/logstate"
    logs.where(F.col("log_id") % 3 == 0).write.parquet(src)
    jobs.logs_ingest_stream(spark, (src, "*.parquet"), state, max_files=1)
    logs.where(F.col("log_id") % 3 != 0).repartition(2).write.mode("append").parquet(src)
    logs.where(F.col("log_id") % 7 == 0).write.mode("append").parquet(src)  # repeated deliveries
    got = jobs.logs_ingest_stream(spark, (src, "*.parquet"), state, max_files=1)
    assert rows(got) == rows(delivery.rebucket_logs(logs))

    reports = read_raw(spark, sf001, "cafe_reports")
    menus = read_raw(spark, sf001, "cafe_menus")
    rsrc, rstate = f"{work}/reports", f"{work}/reportstate"
    reports.limit(400).write.parquet(rsrc)
    jobs.cafe_checks_stream(spark, (rsrc, "*.parquet"), menus, rstate, max_files=1)
    reports.write.mode("append").parquet(rsrc)  # everything again, the first part repeated
    got = jobs.cafe_checks_stream(spark, (rsrc, "*.parquet"), menus, rstate, max_files=1)
    assert rows(got) == rows(cafes.build_cafes(reports, menus).checks)


def test_new_orders_keep_their_ids_after_a_stop_half_way(spark, sf001, work, monkeypatch):
    calls = read_raw(spark, sf001, "routine_calls").where("routine = 'add_order'").orderBy("call_id").limit(30).collect()
    orders = spark.createDataFrame([(41,), (7,)], "order_id bigint")
    source, state = f"{work}/calls", f"{work}/state"
    for k in range(0, 30, 10):
        spark.createDataFrame(calls[k:k + 10], RAW_SCHEMAS["routine_calls"]).coalesce(1).write.mode("append").parquet(source)
    write, stops = BatchFolders.write, [3]

    def stop_before_the_counter(self, df, batch_id):
        if self.root.endswith("last_ids") and stops and batch_id == 1:
            stops.pop()
            raise RuntimeError("stopped")
        write(self, df, batch_id)

    monkeypatch.setattr(BatchFolders, "write", stop_before_the_counter)
    with pytest.raises(Exception, match="stopped"):
        jobs.orders_stream(spark, (source, "*.parquet"), orders, state, max_files=1)
    got = jobs.orders_stream(spark, (source, "*.parquet"), orders, state, max_files=1).orderBy("order_id").collect()
    ok = [r.call_id for r in K.ok_calls(spark.createDataFrame(calls, RAW_SCHEMAS["routine_calls"]), "add_order").orderBy("call_id").collect()]
    assert not stops and [(r.order_id, r.call_id) for r in got] == [(42 + k, call) for k, call in enumerate(ok)]


def test_status_table_written_in_full_now_and_then(spark, sf001, work):
    statuses = read_raw(spark, sf001, "order_statuses").where("order_id % 10 = 0")
    statuses.repartition(5).write.parquet(f"{work}/src")
    got = jobs.order_status_stream(spark, (f"{work}/src", "*.parquet"), f"{work}/state", max_files=1, full_every=2)
    assert rows(got) == rows(jobs._current(statuses).select("order_id", "b.status_id", "b.status_name", "b.status_dt"))


def test_refresh_leaves_other_days_as_stored(spark, work):
    days = [f"2023-01-0{d} 10:00:00" for d in (1, 1, 2, 3)]
    orders = spark.createDataFrame([(k, d, k % 2, 10.0) for k, d in enumerate(days)], "order_id bigint, order_dt string, city_id int, final_cost double").selectExpr(
        "order_id", "cast(order_dt as timestamp_ntz) order_dt", "city_id", "cast(final_cost as decimal(14,2)) final_cost")

    def payments(*calls):
        return spark.createDataFrame(list(calls), "order_id bigint, called_at string, payment_sum double").selectExpr(
            "order_id", "cast(called_at as timestamp_ntz) called_at", "cast(payment_sum as decimal(14,2)) payment_sum")

    def refreshed(orders, *calls):
        stored = order_report.StoredReport(spark, work, "daily", order_report.REPORT_SCHEMA)
        rows = order_report.refresh_report(stored, orders, payments(*calls), "2023-02-01 00:00:00").collect()
        return {(r.day.day, r.city_id): (int(r.billed), r.payments, r.refreshed) for r in rows}

    early, late = (2, "2023-01-05 00:00:00", 3.0), (0, "2023-02-01 00:00:00", 4.0)
    assert refreshed(orders, early) == {(1, 0): (10, 0, False), (1, 1): (10, 0, False), (2, 0): (10, 1, False), (3, 1): (10, 0, False)}
    # Prices changed since would show on any day that is worked out again.
    dearer = orders.withColumn("final_cost", F.lit(99).cast("decimal(14,2)"))
    assert refreshed(dearer, early, late) == {(1, 0): (99, 1, True), (1, 1): (99, 0, True), (2, 0): (10, 1, False), (3, 1): (10, 0, False)}
