"""Operators over ordered rows of busy keys, against plain loops."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators.medians import exact_medians
from ledgerframe.operators.windows import as_of, sessions
from ledgerframe.plans import delivery, payroll

DAY = dt.date(2024, 1, 1)


def test_as_of_takes_the_last_version_on_or_before_the_day(spark):
    rng = random.Random(1)
    versions = sorted({(k, DAY + dt.timedelta(rng.randrange(300))): rng.randrange(100) for k in "aab" for _ in range(12)}.items())
    events = [(k, DAY + dt.timedelta(rng.randrange(-20, 320)), n) for n, k in enumerate("aaaabc" * 60)] + [("a", None, -1)]
    found = as_of(spark.createDataFrame(events, "k string, day date, n int"),
                  spark.createDataFrame([(*key, v) for key, v in versions], "k string, day date, v int"),
                  ["k"], "day", "v", lambda day: F.trunc(day, "month"))
    assert found.columns == ["k", "day", "n", "v"]
    plain = [(k, day, n, next((v for (key, since), v in reversed(versions) if day and key == k and since <= day), None))
             for k, day, n in events]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain, key=repr)


def test_sessions_go_on_over_midnight(spark):
    rng, start = random.Random(2), dt.datetime(2024, 1, 1, 12)
    events = [("busy", start + dt.timedelta(minutes=15 * rng.randrange(700))) for _ in range(500)]
    events += [("night", dt.datetime(2024, 1, d, h, m)) for d, h, m in [(1, 23, 40), (2, 0, 10), (2, 0, 41), (4, 0, 0), (3, 23, 30)]]
    found = sessions(spark.createDataFrame(events, "k string, at timestamp_ntz"), "k", "at", "30 MINUTES")
    last, number, plain = {}, defaultdict(int), []
    for k, at in sorted(events):
        number[k] += k not in last or at - last[k] > dt.timedelta(minutes=30)
        last[k] = at
        plain.append((k, at, number[k]))
    assert sorted(map(tuple, found.collect())) == plain
    assert number["night"] == 3


@pytest.mark.parametrize("count", [1, 2, 7, 100, 101])
def test_exact_medians(spark, count):
    rng = random.Random(count)
    rows = [(g, rng.randrange(-spread, spread)) for g, spread in ((1, 3), (2, 1000), (None, 50)) for _ in range(count)]
    found = exact_medians(spark.createDataFrame(rows, "g int, v long").where("g is not null"), ["g"], "v", 10).collect()
    assert {r.g: (r.n, r.median) for r in found} == {
        g: (count, statistics.median(v for h, v in rows if h == g)) for g in (1, 2)}


def test_a_change_beats_the_opening_rate_and_the_last_change_of_a_day_counts(spark):
    employees = spark.createDataFrame([("A", 10), ("b", None)], "id string, rate int")
    noon = dt.datetime(2024, 1, 5, 12)
    steps = spark.createDataFrame([(7, 2, "A", 30, noon), (7, 1, "A", 20, noon), (6, 9, "a", 40, noon),
                                   (8, 1, "b", 5, noon)], "call_id long, position int, employee_id string, rate int, called_at timestamp_ntz")
    logs = spark.createDataFrame([("a", "P", dt.date(2024, 1, 4), 2), ("A", "p", dt.date(2024, 1, 5), 1), ("b", "p", dt.date(2024, 1, 4), 3),
                                  ("nobody", "p", dt.date(2024, 2, 1), None), ("nobody", "p", dt.date(2024, 2, 2), 4)],
                                 "employee_id string, project_id string, work_date date, work_hours int")
    found = payroll.labour_cost(logs, payroll.rate_versions(employees, steps)).orderBy("month")
    assert [tuple(r) for r in found.collect()] == [("p", dt.date(2024, 1, 1), 6, 50, 3), ("p", dt.date(2024, 2, 1), 4, 0, 4)]


def test_reconciliation_keeps_ids_of_any_single_table(spark):
    orders = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, None)], "order_id long, final_cost double").selectExpr(
        "order_id", "cast(final_cost as decimal(14,2)) final_cost")
    payments = spark.createDataFrame([(1, 3.5), (1, 3.5), (3, 1.0)], "order_id long, payment_sum double").selectExpr(
        "order_id", "cast(payment_sum as decimal(14,2)) payment_sum")
    statuses = spark.createDataFrame([(4, 2, None, "paid"), (4, 2, None, "paid"), (1, 1, None, "created")],
                                     "order_id long, status_id int, status_dt timestamp_ntz, status_name string")
    found = delivery.reconcile_payments(orders, payments, statuses).orderBy("order_id").collect()
    assert [(r.order_id, r.known_order, r.payments, float(r.paid), r.paid_statuses, r.balance and float(r.balance)) for r in found] == [
        (1, True, 2, 7.0, 0, -2.0), (2, True, 0, 0.0, 0, None), (3, False, 1, 1.0, 0, None), (4, False, 0, 0.0, 1, None)]


def test_dish_pairs_meet_within_baskets_only(spark):
    orders = spark.createDataFrame([(1, [(2, 1), (1, None), (2, 5), (9, 1)]), (2, [(1, 1)]), (3, [(2, 1)]), (4, []), (5, None), (6, [(9, 1)])],
                                   "order_id long, lines array<struct<item:long,count:int>>")
    dishes = spark.createDataFrame([(1, "soup"), (2, "soup"), (3, "rare")], "object_id long, name string")
    assert [tuple(r) for r in delivery.dish_pairs(orders, dishes).collect()] == [(1, 2, "soup", "soup", 1, 0.75)]
