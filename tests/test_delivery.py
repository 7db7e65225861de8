import pytest

from ledgerframe.plans import delivery, reference_sql
from ledgerframe.sources.raw import RAW_SCHEMAS
from tests.oracle import assert_same


def test_above_average_dishes_matches_sql(spark, sf001):
    assert_same(delivery.above_average_dishes_job(spark, sf001), sf001, reference_sql("above_average_dishes"))


def test_above_average_dishes_keeps_only_totals_above_mean(spark):
    lines = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (3, None)], "item bigint, count int")
    dishes = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "object_id bigint, name string")
    rows = delivery.above_average_dishes(lines, dishes).collect()
    assert [(r.name, r.orders_quantity) for r in rows] == [("c", 30)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_visitors_are_exact_events_and_close_visitors(spark, sf):
    import duckdb
    from tests.conftest import data_dir
    from ledgerframe.sources.raw import read_raw
    folder = data_dir(sf)
    got = {r.day: (r.events, r.visitors) for r in delivery.daily_visitors(read_raw(spark, folder, "user_logs")).collect()}
    exact = duckdb.sql(f"""
        SELECT CAST(datetime AS DATE) AS day, count(*) AS events, count(DISTINCT lower(visitor_uuid)) AS visitors
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/user_logs.parquet')) WHERE datetime IS NOT NULL
        GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, events, visitors in exact:
        assert got[day][0] == events
        assert abs(got[day][1] - visitors) <= 0.05 * visitors


def test_larger_logs_get_more_buckets(spark):
    assert delivery.user_buckets(spark.range(100)) == delivery.USER_BUCKETS
    assert delivery.user_buckets(spark.range(20_000_001)) == 41


def test_visits_shuffle_the_log_once_before_they_are_cut(spark, capsys):
    logs = spark.createDataFrame([], RAW_SCHEMAS["user_logs"])
    delivery.visitor_sessions(logs).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") <= 5
