import datetime as dt
import math
from decimal import Decimal

import pytest

from ledgerframe.functions.geo import geodesic_distance
from ledgerframe.plans import cafes
from ledgerframe.sources.raw import RAW_SCHEMAS
from pyspark.sql import functions as F


def reports(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["cafe_reports"])


def menus(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["cafe_menus"])


def day(n):
    return dt.date(2021, 1, n)


def test_menu_parsing_keeps_last_duplicate_and_rejects_bad_json(spark):
    m = menus(spark, [("A", '{"Пицца": {"x": 1, "x": 2.5}, "Супы": {}}'), ("B", "{bad"), ("C", '{"Пицца": 3}'),
                      ("D", '  {"Пицца": {"q": 1}}  ')])
    got = {r.cafe_name: r.parsed for r in cafes.parse_menus(m).collect()}
    assert got["A"] == {"Пицца": {"x": Decimal("2.50")}, "Супы": {}}
    assert got["B"] is None and got["C"] is None and got["D"] == {"Пицца": {"q": Decimal("1.00")}}


def test_equal_menus_in_other_key_order_are_one_menu(spark):
    m = menus(spark, [("A", '{"a": {"x": 1, "y": 2}, "b": {}}'), ("A", '{"b": {}, "a": {"y": 2.0, "x": 1}}'),
                      ("A", '{"a": {"x": 9}}')])
    assert cafes.distinct_menus(m).count() == 2


def test_tenure_follows_the_manager(spark):
    r = reports(spark, [(day(1), "A", "bar", Decimal("1"), "M", "p", 55.7, 37.5),
                        (day(2), "A", "bar", Decimal("1"), "M", "p", 55.7, 37.5),
                        (day(3), "B", "bar", Decimal("1"), "M", "p", 55.8, 37.6),
                        (day(4), "A", "bar", Decimal("1"), "M", "p", 55.7, 37.5)])
    m = menus(spark, [("A", '{"x": {}}'), ("B", '{"x": {}}')])
    t = cafes.build_cafes(r, m)
    names = {row.restaurant_uuid: row.name for row in t.venues.collect()}
    got = {(names[row.restaurant_uuid], row.begin_date, row.end_date) for row in t.tenure.collect()}
    assert got == {("A", day(1), day(3)), ("B", day(3), day(4))}


def test_mean_is_rounded_from_the_exact_value(spark):
    rows = [(day(1), "A", "bar", Decimal("0.01"), "M", "p", 55.7, 37.5)] * 1
    r = reports(spark, [(dt.date(2021, 1, 1) + dt.timedelta(days=i), "A", "bar",
                         Decimal("0.01") if i < 10000 else Decimal("0.00"), "M", "p", 55.7, 37.5)
                        for i in range(20001)])
    m = menus(spark, [("A", '{"x": {}}')])
    t = cafes.build_cafes(r, m)
    assert rows and str(cafes.top_restaurants(t.checks, t.venues).first().avg_profit) == "0.00"


def test_yearly_change_uses_previous_year_with_data(spark):
    r = reports(spark, [(dt.date(2019, 5, 1), "A", "bar", Decimal("100"), "M", "p", 55.7, 37.5),
                        (dt.date(2021, 5, 1), "A", "bar", Decimal("110"), "M", "p", 55.7, 37.5),
                        (dt.date(2022, 5, 1), "A", "bar", Decimal("999"), "M", "p", 55.7, 37.5)])
    t = cafes.build_cafes(r, menus(spark, [("A", '{"x": {}}')]))
    got = [(x.year, x.prev_avg_check, x.diff) for x in cafes.yearly_check_change(t.checks, t.venues, "2022-02-01").collect()]
    assert got == [(2019, None, None), (2021, Decimal("100.00"), Decimal("10.00"))]


def test_zero_previous_mean_fails(spark):
    r = reports(spark, [(dt.date(2019, 5, 1), "A", "bar", Decimal("0"), "M", "p", 55.7, 37.5),
                        (dt.date(2020, 5, 1), "A", "bar", Decimal("1"), "M", "p", 55.7, 37.5)])
    t = cafes.build_cafes(r, menus(spark, [("A", '{"x": {}}')]))
    with pytest.raises(Exception, match="zero"):
        cafes.yearly_check_change(t.checks, t.venues, "2022-01-01").collect()


def test_widest_menu_keeps_ties(spark):
    r = reports(spark, [(day(1), n, "bar", Decimal("1"), "M", "p", 55.7, 37.5 + i) for i, n in enumerate("ABCDE")])
    m = menus(spark, [("A", '{"Пицца": {"a": 1, "b": 1, "c": 1}}'), ("B", '{"Пицца": {"a": 1, "b": 1, "c": 2}}'),
                      ("C", '{"Пицца": {"a": 1}}'), ("D", '{"Пицца": {}}'), ("E", '{"Супы": {"a": 1}}')])
    t = cafes.build_cafes(r, m)
    assert sorted(tuple(x) for x in cafes.widest_menu(t.venues).collect()) == [("A", 3), ("B", 3)]
    assert [tuple(x) for x in cafes.priciest_item(t.venues).collect()][0] == ("B", "Пицца", Decimal("2.00"))


def test_district_extremes_skips_borders_and_empty(spark):
    pts = [("a", 37.36, 55.56), ("b", 37.37, 55.57), ("c", 37.46, 55.56), ("d", 37.45, 55.60), ("e", 37.9, 55.6)]
    v = spark.createDataFrame([(n, lon, lat) for n, lon, lat in pts], "name string, lon double, lat double")
    got = [tuple(x) for x in cafes.district_extremes(v).collect()]
    assert got == [("D00", 2), ("D10", 1)]


def test_closest_pair_equals_brute_force(spark, sf001):
    venues = cafes.cafes(spark, sf001).venues.select("name", "type", "lon", "lat").distinct()
    best = cafes.closest_pair(cafes.cafes(spark, sf001).venues).collect()
    a, b = venues.alias("a"), venues.alias("b")
    pairs = (a.join(b, (F.col("a.type") == F.col("b.type")) & (F.col("a.name") < F.col("b.name")))
             .select(F.col("a.name").alias("name1"), F.col("b.name").alias("name2"), F.col("a.type").alias("type"),
                     geodesic_distance(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat")).alias("distance"))
             .orderBy("distance", "name1", "name2").limit(1).collect())
    assert len(best) == len(pairs)
    if pairs:
        assert best[0][:3] == pairs[0][:3] and math.isclose(best[0][3], pairs[0][3], abs_tol=1e-6)


def test_closest_pair_with_colocated_venues(spark):
    v = spark.createDataFrame([("b", "bar", 37.5, 55.7), ("a", "bar", 37.5, 55.7), ("c", "bar", 37.5, 55.7),
                               ("d", "bar", 37.6, 55.7), ("e", "pub", 37.61, 55.7)],
                              "name string, type string, lon double, lat double")
    got = cafes.closest_pair(v).collect()
    assert [tuple(got[0])] == [("a", "b", "bar", 0.0)]


def test_delete_cascade_removes_checks_and_tenure(spark):
    r = reports(spark, [(day(1), "A", "bar", Decimal("1"), "M", "p", 55.7, 37.5),
                        (day(1), "A", "pizzeria", Decimal("1"), "N", "q", 55.71, 37.5),
                        (day(2), "B", "restaurant", Decimal("2"), "M", "p", 55.8, 37.6)])
    t = cafes.build_cafes(r, menus(spark, [("A", '{"x": {}}'), ("B", '{"x": {}}')]))
    kept = cafes.delete_venues(t, spark.createDataFrame([("A",)], "name string"))
    assert {x.name for x in kept.checks.collect()} == {"B"}
    assert kept.tenure.count() == 1 and kept.managers.count() == 2


def test_venue_price_index_equals_brute_force(spark, odd_dir):
    venues = cafes.cafes(spark, odd_dir).venues
    got = {(r.type, r.category): r for r in cafes.venue_price_index(venues).collect()}
    want = {}
    for v in venues.collect():
        for category, items in (v.menu or {}).items():
            for price in (items or {}).values():
                want.setdefault((v.type, category), (set(), []))
                want[(v.type, category)][0].add(v.restaurant_uuid)
                want[(v.type, category)][1].append(price)
    assert set(got) == set(want)
    for key, (ids, prices) in want.items():
        r = got[key]
        known = [p for p in prices if p is not None]
        assert r.venues == len(ids) and r.items == len(prices)
        if known:
            mean = (sum(known) / len(known)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
            assert (r.price_avg, r.price_min, r.price_max) == (mean, min(known), max(known))


def test_venue_price_index_counts_each_menu_of_a_name_as_a_venue(spark):
    r = reports(spark, [(day(1), "A", "bar", Decimal("10.00"), "M", "+1", 55.0, 37.0)])
    m = menus(spark, [("A", '{"Пицца": {"x": 1.005, "y": 2}}'), ("A", '{"Пицца": {"z": 4}}')])
    rows = cafes.venue_price_index(cafes.build_cafes(r, m).venues).collect()
    assert [(x.type, x.category, x.venues, x.items) for x in rows] == [("bar", "Пицца", 2, 3)]
    assert rows[0].price_avg == Decimal("2.34") and rows[0].price_max == Decimal("4.00")


def _half_up(x):
    return x.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark):
    from tests.conftest import data_dir
    t = cafes.cafes(spark, data_dir(request.param))
    venues = t.venues.collect()
    kinds = {v.restaurant_uuid: v.type for v in venues}
    checks = [(c.restaurant_uuid, c.name, c.date, c.avg_check) for c in t.checks.collect()]
    tenure = [(r.restaurant_uuid, r.manager_uuid) for r in t.tenure.collect()]
    return t, venues, kinds, checks, tenure


def test_top_restaurants_equals_brute_force(built):
    t, venues, kinds, checks, _ = built
    groups = {}
    for uuid, name, _, check in checks:
        groups.setdefault((kinds[uuid], name), []).append(check)
    means = {k: _half_up(sum(v) / len(v)) for k, v in groups.items()}
    want = set()
    for kind in {k for k, _ in means}:
        ranked = sorted(((-m, name) for (k, name), m in means.items() if k == kind))[:3]
        want |= {(name, kind, -m) for m, name in ranked}
    got = {(r.name, r.type, r.avg_profit) for r in cafes.top_restaurants(t.checks, t.venues).collect()}
    assert got == want


def test_yearly_check_change_equals_brute_force(built):
    t, venues, kinds, checks, _ = built
    names = {v.restaurant_uuid: v.name for v in venues}
    years = {}
    for uuid, _, date, check in checks:
        if date.year < 2023:
            years.setdefault((uuid, date.year), []).append(check)
    means = {k: _half_up(sum(v) / len(v)) for k, v in years.items()}
    want = []
    for (uuid, year), mean in means.items():
        earlier = [y for (u, y) in means if u == uuid and y < year]
        prev = means[(uuid, max(earlier))] if earlier else None
        diff = None if prev is None else _half_up((mean - prev) / prev * 100)
        want.append((year, names[uuid], kinds[uuid], mean, prev, diff))
    got = [tuple(r) for r in cafes.yearly_check_change(t.checks, t.venues).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_manager_turnover_equals_brute_force(built):
    t, venues, _, _, tenure = built
    names = {v.restaurant_uuid: v.name for v in venues}
    managers = {}
    for uuid, manager in tenure:
        managers.setdefault(names[uuid], set()).add(manager)
    want = sorted((-len(m), name) for name, m in managers.items())[:3]
    got = [(r.name, r.changed) for r in cafes.manager_turnover(t.tenure, t.venues).collect()]
    assert got == [(name, -c) for c, name in want]


def test_menu_category_reports_equal_brute_force(built):
    t, venues, _, _, _ = built
    sizes, prices = {}, {}
    for v in venues:
        items = (v.menu or {}).get(cafes.PIZZA) or {}
        if items:
            sizes[v.name] = sizes.get(v.name, 0) + len(items)
            known = [p for p in items.values() if p is not None]
            if known:
                prices[v.name] = max([prices.get(v.name, known[0])] + known)
    top = max(sizes.values(), default=None)
    got = {(r.name, r["count"]) for r in cafes.widest_menu(t.venues).collect()}
    assert got == {(n, c) for n, c in sizes.items() if c == top}
    got = {(r.name, r.price) for r in cafes.priciest_item(t.venues).collect() if r.price is not None}
    assert got == set(prices.items())
