"""Venues with several menus, tenure with ties, manager gaps and district borders, against plain Python."""

import datetime as dt
import itertools
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators.spatial import points_in_areas
from ledgerframe.plans import cafes
from ledgerframe.sources.raw import RAW_SCHEMAS, read_raw
from ledgerframe.streaming import jobs as streams

MENUS = [("A", '{"Пицца": {"x": 1}}'), ("A", '{"Супы": {"y": 2}}'), ("A", '{"Пицца": {"x": 1.00}}'), ("B", '{"Пицца": {"x": 1}}')]


def day(n):
    return dt.date(2021, 1, 1) + dt.timedelta(n)


@pytest.fixture(scope="module")
def two_menus(spark):
    rows = [(day(1), "A", "bar", Decimal(1), "M", "p", 55.7, 37.5), (day(1), "B", "bar", Decimal(2), "M", "p", 55.8, 37.5),
            (dt.date(2022, 5, 1), "A", "bar", Decimal(3), "M", "p", 55.7, 37.5)]
    return (spark.createDataFrame(rows, RAW_SCHEMAS["cafe_reports"]), spark.createDataFrame(MENUS, RAW_SCHEMAS["cafe_menus"]))


def test_a_name_with_two_menus_is_two_venues_everywhere(spark, two_menus, tmp_path):
    t = cafes.build_cafes(*two_menus)
    assert Counter((v.name, v.menu_no) for v in t.venues.collect()) == {("A", 1): 1, ("A", 2): 1, ("B", 1): 1}
    ids = {v.restaurant_uuid for v in t.venues.collect()}
    assert len(ids) == 3 and {c.restaurant_uuid for c in t.checks.collect()} == ids == {r.restaurant_uuid for r in t.tenure.collect()}
    assert len([r for r in cafes.yearly_check_change(t.checks, t.venues).collect() if r.year == 2022 and r.prev_avg_check == 1]) == 2
    found = {r.rule: r.violations for r in cafes.cafe_constraint_violations(*two_menus, t).collect()}
    assert found["checks_key_unique"] == 0
    two_menus[0].write.parquet(str(tmp_path / "cafe_reports.parquet"))
    source = str(tmp_path / "cafe_reports.parquet"), "*.parquet"
    streamed = streams.cafe_checks_stream(spark, source, two_menus[1], str(tmp_path / "state"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, t.checks.collect()))


@pytest.mark.parametrize("price", ['"5.00"', "true", "[1]", "{}", "10000", "1e9"])
def test_prices_must_be_numbers_that_fit(spark, price):
    menu = spark.createDataFrame([("A", '{"x": {"a": 1, "b": %s}}' % price), ("B", '{"x": {"a": null, "b": 1e1}}')], RAW_SCHEMAS["cafe_menus"])
    assert [(r.cafe_name, r.menu["x"]["b"]) for r in cafes.distinct_menus(menu).collect()] == [("B", Decimal(10))]
    assert [r.cafe_name for r in cafes.rejected_menus(menu).collect()] == ["A"]


def test_the_last_of_tied_reports_takes_the_later_date(spark, two_menus):
    reports, menus = two_menus
    accepted = cafes.accepted_reports(reports).where("report_date = date'2021-01-02' and cafe_name = 'A'")
    tenure = cafes.venue_tenure(cafes.match_reports(accepted, cafes.build_venues(accepted, menus)))
    assert {r.menu_no: r.end_date for r in tenure.collect()} == {1: day(1), 2: None}


def valid_menu(text):
    """The parsed menu in a comparable form, or None."""
    try:
        menu = json.loads(text, parse_float=Decimal, parse_int=Decimal)
        items = {c: {k: p if p is None else p.quantize(Decimal("0.01"), "ROUND_HALF_UP") for k, p in m.items()} for c, m in menu.items()}
        return json.dumps(items, sort_keys=True, default=str) if all(p is None or abs(p) < 10000 for m in items.values() for p in m.values()) else None
    except (ValueError, AttributeError, ArithmeticError):
        return None


def tenures(rows, menus):
    """Tenure by plain loops over (report row, menu number)."""
    smallest = defaultdict(dict)
    for m in sorted(menus, key=lambda m: m.menu.encode()):
        if (parsed := valid_menu(m.menu)) is not None:
            smallest[m.cafe_name].setdefault(parsed, len(smallest[m.cafe_name]) + 1)
    reports = sorted((r.manager_phone, r.report_date, r.cafe_name.encode(), r.latitude, r.longitude, r.type, no, r.manager)
                     for r in rows for no in smallest[r.cafe_name].values())
    found = defaultdict(lambda: [None, None])
    for one, after in itertools.zip_longest(reports, reports[1:]):
        phone, date, name, lat, lon, kind, no, manager = one
        span = found[name.decode(), lon, lat, kind, no, manager, phone]
        span[0] = min(span[0] or date, date)
        if after and after[0] == phone:
            span[1] = max(span[1] or after[1], after[1])
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tenure_and_gaps_equal_a_day_by_day_count(spark, folder):
    from tests.conftest import data_dir
    path = data_dir(folder)
    rows = cafes.accepted_reports(read_raw(spark, path, "cafe_reports")).collect()
    expected = tenures(rows, read_raw(spark, path, "cafe_menus").collect())
    found = cafes.manager_tenure_ties_job(spark, path).collect()
    assert {tuple(r)[2:9]: list(r)[9:] for r in found} == expected and len(found) == len(expected)

    last, days, venues = max(r.report_date for r in rows), defaultdict(Counter), {}
    for (*venue, _, _), (begin, end) in expected.items():
        venue = tuple(venue)
        venues[venue] = min(venues.get(venue, begin), begin)
        for n in range(((end or last + dt.timedelta(1)) - begin).days):
            days[venue][begin + dt.timedelta(n)] += 1
    runs = set()
    for venue, first in venues.items():
        dates = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
        for count, run in itertools.groupby(dates, days[venue].__getitem__):
            run = list(run)
            if count != 1:
                runs.add((*venue, run[0], run[-1], count))
    gaps = cafes.manager_gaps_job(spark, path).collect()
    assert set(map(tuple, gaps)) == runs and len(gaps) == len(runs)


def inside(x, y, rings):
    """Exact even-odd test; a point on a line is outside."""
    odd = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if min(y1, y2) <= y <= max(y1, y2) and min(x1, x2) <= x <= max(x1, x2) and (x2 - x1) * (y - y1) == (x - x1) * (y2 - y1):
                return False
            if (y1 > y) != (y2 > y) and x < x1 + Fraction((y - y1) * (x2 - x1), y2 - y1):
                odd = not odd
    return odd


def test_points_in_areas_equal_brute_force(spark):
    rng = random.Random(5)
    square = [(0, 0), (4000, 0), (4000, 4000), (0, 4000), (0, 0)]
    areas = {1: [square, [(1000, 1000), (3000, 1000), (2000, 3000)]], 2: [[(4000, 0), (8000, 1), (4000, 4000)], [(-10, -10), (-5, -10), (-5, -5)]],
             3: [[(rng.randrange(9000), rng.randrange(9000)) for _ in range(30)]], 4: [], 5: [square, None], 6: [square + [(None, 1)]],
             7: [square + [(float("inf"), 0)]], 8: None}
    degrees = {k: rings and [r and [(None if x is None else x / 1e6, y / 1e6) for x, y in r] for r in rings] for k, rings in areas.items()}
    points = [(x, y) for x in range(-20, 9000, 500) for y in range(-20, 9000, 500)] + [p for k in (1, 2, 3) for r in areas[k] for p in r]
    frame = spark.createDataFrame([(x / 1e6, y / 1e6) for x, y in points] + [(float("nan"), 0.0), (None, 0.001), (float("inf"), 0.001)], "lon double, lat double")
    table = spark.createDataFrame(list(degrees.items()), "id int, area array<array<struct<lon:double,lat:double>>>")
    found = Counter((r.id, round(r.lon * 1e6), round(r.lat * 1e6)) for r in points_in_areas(frame, table, "id").collect())
    assert found == Counter((k, x, y) for k in (1, 2, 3) for x, y in points if inside(x, y, areas[k]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_district_checks_equal_brute_force(spark, folder):
    from tests.conftest import data_dir
    path = data_dir(folder)
    t, districts = cafes.cafes(spark, path), read_raw(spark, path, "cafe_districts").collect()
    checks = defaultdict(list)
    for c in t.checks.collect():
        checks[c.restaurant_uuid].append(c.avg_check)
    venues, want = t.venues.collect(), {}
    for d in districts:
        rings = [[(round(p.lon * 1e6), round(p.lat * 1e6)) for p in ring] for ring in d.area]
        own = [v.restaurant_uuid for v in venues if inside(round(v.lon * 1e6), round(v.lat * 1e6), rings)]
        all_checks = [c for v in own for c in checks[v]]
        mean = (sum(all_checks) / len(all_checks)).quantize(Decimal("0.01"), "ROUND_HALF_UP") if all_checks else None
        want[d.district_id] = (d.name, len(own), len(all_checks), mean)
    found = cafes.district_checks_job(spark, path).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == want and len(found) == len(want) and any(w[1] for w in want.values())
