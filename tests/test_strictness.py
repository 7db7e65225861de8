"""Bad input is rejected or raises an error; nothing is lost without a word."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerframe.functions.expr import UUID_PATTERN, strict_json
from ledgerframe.functions.geo import vincenty
from ledgerframe.plans import cafes, cars, payroll
from ledgerframe.streaming.sink import BatchFolders

UUID = "0a1b2c3d-0000-4000-8000-00000000000"


def test_only_one_whole_json_value_is_accepted(spark):
    texts = {'{"p": 3}': True, " [1, 2] ": True, "null": True, '"a"': True, '{"p": 3} trailing': False, '{"p": 3}}': False,
             "1, 2": False, "": False, '{"p": ': False, '1, "v": 2': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", strict_json("text").isNotNull().alias("ok")).collect()
    assert {r["text"]: r["ok"] for r in found} == texts


def test_menus_keep_every_price_or_are_rejected(spark):
    menus = {'{"a": {"x": 5, "y": null}}': None, '{"a": {"x": 12345.67}}': "price", '{"a": {"x": "soup"}}': "price",
             '{"a": {}} {}': "invalid_json", '{"a": 5}': "invalid_json"}
    table = spark.createDataFrame([("c", m) for m in menus], "cafe_name string, menu string")
    assert {r["menu"]: r["reason"] for r in cafes.parse_menus(table).collect()} == menus
    assert cafes.rejected_menus(table).count() == 4


def test_uuid_form_has_no_line_break(spark):
    rows = spark.createDataFrame([(UUID + "1",), (UUID + "1\n",)], "id string")
    assert [r[0] for r in rows.select(F.col("id").rlike(UUID_PATTERN)).collect()] == [True, False]


def test_opposite_points_raise():
    with pytest.raises(ValueError):
        vincenty([0.0], [0.0], [179.7], [0.5])
    assert abs(vincenty([0.0], [0.0], [90.0], [0.0])[0] - 10_018_754.17) < 0.01


def test_unreadable_batches_raise(spark, tmp_path):
    folders = BatchFolders(spark, str(tmp_path / "table"))
    assert folders.read("a int").count() == 0
    (tmp_path / "table" / "batch=0").mkdir(parents=True)
    (tmp_path / "table" / "batch=0" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        folders.read("a int").collect()
    with pytest.raises(AnalysisException):
        BatchFolders(spark, str(tmp_path / "none")).read()


def sale(id, auto, price=90.0, use=5.0, phone="1", origin="Norway"):
    return id, auto, use, price, dt.date(2020, 1, id), "Ann Lee", phone, 10, origin


SALES = "id bigint, auto string, gasoline_consumption double, price double, date date, person string, phone string, discount smallint, brand_origin string"


def test_two_origins_fail_reports_without_the_country(spark):
    raw = spark.createDataFrame([sale(1, "Oda 1, red"), sale(2, "Oda 2, red", origin="Chile")], SALES)
    with pytest.raises(Exception, match="two origins"):
        cars.monthly_prices(cars.build_car_shop(raw).sold, year=2020).collect()


def test_deleting_clears_or_removes_what_refers(spark):
    raw = spark.createDataFrame([
        sale(1, "Oda 1, red"), sale(2, "Umb 1, blue", origin="Chile"), sale(3, "Ivo 1, blue", origin="Chile"),
        sale(4, "Ivo 2, blue", use=None, origin="Chile"), sale(5, "Ivo 1, blue", phone="001-5", origin="Chile")], SALES)
    left = cars.delete_from_shop(cars.build_car_shop(raw), "Chile", "Umb", " red", "001-")
    names = lambda table, *columns: sorted(tuple(r) for r in left[table].select(*columns).collect())
    assert names("countries", "name") == [("Norway",)] and names("colors", "name") == [(" blue",)]
    assert {r["name"]: r["country"] for r in left["brands"].collect()} == {"Ivo": None, "Oda": "Norway"}
    assert {r["brand"] for r in left["cars"].collect()} == {None, "Ivo", "Oda"} and left["cars"].count() == 3
    assert sorted(r["sale_date"].day for r in left["sales"].collect()) == [2, 3] and left["clients"].count() == 1


def test_defaults_fill_only_omitted_fields(spark):
    one, day = Decimal("1.00"), dt.date(2020, 1, 1)
    records = spark.createDataFrame([
        (1, one, ["discount"], None, 5, None), (2, one, ["sale_date", "discount", "discounted_price"], None, None, None),
        (3, None, [], day, 1, one)],
        "id bigint, car_price decimal(9,2), given array<string>, sale_date date, discount smallint, discounted_price decimal(9,2)")
    accepted, rejected = cars.insert_sales(records)
    assert [tuple(r) for r in accepted.orderBy("id").collect()] == [
        (1, one, dt.date(2024, 4, 1), 5, Decimal("0.00")), (2, one, None, None, None)]
    assert [r["id"] for r in rejected.collect()] == [3]


def test_payroll_violations(spark):
    employees = spark.createDataFrame([(UUID + "a", "A", 100), (UUID + "B\n", "B", None)], "id string, name string, rate int")
    projects = spark.createDataFrame([(UUID + "c", True, 10)], "id string, is_active boolean, estimated_time int")
    day = dt.date(2023, 1, 1)
    logs = spark.createDataFrame([(UUID + "A", UUID + "c", day, 25, False, False), (UUID + "d", UUID + "e", day, None, False, False)],
                                 "employee_id string, project_id string, work_date date, work_hours int, required_review boolean, is_paid boolean")
    calls = [("update_employees_rate", f'[{{"employee_id": "{UUID}f", "rate_change": 5}}, {{"employee_id": "{UUID}a", "rate_change": 5}}]'),
             ("close_project", f'{{"project_id": "{UUID}f"}}')]
    table = spark.createDataFrame([(k, dt.datetime(2024, 1, 1), *c) for k, c in enumerate(calls)],
                                  "call_id bigint, called_at timestamp_ntz, routine string, args string")
    found = {r["rule"]: r["violations"] for r in payroll.payroll_violations(employees, projects, logs, table).collect()}
    assert found == {"log_employee_fk": 1, "log_project_fk": 1, "log_hours_range": 1, "history_employee_fk": 0, "employee_rate_not_null": 1,
                     "rate_change_employee_fk": 1, "close_project_fk": 1, "employee_id_uuid_form": 1, "project_id_uuid_form": 0}
