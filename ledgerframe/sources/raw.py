"""Declared schemas of the raw inputs, and readers that enforce them.

Each raw table is one Parquet dataset (a file or a folder of files) named after the
table inside a folder. Reading with the declared schema keeps column types fixed
instead of trusting whatever a writer put in the files, and lets the scan prune
columns the job never touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POINT = T.StructType([T.StructField("lon", _D), T.StructField("lat", _D)])
LINE = T.StructType([T.StructField("item", _L), T.StructField("count", _I)])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "car_sales_raw": _schema(
        ("id", _L), ("auto", _S), ("gasoline_consumption", _D), ("price", _D), ("date", _DATE),
        ("person", _S), ("phone", _S), ("discount", T.ShortType()), ("brand_origin", _S)),
    "car_stocks": _schema(("sku_id", _L), ("auto", _S), ("price", T.DecimalType(9, 2))),
    "cafe_reports": _schema(
        ("report_date", _DATE), ("cafe_name", _S), ("type", _S), ("avg_check", T.DecimalType(9, 2)),
        ("manager", _S), ("manager_phone", _S), ("latitude", _D), ("longitude", _D)),
    "cafe_menus": _schema(("cafe_name", _S), ("menu", _S)),
    "cafe_districts": _schema(("district_id", _L), ("name", _S), ("area", T.ArrayType(T.ArrayType(POINT)))),
    "employees": _schema(("id", _S), ("name", _S), ("rate", _I)),
    "projects": _schema(("id", _S), ("is_active", _B), ("estimated_time", _I)),
    "work_logs": _schema(
        ("employee_id", _S), ("project_id", _S), ("work_date", _DATE), ("work_hours", _I),
        ("required_review", _B), ("is_paid", _B)),
    "routine_calls": _schema(
        ("call_id", _L), ("called_at", _TS), ("routine", _S), ("args", _S), ("exec_ms", _D),
        ("rows_affected", _L)),
    "app_users": _schema(
        ("user_id", _S), ("first_name", _S), ("last_name", _S), ("city_id", _I), ("gender", _S),
        ("birth_date", _S), ("registration_date", _S)),
    "food_orders": _schema(
        ("order_id", _L), ("order_dt", _TS), ("user_id", _S), ("device_type", _S), ("city_id", _I),
        ("total_cost", T.DecimalType(14, 2)), ("final_cost", T.DecimalType(14, 2)),
        ("lines", T.ArrayType(LINE))),
    "order_statuses": _schema(
        ("order_id", _L), ("status_id", _I), ("status_dt", _TS), ("status_name", _S)),
    "dishes": _schema(("object_id", _L), ("name", _S), ("spicy", _I), ("fish", _I), ("meat", _I)),
    "user_logs": _schema(
        ("visitor_uuid", _S), ("user_id", _S), ("event", _S), ("datetime", _TS), ("log_id", _L),
        ("event_date", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table `name` from `folder` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw_csv(spark: SparkSession, path: str, name: str = "car_sales_raw") -> DataFrame:
    """Read a raw export in CSV form: header line, comma separated, the bare token
    `null` standing for NULL. Malformed lines fail the load instead of turning into
    silent NULLs."""
    return (spark.read.schema(RAW_SCHEMAS[name])
            .option("header", True).option("nullValue", "null").option("escape", '"')
            .option("mode", "FAILFAST").csv(path))
