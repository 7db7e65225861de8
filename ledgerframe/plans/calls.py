"""The routine call log: parse each call's JSON arguments and classify the call.

The payroll and ordering routines are logged as (call_id, called_at, routine,
args JSON). Arguments are parsed once as Variant; each routine's form is checked
from the Variant types, so a number given as text, a missing key or a cut-off
document is caught before any job uses the call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.expr import UUID_PATTERN, is_integer_type, is_number_type, strict_json


def _type_at(v: Column, path: str) -> Column:
    """Variant type name at `path` ('STRING', 'BIGINT', 'VOID' for JSON null, ...),
    NULL when the path is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_object(t: Column) -> Column:
    return t.startswith("OBJECT")


def _is_text(t: Column) -> Column:
    return t == "STRING"


def _opt_integer(t: Column) -> Column:
    return t.isNull() | (t == "VOID") | is_integer_type(t)


def _uuid_text(v: Column, path: str) -> Column:
    return _is_text(_type_at(v, path)) & F.try_variant_get(v, path, "string").rlike(UUID_PATTERN)


def _shape_ok(routine: Column, v: Column) -> Column:
    top = _type_at(v, "$")
    work_date = F.try_variant_get(v, "$.work_date", "string")
    log_work = (_is_object(top) & _uuid_text(v, "$.employee_id") & _uuid_text(v, "$.project_id")
                & _is_text(_type_at(v, "$.work_date")) & work_date.rlike(r"^\d{4}-\d{2}-\d{2}$")
                & F.try_to_date(work_date, "yyyy-MM-dd").isNotNull()
                & _opt_integer(_type_at(v, "$.worked_hours")))
    add_payment = _is_object(top) & is_integer_type(_type_at(v, "$.order_id")) & is_number_type(_type_at(v, "$.sum"))
    elements = F.try_variant_get(v, "$", "array<variant>")
    rate_batch = top.startswith("ARRAY") & F.forall(elements, lambda e: (
        _is_object(F.schema_of_variant(e))
        & _is_text(F.schema_of_variant(F.variant_get(e, "$.employee_id", "variant")))
        & F.try_variant_get(e, "$.employee_id", "string").rlike(UUID_PATTERN)
        & _opt_integer(F.schema_of_variant(F.variant_get(e, "$.rate_change", "variant")))))
    close_project = _is_object(top) & _uuid_text(v, "$.project_id")
    add_order = (_is_object(top) & _uuid_text(v, "$.user_id") & _is_text(_type_at(v, "$.device_type"))
                 & is_number_type(_type_at(v, "$.total_cost")))
    indexing = _is_object(top) & is_integer_type(_type_at(v, "$.p"))
    return (F.when(routine == "log_work", log_work)
            .when(routine == "add_payment", add_payment)
            .when(routine == "update_employees_rate", rate_batch)
            .when(routine == "close_project", close_project)
            .when(routine == "add_order", add_order)
            .when(routine == "indexing_salary", indexing)
            .otherwise(F.lit(True)))


def classify_calls(calls: DataFrame) -> DataFrame:
    """Every call with its status: 'invalid_json', 'bad_shape' or 'ok', plus the
    parsed arguments (`v`) for later use."""
    calls, v = calls.withColumn("v", strict_json("args")), F.col("v")
    status = (F.when(v.isNull(), "invalid_json")
              .when(~F.coalesce(_shape_ok(F.col("routine"), v), F.lit(False)), "bad_shape")
              .otherwise("ok"))
    return calls.withColumn("status", status)


def validate_calls(calls: DataFrame) -> DataFrame:
    return classify_calls(calls).select("call_id", "routine", "status")


def ok_calls(calls: DataFrame, routine: str) -> DataFrame:
    """Valid calls of one routine with their parsed arguments in `v`."""
    return classify_calls(calls.where(F.col("routine") == routine)).where(F.col("status") == "ok")


# Typed arguments of the valid calls of each routine.

def log_work_args(calls: DataFrame) -> DataFrame:
    v = F.col("v")
    return ok_calls(calls, "log_work").select(
        "call_id", "called_at",
        F.lower(F.try_variant_get(v, "$.employee_id", "string")).alias("employee_id"),
        F.lower(F.try_variant_get(v, "$.project_id", "string")).alias("project_id"),
        F.to_date(F.try_variant_get(v, "$.work_date", "string"), "yyyy-MM-dd").alias("work_date"),
        F.try_variant_get(v, "$.worked_hours", "bigint").alias("worked_hours"))


def payment_args(calls: DataFrame) -> DataFrame:
    v = F.col("v")
    return ok_calls(calls, "add_payment").select(
        "call_id", "called_at", F.try_variant_get(v, "$.order_id", "bigint").alias("order_id"),
        F.round(F.try_variant_get(v, "$.sum", "decimal(38,10)"), 2).cast("decimal(14,2)").alias("payment_sum"))


def rate_change_args(calls: DataFrame) -> DataFrame:
    """One row per element of each valid rate batch: call_id, position (1-based),
    lower-cased employee id and the percent change."""
    arr = F.try_variant_get(F.col("v"), "$", "array<struct<employee_id:string,rate_change:bigint>>")
    return (ok_calls(calls, "update_employees_rate").select("call_id", "called_at", F.posexplode(arr).alias("pos", "e"))
            .select("call_id", "called_at", (F.col("pos") + 1).cast("int").alias("position"),
                    F.lower("e.employee_id").alias("employee_key"), F.col("e.rate_change").alias("rate_change")))


def close_project_args(calls: DataFrame) -> DataFrame:
    return ok_calls(calls, "close_project").select(
        "call_id", "called_at", F.lower(F.try_variant_get(F.col("v"), "$.project_id", "string")).alias("project_key"))


def add_order_args(calls: DataFrame) -> DataFrame:
    v = F.col("v")
    return ok_calls(calls, "add_order").select(
        "call_id", "called_at", F.lower(F.try_variant_get(v, "$.user_id", "string")).alias("user_id"),
        F.try_variant_get(v, "$.device_type", "string").alias("device_type"),
        F.round(F.try_variant_get(v, "$.total_cost", "decimal(38,10)"), 2).cast("decimal(14,2)").alias("total_cost"))


def indexing_args(calls: DataFrame) -> DataFrame:
    return ok_calls(calls, "indexing_salary").select(
        "call_id", "called_at", F.try_variant_get(F.col("v"), "$.p", "bigint").alias("p"))
