"""Column helpers that make Spark arithmetic match the reports' definitions.

Spark's obvious translations differ from the definitions in a few places: a direct
double-to-decimal cast rounds the full binary value, `avg` on decimals rounds to six
places before a report rounds again, `/` on integers returns a double, and NULLs sort
first. The helpers here state the intended arithmetic once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(x: str | Column, precision: int = 9, scale: int = 2) -> Column:
    """Double to decimal, rounding half away from zero from the value shown to 15
    significant digits (not from the exact binary value)."""
    x = col(x)
    return F.when(x.isNotNull(), F.format_string("%.15g", x)).cast(f"decimal({precision},{scale})")


def exact_div(num: Column, den: Column) -> Column:
    """num div den for num >= 0 and den > 0, exactly: the division is done on an
    exact multiple of den, so decimal rounding never enters."""
    return ((num - F.pmod(num, den)).cast("decimal(38,0)") / den).cast("bigint")


def trunc_div(a: str | Column, b: str | Column | int) -> Column:
    """Integer division truncating toward zero, as SQL integer division does
    (Spark's `/` would return a double)."""
    a = col(a).cast("bigint")
    b = (F.lit(b) if isinstance(b, int) else col(b)).cast("bigint")
    return (F.signum(a) * F.signum(b)).cast("bigint") * exact_div(F.abs(a), F.abs(b))


def exact_mean(x: str | Column, scale: int = 2) -> Column:
    """Aggregate: mean of a decimal column with `scale` places, rounded half away
    from zero to `scale` places from the exact quotient.

    The sum is taken in integer units of the last place, so no intermediate
    rounding can happen (Spark's `avg` rounds to six places first). NULLs are
    ignored; an all-NULL group gives NULL.
    """
    units = (col(x) * F.lit(10 ** scale)).cast("bigint")
    total = F.sum(units)
    n = F.count(units)
    rounded = exact_div(F.abs(total) * 2 + n, n * 2) * F.signum(total).cast("bigint")
    step = F.lit(Decimal(1).scaleb(-scale))
    return F.when(n > 0, (rounded.cast("decimal(38,0)") * step).cast(f"decimal(38,{scale})"))


def mean_rounded(x: str | Column, precision: int = 9, scale: int = 2) -> Column:
    """exact_mean cast to the report's decimal type."""
    return exact_mean(x, scale).cast(f"decimal({precision},{scale})")


def strict_json(text: str | Column) -> Column:
    """The text as one Variant value, or NULL when it isn't exactly one JSON value.

    Spark's parser stops after the first value and ignores what follows. Inside an
    object and inside an array, anything that follows breaks the form or adds elements.
    """
    boxed = F.try_parse_json(F.concat(F.lit('{"v":'), col(text), F.lit("}")))
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), col(text), F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(listed) == 1, F.variant_get(boxed, "$.v", "variant"))


def is_integer_type(variant_type: Column) -> Column:
    """Whether `schema_of_variant` named a JSON integer."""
    return variant_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_number_type(variant_type: Column) -> Column:
    """Whether `schema_of_variant` named a JSON number."""
    return is_integer_type(variant_type) | variant_type.startswith("DECIMAL") | variant_type.isin("DOUBLE", "FLOAT")


def derived_uuid(*cols: str | Column) -> Column:
    """A lower-case UUID text that depends only on the given values.

    Random UUIDs would change when a task is retried or a job rerun; hashing the
    natural key keeps every rerun and every recomputed branch in agreement.
    """
    h = F.md5(F.to_json(F.array(*[col(c).cast("string") for c in cols])))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def word(x: str | Column, n: int) -> Column:
    """The n-th space-separated word (1-based), '' when absent."""
    return F.split_part(col(x), F.lit(" "), F.lit(n))


def completed_years(birth: str | Column, on: str | Column) -> Column:
    """Whole calendar years from `birth` to `on` (both dates).

    A 29 February birthday completes on 1 March in non-leap years.
    """
    b, d = col(birth), col(on)
    years = F.year(d) - F.year(b)
    before = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (years - F.when(before, 1).otherwise(0)).cast("int")
