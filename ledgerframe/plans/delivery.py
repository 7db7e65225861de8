"""Food delivery: user migration, orders, payments, age cohorts and order/log reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.expr import UUID_PATTERN, completed_years, exact_div
from ledgerframe.operators import constraints as C
from ledgerframe.operators.keys import assign_keys
from ledgerframe.operators.medians import exact_medians
from ledgerframe.operators.tables import snapshot
from ledgerframe.operators.windows import as_of, running_totals, sessions
from ledgerframe.plans import calls as K
from ledgerframe.session import configure, run_folder
from ledgerframe.sources.raw import read_raw
from ledgerframe.sources.store import TableStore

NOW = "2023-10-01 12:00:00"
# Age bands: label and inclusive bounds in completed years.
AGE_BANDS = [("0-20", 1, 20), ("20-30", 21, 30), ("30-40", 31, 40), ("40-100", 41, 100)]
PAID = 2
CREATED = 1
LOG_BUCKETS = 3
USER_BUCKETS = 8
ROWS_PER_BUCKET = 500_000  # a task reads a bucket, so more rows need more of them
SESSION_GAP = "30 MINUTES"
VISIT_STAGES = ["cart", "order", "payment"]
MINUTE = 60_000_000  # microseconds
LOG_RANGE = ("2023-05-01 00:00:00", "2023-05-02 23:59:59")


def distinct_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Orders with exported repeats removed, keeping order_id and `columns` (all
    columns by default).

    Repeats are whole-row copies, so filters may be applied before this step, where
    they reach the Parquet scan, and distinct (order_id, columns) rows are one per
    order: a buffer-free hash aggregation over only the columns a report reads."""
    kept = orders if columns is None else orders.select("order_id", *[c for c in columns if c != "order_id"])
    return kept.distinct()


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per order line: order_id, user_id, order_dt, item, count."""
    return (orders.select("order_id", "user_id", "order_dt", F.explode("lines").alias("line"))
            .select("order_id", "user_id", "order_dt", "line.item", "line.count"))


def above_average_dishes(lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Dishes whose ordered quantity is above the mean quantity per item, by name.

    An item's total is the sum of its line counts; the mean is over every item that
    appears in some line (items whose counts are all NULL included, dishes never
    ordered excluded). `total > mean` is tested as `total * items > sum`, exactly.
    The sum and the item count are scalar subqueries, computed once.
    """
    totals = lines.groupBy("item").agg(F.sum("count").alias("total"))
    total_sum = totals.agg(F.sum("total")).scalar()
    items = totals.agg(F.count(F.lit(1))).scalar()
    above = totals.where(F.col("total") * items > total_sum).select("item", "total")
    named = above.join(dishes.select(F.col("object_id").alias("item"), "name"), "item")
    return (named.groupBy("name").agg(F.sum("total").cast("bigint").alias("orders_quantity"))
            .orderBy(F.desc("orders_quantity"), F.asc("name")))




# Users -----------------------------------------------------------------------------------------

def _user_reason() -> Column:
    birth10 = F.substring("birth_date", 1, 10)
    birth_ok = F.col("birth_date").isNull() | (
        birth10.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(birth10, "yyyy-MM-dd").isNotNull())
    reg_ok = F.col("registration_date").isNull() | F.try_to_timestamp(
        "registration_date", F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).isNotNull()
    return (F.when(~F.coalesce(F.col("user_id").rlike(UUID_PATTERN), F.lit(False)), "user_id")
            .when(~birth_ok, "birth_date")
            .when(~reg_ok, "registration_date")
            .when(F.coalesce((F.length("first_name") > 100) | (F.length("last_name") > 100), F.lit(False)), "name_length")
            .when(F.coalesce(F.length("gender") > 10, F.lit(False)), "gender_length"))


def quarantine_users(users: DataFrame) -> DataFrame:
    return users.withColumn("reason", _user_reason()).where(F.col("reason").isNotNull())


def retype_users(users: DataFrame) -> DataFrame:
    """Exported text columns to typed ones: lower-case UUID text, a date from the
    first 10 characters, a UTC timestamp with optional fractional seconds. Rows that
    do not parse are left to `quarantine_users`."""
    return users.where(_user_reason().isNull()).select(
        F.lower("user_id").alias("user_id"), "first_name", "last_name", "city_id", "gender",
        F.to_date(F.substring("birth_date", 1, 10), "yyyy-MM-dd").alias("birth_date"),
        F.to_timestamp("registration_date", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("registration_date"))


def birthday_users(users: DataFrame, city_id: int = 4, day: int = 31, month: int = 12) -> DataFrame:
    """Users of a city born on a given day and month, compared as numbers."""
    return (users.where((F.col("city_id") == city_id) & (F.dayofmonth("birth_date") == day)
                        & (F.month("birth_date") == month))
            .select("user_id", "first_name", "last_name", "city_id", "gender"))


def age_bands(users: DataFrame, now: str = NOW) -> DataFrame:
    """Completed years from birth to the day before `now`, and the age band."""
    on = F.date_sub(F.to_date(F.lit(now).cast("timestamp")), 1)
    age = completed_years("birth_date", on)
    band = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (users.where(F.col("birth_date").isNotNull())
            .select("user_id", age.alias("age"), band.alias("group")).where(F.col("group").isNotNull()))


# Orders, statuses and payments ------------------------------------------------------------------

def append_orders(orders: DataFrame, calls: DataFrame) -> DataFrame:
    """Migrated orders (city_id and final_cost dropped) plus the logged new orders,
    numbered after the largest existing id in call order, with empty lines."""
    old = distinct_orders(orders).drop("city_id", "final_cost")
    top = old.agg(F.max("order_id"))
    new = assign_keys(K.add_order_args(calls), ["call_id"], name="order_id", after=top)
    new = new.select("order_id", F.col("called_at").alias("order_dt"), "user_id", "device_type", "total_cost",
                     F.array().cast(old.schema["lines"].dataType).alias("lines"))
    return old.unionByName(new)


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """`df` unchanged, failing the job if `key` repeats."""
    dup = df.groupBy(key).count().where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    return df.where(F.when(dup > 0, F.raise_error(F.lit(f"{key} repeats"))).otherwise(F.lit(True)))


def record_payments(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(payments, paid status rows) for the valid payment calls in call order.
    Neither repeats nor unknown orders are filtered."""
    args = K.payment_args(calls)
    payments = assign_keys(args, ["call_id"], name="payment_id").select("payment_id", "order_id", "payment_sum")
    return payments, paid_statuses(args)


def paid_statuses(payment_args: DataFrame) -> DataFrame:
    return payment_args.select("order_id", F.lit(PAID).alias("status_id"), F.col("called_at").alias("status_dt"))


def unpaid_orders(orders: DataFrame, statuses: DataFrame, city_id: int = 1) -> DataFrame:
    """Created minus paid status rows of the city's orders (status rows, not
    orders: an order paid twice counts -1)."""
    city = distinct_orders(orders.where(F.col("city_id") == city_id), [])
    joined = statuses.select("order_id", "status_id").join(city, "order_id")
    return joined.agg((F.count_if(F.col("status_id") == CREATED) - F.count_if(F.col("status_id") == PAID))
                      .cast("bigint").alias("unpaid"))


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    return statuses.select("order_id", "status_id", "status_dt", "status_name").distinct()


def statuses_of(statuses: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct status rows of these orders; other rows go before repeats are removed."""
    return distinct_statuses(statuses.join(orders.select("order_id").distinct(), "order_id", "left_semi"))


def latest_order_status(orders: DataFrame, statuses: DataFrame, user_id: Column | str | None = None) -> DataFrame:
    """The newest status over all orders of one user; a NULL time counts as newest,
    ties go to the larger status id, then the smaller order id. By default the user
    is the one with the most orders (smallest id on ties)."""
    uniq = distinct_orders(orders, ["user_id"])
    if user_id is None:
        counts = uniq.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
        user_id = counts.agg(F.min_by("user_id", F.struct(-F.col("_n"), F.col("user_id")))).scalar()
    mine = distinct_orders(orders.where(F.col("user_id") == user_id), ["order_dt", "final_cost"])
    joined = mine.join(statuses_of(statuses, mine), "order_id")
    return (joined.orderBy(F.col("status_dt").isNull().desc(), F.desc("status_dt"), F.desc("status_id"),
                           F.asc("order_id"))
            .limit(1).select("order_id", "order_dt", "final_cost", "status_name"))


def past_order_items(orders: DataFrame, dishes: DataFrame, now: str = NOW) -> DataFrame:
    """Lines of orders placed up to 23:59:59 of the day before `now`, with dish flags."""
    cutoff = F.to_timestamp_ntz(F.concat(F.date_sub(F.to_date(F.lit(now)), 1).cast("string"), F.lit(" 23:59:59")))
    past = distinct_orders(orders.where(F.col("order_dt") <= cutoff), ["user_id", "order_dt", "lines"])
    lines = order_lines(past)
    return lines.join(dishes.select(F.col("object_id").alias("item"), "spicy", "fish", "meat"), "item").select(
        "order_id", "user_id", F.to_date("order_dt").alias("day"), "spicy", "fish", "meat", "count")


def _share(flag_sum: Column, total: Column) -> Column:
    """flag_sum * 100 / total rounded half away from zero to 2 places; 100.00 or more
    overflows decimal(4,2) and fails the job."""
    hundredths = exact_div(flag_sum.cast("bigint") * 20000 + total, total * 2)
    return (hundredths.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(4,2)")


def preference_report(items: DataFrame, bands: DataFrame) -> DataFrame:
    """Per day and age band, the share of spicy, fish and meat dish lines among all
    distinct (day, band, flags, count) tuples."""
    tuples = (items.join(bands.select("user_id", "group"), "user_id")
              .select("day", "group", "spicy", "fish", "meat", "count").distinct())
    total = tuples.agg(F.count(F.lit(1))).scalar()
    sums = tuples.groupBy("day", "group").agg(F.sum("spicy").alias("s"), F.sum("fish").alias("f"),
                                              F.sum("meat").alias("m"))
    return (sums.select("day", "group", _share(F.coalesce("s", F.lit(0)), total).alias("spicy"),
                        _share(F.coalesce("f", F.lit(0)), total).alias("fish"),
                        _share(F.coalesce("m", F.lit(0)), total).alias("meat"))
            .orderBy("day", "group"))


def reconcile_payments(orders: DataFrame, payments: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every order id found in orders, payments or paid statuses, with what was billed and paid.

    The three tables are stacked and added up once by order, so an id found in only one
    of them costs no outer join. Copies of an order don't matter, equal payments all
    count, and copies of a status row count once. `balance` is what is left to pay."""
    known = orders.select("order_id", F.lit(True).alias("known_order"), "final_cost")
    paid = payments.select("order_id", F.lit(1).alias("payments"), F.col("payment_sum").alias("paid"))
    marked = distinct_statuses(statuses.where(F.col("status_id") == PAID)).select("order_id", F.lit(1).alias("paid_statuses"))
    rows = known.unionByName(paid, allowMissingColumns=True).unionByName(marked, allowMissingColumns=True)
    return (rows.groupBy("order_id").agg(
        F.coalesce(F.bool_or("known_order"), F.lit(False)).alias("known_order"), F.max("final_cost").alias("final_cost"),
        F.count("payments").alias("payments"), F.coalesce(F.sum("paid"), F.lit(0).cast("decimal(24,2)")).alias("paid"),
        F.count("paid_statuses").alias("paid_statuses"))
        .withColumn("balance", (F.col("final_cost") - F.col("paid")).cast("decimal(24,2)")))


def stage_times(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Minutes from the creation of an order to each later status, per city and status.

    An order reaches a status when it first has it; times are exact to the microsecond."""
    reached = (statuses.where(F.col("status_dt").isNotNull()).groupBy("order_id", "status_id")
               .agg(F.unix_micros(F.min("status_dt").cast("timestamp")).alias("at")))
    created = F.max(F.when(F.col("status_id") == CREATED, F.col("at"))).over(Window.partitionBy("order_id"))
    times = (reached.withColumn("took", F.col("at") - created).where((F.col("status_id") != CREATED) & F.col("took").isNotNull())
             .join(distinct_orders(orders, ["city_id"]), "order_id").select("city_id", "status_id", "took"))
    by = ["city_id", "status_id"]
    medians = exact_medians(times, by, "took", MINUTE)
    totals = times.groupBy(*by).agg(F.avg("took").alias("mean"), F.max("took").alias("max"))
    return totals.join(medians, by).select(
        *by, F.col("n").alias("orders"), *[(F.col(name) / MINUTE).alias(f"{name}_minutes") for name in ("mean", "median", "max")])


def dish_pairs(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Dishes ordered together, and `lift`: how much more often than if chosen independently.

    Each order gives its own pairs, which are added up before they are shuffled; lines never
    meet in a join. A dish paired with itself counts the orders that hold it."""
    named = dishes.select(F.col("object_id").alias("item"), "name")
    lines = orders.select("order_id", F.explode("lines.item").alias("item"))
    baskets = (lines.join(named, "item", "left_semi").groupBy("order_id")
               .agg(F.sort_array(F.collect_set("item")).alias("items")))
    later = F.transform("items", lambda a, k: F.transform(
        F.slice("items", k + 1, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    total = F.array(F.struct(F.lit(None).cast("bigint").alias("item_a"), F.lit(None).cast("bigint").alias("item_b")))
    counts = (baskets.select(F.explode(F.concat(F.flatten(later), total)).alias("pair")).select("pair.*")
              .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")).checkpoint())
    single = counts.where("item_a = item_b").withColumnRenamed("together", "n").join(named.withColumnRenamed("item", "item_a"), "item_a")
    n = counts.where("item_a is null").agg(F.max("together")).scalar()
    for side in "ab":
        counts = counts.join(single.select(F.col("item_a").alias(f"item_{side}"), F.col("name").alias(f"name_{side}"),
                                           F.col("n").alias(f"n_{side}")), f"item_{side}")
    lift = F.col("together") * n / (F.col("n_a").cast("double") * F.col("n_b"))
    return counts.where("item_a < item_b").select("item_a", "item_b", "name_a", "name_b", "together", lift.alias("lift"))


def countable_baskets(orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Each order with at least one known dish, once: user_id in lower case, order_dt, order_id
    and its different dishes (`items`)."""
    lines = orders.select(F.lower("user_id").alias("user_id"), "order_dt", "order_id", F.explode("lines.item").alias("item"))
    return (lines.join(dishes.select(F.col("object_id").alias("item")), "item", "left_semi")
            .groupBy("user_id", "order_dt", "order_id").agg(F.sort_array(F.collect_set("item")).alias("items")))


def latest_baskets(baskets: DataFrame) -> DataFrame:
    """The latest order of every user with several: user_id, items."""
    latest = F.max(F.struct("order_dt", "order_id", "items"))
    return (baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), latest.alias("latest"))
            .where("n > 1").select("user_id", "latest.items"))


def dish_suggestions(orders: DataFrame, dishes: DataFrame, count: int = 5, prior_orders: float = 30.0) -> DataFrame:
    """The `count` dishes every user is likeliest to order next, best first.

    A dish counts by the user's own orders of it, plus its share of all orders as if the user had
    made `prior_orders` average orders before. So newcomers get what is popular, and regulars what
    they like. The latest order of users with several is held back, to judge the suggestions by.

    Orders are added up by user and dish, and held-back ones taken off, so no task holds the
    orders of a busy user. Of dishes new to a user only the most popular can be among the best, so
    users meet `count` dishes and their own, not all. Equal dishes are ordered by id."""
    baskets = countable_baskets(orders, dishes).checkpoint()
    signed = (baskets.select("user_id", "items", F.lit(1).alias("n"))
              .union(latest_baskets(baskets).select("user_id", "items", F.lit(-1))))
    own = (signed.select("user_id", F.explode("items").alias("item"), "n")
           .groupBy("user_id", "item").agg(F.sum("n").alias("n")).where("n > 0").checkpoint())
    remaining = signed.agg(F.greatest(F.sum("n"), F.lit(1))).scalar()
    ordered = own.groupBy("item").agg(F.sum("n").alias("orders"))
    known = (dishes.select(F.col("object_id").alias("item"), "name").join(ordered, "item", "left")
             .withColumn("share", F.coalesce("orders", F.lit(0)) / remaining))
    popular = known.orderBy(F.desc("share"), "item").limit(count).agg(F.collect_list("item")).scalar()
    users = orders.select(F.lower("user_id").alias("user_id")).distinct()
    likely = (own.union(users.select("user_id", F.explode(popular).alias("item"), F.lit(0)))
              .groupBy("user_id", "item").agg(F.sum("n").alias("n")).join(known, "item"))
    best = Window.partitionBy("user_id").orderBy(F.desc(F.col("n") + prior_orders * F.col("share")), "item")
    return (likely.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("user_id", "rank", "item", "name"))


def order_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of first order and month since, the users who ordered again and what they spent.

    Orders are added up by user and month first. Every later month up to that of the latest
    order has a row, also where nobody ordered."""
    months = (distinct_orders(orders, ["user_id", "order_dt", "final_cost"])
              .groupBy(F.lower("user_id").alias("user_id"), F.trunc("order_dt", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_cost").alias("revenue")))
    dated = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    bought = dated.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"),
                                                  F.sum("revenue").alias("revenue")).checkpoint()  # one row per pair of months
    last = bought.agg(F.max("month")).scalar()
    grid = bought.where("cohort = month").select(
        "cohort", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"), F.col("buyers").alias("users"))
    return (grid.join(bought, ["cohort", "month"], "left").fillna(0, ["buyers", "orders"])
            .select("cohort", "month", "users", "buyers", "orders", F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"),
                    (F.col("buyers") / F.col("users")).alias("share")))


def order_lead_up(orders: DataFrame, logs: DataFrame, days: int = 7) -> DataFrame:
    """Per order, when its user was last seen on the site, and the user's events and errors in
    the `days` up to it, both ends included.

    `orders` (order_id, user_id, order_dt) and `logs` (user_id, datetime, error) have ids in one
    case. The events in a period are the difference of two running totals, so an order looks up
    two moments, however many events lie between them."""
    totals = running_totals(logs.select("user_id", "datetime", F.lit(1).alias("events"), F.col("error").cast("int").alias("errors")),
                            ["user_id"], "datetime", ["events", "errors"], F.to_date)
    seen = totals.select("user_id", F.col("datetime").alias("at"), F.struct(F.col("datetime").alias("last_seen"), "events", "errors").alias("seen"))
    before = F.col("order_dt") - F.expr(f"INTERVAL {days} DAYS") - F.expr("INTERVAL 0.000001 SECONDS")
    moments = orders.select("order_id", "user_id", "order_dt", F.explode(F.array(F.col("order_dt"), before)).alias("at"))
    found = as_of(moments, seen, ["user_id"], "at", "seen", F.to_date)
    now, then = F.max(F.when(F.col("at") == F.col("order_dt"), F.col("seen"))), F.max(F.when(F.col("at") < F.col("order_dt"), F.col("seen")))
    both = found.groupBy("order_id", "user_id", "order_dt").agg(now.alias("now"), then.alias("then"))
    return both.select("order_id", "user_id", "order_dt", "now.last_seen", *[
        (F.coalesce(F.col(f"now.{c}"), F.lit(0)) - F.coalesce(F.col(f"then.{c}"), F.lit(0))).alias(c) for c in ("events", "errors")])


# Event log --------------------------------------------------------------------------------------

def distinct_logs(logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The event log with repeated deliveries removed, keeping log_id and `columns`
    (all columns by default).

    A repeat is a whole copy of its row, so distinct (log_id, columns) rows are one
    per log_id. A plain `distinct` is a hash aggregation with no buffers, where
    keeping one row per log_id with `first` over text columns falls back to
    sorting; listing the columns a report reads keeps the shuffle narrow."""
    kept = logs if columns is None else logs.select("log_id", *[c for c in columns if c != "log_id"])
    return kept.distinct()


def rebucket_logs(logs: DataFrame) -> DataFrame:
    """Log rows with a UUID-form visitor, visitor lower-cased, the date column dropped.

    Repeats of a row are whole copies, so the test runs before deduplication and
    only the rows that pass it are shuffled."""
    return (distinct_logs(logs.where(F.col("visitor_uuid").rlike(UUID_PATTERN)),
                          ["visitor_uuid", "user_id", "event", "datetime"])
            .select(F.lower("visitor_uuid").alias("visitor_uuid"), "user_id", "event", "datetime", "log_id"))


def quarantine_logs(logs: DataFrame) -> DataFrame:
    return distinct_logs(logs.where(~F.coalesce(F.col("visitor_uuid").rlike(UUID_PATTERN), F.lit(False))))


def logs_between(logs: DataFrame, start: str = LOG_RANGE[0], end: str = LOG_RANGE[1]) -> DataFrame:
    """Rows with start <= datetime <= end; typed bounds so the range reaches the scan."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return distinct_logs(logs.where((F.col("datetime") >= lo) & (F.col("datetime") <= hi)))


def visitor_timeline(logs: DataFrame, visitor: Column | str | None = None) -> DataFrame:
    """One visitor's timed events in time order; by default the visitor of the
    first logged row."""
    if visitor is None:
        visitor = logs.agg(F.min_by(F.lower("visitor_uuid"), F.col("log_id"))).scalar()
    mine = distinct_logs(logs.where((F.lower("visitor_uuid") == visitor) & F.col("datetime").isNotNull()),
                         ["event", "datetime"])
    return mine.orderBy("datetime", "log_id").select("event", "datetime")


def daily_visitors(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct visitors (HyperLogLog++, relative standard
    deviation `rsd`) per day."""
    timed = distinct_logs(logs.where(F.col("datetime").isNotNull()), ["visitor_uuid", "datetime"])
    return timed.groupBy(F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(F.lower("visitor_uuid"), rsd).alias("visitors"))


def visitor_sessions(logs: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Visits: a visitor's events with no longer pause than `gap`, and how far each visit got."""
    # copies of a row share visitor and day, so one shuffle serves removing them and cutting the days
    placed = (logs.where(F.col("datetime").isNotNull()).withColumn("visitor_uuid", F.lower("visitor_uuid"))
              .withColumn("_day", F.to_date("datetime")).select("log_id", "visitor_uuid", "_day", "user_id", "event", "datetime")
              .repartition(user_buckets(logs), "visitor_uuid", "_day"))
    timed = distinct_logs(placed, ["visitor_uuid", "_day", "user_id", "event", "datetime"])
    events = timed.select("visitor_uuid", "_day", F.lower("user_id").alias("user_id"), "datetime",
                          *[(F.col("event") == stage).alias(f"reached_{stage}") for stage in VISIT_STAGES])
    return sessions(events, "visitor_uuid", "datetime", gap).groupBy("visitor_uuid", "session_no").agg(
        F.min("datetime").alias("started"), F.max("datetime").alias("ended"), F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("user_id")).cast("bigint").alias("users"),  # one person's visit has few
        *[F.coalesce(F.bool_or(f"reached_{stage}"), F.lit(False)).alias(f"reached_{stage}") for stage in VISIT_STAGES])


def slowest_statements(calls: DataFrame, n: int = 5) -> DataFrame:
    """The n routines with the highest mean run time (ties by name), with rounded
    mean, total, min and max, the number of calls and the rows affected."""
    stats = calls.groupBy(F.col("routine").alias("query")).agg(
        F.avg("exec_ms").alias("_mean"), F.sum("exec_ms").alias("_total"), F.min("exec_ms").alias("_min"),
        F.max("exec_ms").alias("_max"), F.count(F.lit(1)).alias("calls"),
        F.sum("rows_affected").alias("rows"))
    return (stats.orderBy(F.desc("_mean"), F.asc("query")).limit(n)
            .select("query", F.round("_mean", 2).alias("mean"), F.round("_total", 2).alias("total"),
                    F.round("_min", 2).alias("min"), F.round("_max", 2).alias("max"), "calls",
                    F.col("rows").cast("bigint")))


def delivery_violations(users: DataFrame, orders: DataFrame, statuses: DataFrame, dishes: DataFrame,
                        logs: DataFrame) -> DataFrame:
    uniq_rows = orders.distinct()
    orders_d = distinct_orders(orders)
    user_keys = users.select(F.lower("user_id").alias("_u")).distinct()
    no_user = orders_d.join(user_keys, F.lower(orders_d["user_id"]) == F.col("_u"), "left_anti")
    lines = order_lines(orders_d)
    birth10 = F.substring("birth_date", 1, 10)
    log_rules = {
        "log_visitor_uuid_form": ~F.coalesce(F.col("visitor_uuid").rlike(UUID_PATTERN), F.lit(False)),
        "log_event_length": F.coalesce(F.length("event") > 128, F.lit(False)),
    }
    bad_logs = logs.where(reduce(Column.__or__, log_rules.values())).distinct()  # few rows, so little to shuffle
    return C.union_rules([
        C.duplicates(uniq_rows.select("order_id"), ["order_id"], "order_id_unique"),
        C.fixed_count(no_user, "order_user_fk"),
        C.orphans(lines, "item", dishes, "object_id", "line_dish_fk"),
        C.orphans(distinct_statuses(statuses), "order_id", orders_d, "order_id", "status_order_fk"),
        C.count_rules(users, {
            "user_id_uuid_form": ~F.coalesce(F.col("user_id").rlike(UUID_PATTERN), F.lit(False)),
            "user_birth_date_parse": F.col("birth_date").isNotNull() & ~F.coalesce(
                birth10.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(birth10, "yyyy-MM-dd").isNotNull(),
                F.lit(False)),
            "user_gender_length": F.length("gender") > 10,
        }),
        C.count_rules(bad_logs, log_rules),
    ])


# Jobs over a folder of raw tables ------------------------------------------------------------

def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_raw(spark, folder, n) for n in names]


def _users(spark, folder):
    return retype_users(_read(spark, folder, "app_users")[0])


def above_average_dishes_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, dishes = _read(spark, folder, "food_orders", "dishes")
    return above_average_dishes(order_lines(distinct_orders(orders, ["user_id", "order_dt", "lines"])), dishes)


def users_retype_job(spark, folder):
    """Quarantine unparsable users and write the retyped table."""
    (users,) = _read(spark, folder, "app_users")
    store = TableStore(spark, run_folder(spark, "users_retype"))
    store.write(quarantine_users(users), "quarantine")
    return store.write(retype_users(users), "users")


def birthday_users_job(spark, folder):
    store = TableStore(spark, run_folder(spark, "birthday_users"))
    return snapshot(birthday_users(_users(spark, folder)), store, "birthday_users")


def age_bands_job(spark, folder):
    return age_bands(_users(spark, folder))


def orders_append_job(spark, folder):
    """Write the migrated orders with the appended ones; fails if an id repeats."""
    orders, calls = _read(spark, folder, "food_orders", "routine_calls")
    store = TableStore(spark, run_folder(spark, "orders_append"))
    return store.write(check_unique(append_orders(orders, calls), "order_id"), "orders")


def payment_recording_job(spark, folder):
    """Write the payments and the order statuses with the paid rows appended."""
    statuses, calls = _read(spark, folder, "order_statuses", "routine_calls")
    payments, paid = record_payments(calls)
    store = TableStore(spark, run_folder(spark, "payments"))
    names = statuses.select("status_id", "status_name").distinct()
    store.write(statuses.unionByName(paid.join(names, "status_id", "left")
                                     .select("order_id", "status_id", "status_dt", "status_name")), "order_statuses")
    return store.write(payments, "payments")


def paid_status_append_job(spark, folder):
    (calls,) = _read(spark, folder, "routine_calls")
    return paid_statuses(K.payment_args(calls))


def unpaid_orders_job(spark, folder):
    orders, statuses = _read(spark, folder, "food_orders", "order_statuses")
    return unpaid_orders(orders, statuses_of(statuses, orders.where(F.col("city_id") == 1)))


def unpaid_after_payments_job(spark, folder):
    orders, statuses, calls = _read(spark, folder, "food_orders", "order_statuses", "routine_calls")
    rows = statuses_of(statuses, orders.where(F.col("city_id") == 1)).select("order_id", "status_id").unionByName(
        paid_statuses(K.payment_args(calls)).select("order_id", "status_id"))
    return unpaid_orders(orders, rows)


def latest_order_status_job(spark, folder):
    orders, statuses = _read(spark, folder, "food_orders", "order_statuses")
    return latest_order_status(orders, statuses)


def past_order_items_job(spark, folder):
    orders, dishes = _read(spark, folder, "food_orders", "dishes")
    return past_order_items(orders, dishes)


def preference_report_job(spark, folder):
    """Build the report and store it; later reads are served from the snapshot."""
    orders, dishes = _read(spark, folder, "food_orders", "dishes")
    store = TableStore(spark, run_folder(spark, "preference_report"))
    report = preference_report(past_order_items(orders, dishes), age_bands(_users(spark, folder)))
    return snapshot(report, store, "preference_report")


def payment_reconciliation_job(spark, folder):
    """Orders against the logged payments and the paid statuses from before them."""
    orders, statuses, calls = _read(spark, folder, "food_orders", "order_statuses", "routine_calls")
    return reconcile_payments(orders, K.payment_args(calls), statuses)


def order_stage_times_job(spark, folder):
    return stage_times(*_read(spark, folder, "food_orders", "order_statuses"))


def dish_pairs_job(spark, folder):
    return dish_pairs(*_read(spark, folder, "food_orders", "dishes"))


def dish_suggestions_job(spark, folder):
    return dish_suggestions(*_read(spark, folder, "food_orders", "dishes"))


def visitor_sessions_job(spark, folder):
    return visitor_sessions(_read(spark, folder, "user_logs")[0])


def order_cohorts_job(spark, folder):
    return order_cohorts(_read(spark, folder, "food_orders")[0])


def user_buckets(logs: DataFrame) -> int:
    """How many buckets by user keep each one small."""
    return max(USER_BUCKETS, -(-logs.count() // ROWS_PER_BUCKET))


def order_lead_up_job(spark, folder):
    """Write orders and event log in equal buckets by user, and look back from every order."""
    orders, logs = _read(spark, folder, "food_orders", "user_logs")
    store = TableStore(spark, run_folder(spark, "order_lead_up"))
    user = F.lower("user_id").alias("user_id")
    placed = distinct_orders(orders, ["user_id", "order_dt"]).select("order_id", user, "order_dt")
    timed = distinct_logs(logs.where("user_id is not null and datetime is not null"), ["user_id", "datetime", "event"])
    seen = timed.select(user, "datetime", F.col("event").startswith("error:").alias("error"))
    n = user_buckets(logs)
    # one task writes a bucket, as one file
    return order_lead_up(*[store.write_bucketed(rows.repartition(n, "user_id"), name, n, "user_id")
                           for rows, name in ((placed, "orders"), (seen, "user_logs"))])


def logs_rebucket_job(spark, folder):
    """Quarantine malformed visitor ids; write the log in 3 buckets by user_id."""
    (logs,) = _read(spark, folder, "user_logs")
    store = TableStore(spark, run_folder(spark, "logs_rebucket"))
    store.write(quarantine_logs(logs), "quarantine")
    return store.write_bucketed(rebucket_logs(logs), "user_logs", LOG_BUCKETS, "user_id")


def logs_between_job(spark, folder):
    return logs_between(_read(spark, folder, "user_logs")[0])


def visitor_timeline_job(spark, folder):
    return visitor_timeline(_read(spark, folder, "user_logs")[0])


def approx_daily_visitors_job(spark, folder):
    return daily_visitors(_read(spark, folder, "user_logs")[0])


def slowest_routines_job(spark, folder):
    return slowest_statements(_read(spark, folder, "routine_calls")[0])


def delivery_constraint_check_job(spark, folder):
    return delivery_violations(*_read(spark, folder, "app_users", "food_orders", "order_statuses", "dishes",
                                      "user_logs"))
