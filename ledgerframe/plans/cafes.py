"""Restaurants: daily venue reports and JSON menus normalised into managers, venues,
daily checks and manager tenure, with window, JSON and spatial reports.

Report rows are accepted when their type is one of the four venue types and the
check and location are present; the rest go to quarantine with a reason. Menus are
parsed as Variant (a repeated key keeps its last value) and cast to
category -> item -> price maps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.expr import derived_uuid, exact_div, is_number_type, mean_rounded, strict_json
from ledgerframe.operators import constraints as C
from ledgerframe.operators.spatial import closest_pair as _closest_pair
from ledgerframe.operators.spatial import grid_cells, in_cells, points_in_areas
from ledgerframe.operators.tables import cascade, delete_keys
from ledgerframe.operators.windows import blocked_lead
from ledgerframe.session import configure, run_folder
from ledgerframe.sources.raw import read_raw
from ledgerframe.sources.store import TableStore

# The venue types, in declaration order.
VENUE_TYPES = ["coffee_shop", "restaurant", "bar", "pizzeria"]
MENU_TYPE = "map<string,map<string,decimal(6,2)>>"
PIZZA = "Пицца"

# Districts: a 5 x 5 grid of open rectangles, 0.1 degree wide and 0.08 degree high,
# starting at longitude 37.35 and latitude 55.55; named 'D' || i || j.
DISTRICT_GRID = dict(name_prefix="D", lon0="37.35", lat0="55.55", width="0.1", height="0.08", cols=5, rows=5)

REPORT_COLUMNS = ["report_date", "cafe_name", "type", "avg_check", "manager", "manager_phone", "latitude",
                  "longitude"]


def _report_reason() -> Column:
    return (F.when(~F.coalesce(F.col("type").isin(*VENUE_TYPES), F.lit(False)), "type")
            .when(F.col("avg_check").isNull(), "avg_check_null")
            .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "location_null"))


def quarantine_reports(reports: DataFrame) -> DataFrame:
    """Distinct raw report rows that are not accepted, with the first reason."""
    return (reports.select(*REPORT_COLUMNS).distinct().withColumn("reason", _report_reason())
            .where(F.col("reason").isNotNull()))


def accepted_reports(reports: DataFrame) -> DataFrame:
    return reports.select(*REPORT_COLUMNS).distinct().where(_report_reason().isNull())


def parse_menus(menus: DataFrame) -> DataFrame:
    """Menu rows with their parsed menu, or NULL and a `reason` for rejecting the text:
    `invalid_json` when it is not one JSON object of objects, `price` when a price is not a
    JSON number (a text or `true` is none) or too large. A JSON null is an unknown price."""
    read = menus.withColumn("_v", strict_json("menu")).select(
        "*", F.try_variant_get("_v", "$", MENU_TYPE).alias("_typed"),
        F.try_variant_get("_v", "$", "map<string,map<string,variant>>").alias("_raw"))
    prices = F.flatten(F.transform(F.map_values("_typed"), F.map_values))
    values = F.flatten(F.transform(F.map_values("_raw"), F.map_values))
    known = F.filter(values, lambda x: x.isNotNull() & ~F.is_variant_null(x))
    strange = F.exists(known, lambda x: ~is_number_type(F.schema_of_variant(x)))
    lost = F.size(F.filter(prices, lambda x: x.isNotNull())) < F.size(known)
    shaped = F.col("_typed").isNotNull() & ~F.exists(F.map_values("_typed"), lambda c: c.isNull())
    reason = F.when(~F.coalesce(shaped, F.lit(False)), "invalid_json").when(strange | lost, "price")
    return (read.withColumn("reason", reason)
            .select("cafe_name", "menu", F.when(F.col("reason").isNull(), F.col("_typed")).alias("parsed"), "reason"))


def rejected_menus(menus: DataFrame) -> DataFrame:
    """Distinct menus that are not accepted, with their text and the reason."""
    return parse_menus(menus).where(F.col("reason").isNotNull()).select("cafe_name", "menu", "reason").distinct()


def _canonical(menu: Column) -> Column:
    """A comparable form of a parsed menu: entries sorted by key at both levels."""
    return F.array_sort(F.transform(F.map_entries(menu), lambda e: F.struct(
        e["key"].alias("k"), F.array_sort(F.map_entries(e["value"])).alias("v"))))


def distinct_menus(menus: DataFrame) -> DataFrame:
    """(cafe_name, menu, menu_key, menu_no): distinct valid parsed menus per name, key order ignored.

    `menu_key` depends only on the parsed menu. `menu_no` numbers the menus of a name from 1,
    in the order of the smallest text that gives each."""
    parsed = parse_menus(menus).where(F.col("parsed").isNotNull()).withColumn(
        "menu_key", F.md5(F.to_json(_canonical(F.col("parsed")))))
    one = parsed.groupBy("cafe_name", "menu_key").agg(F.min("menu").alias("_text"), F.first("parsed").alias("parsed"))
    number = F.row_number().over(Window.partitionBy("cafe_name").orderBy("_text"))
    return one.select("cafe_name", F.col("parsed").alias("menu"), "menu_key", number.alias("menu_no"))


def build_managers(accepted: DataFrame) -> DataFrame:
    pairs = accepted.select(F.col("manager").alias("name"), F.col("manager_phone").alias("phone")).distinct()
    return pairs.select(derived_uuid("name", "phone").alias("manager_uuid"), "name", "phone")


def build_venues(accepted: DataFrame, menus: DataFrame) -> DataFrame:
    """One venue per distinct (name, lon, lat, type) and distinct menu of that name.

    A name without a valid menu gives no venue; a name with two menus gives two venues.
    The id depends only on these five values."""
    places = accepted.select(F.col("cafe_name").alias("name"), F.col("longitude").alias("lon"),
                             F.col("latitude").alias("lat"), "type").distinct()
    with_menu = places.join(distinct_menus(menus).withColumnRenamed("cafe_name", "name"), "name")
    return with_menu.select(venue_uuid("name", "lon", "lat").alias("restaurant_uuid"),
                            "name", "lon", "lat", "type", "menu", "menu_no")


def venue_uuid(name: str, lon: str, lat: str) -> Column:
    return derived_uuid(name, lon, lat, "type", "menu_key")


def match_reports(accepted: DataFrame, venues: DataFrame) -> DataFrame:
    """Accepted rows joined to their venues on name, location and type."""
    keys = venues.select("restaurant_uuid", F.col("name").alias("cafe_name"), F.col("lon").alias("longitude"),
                         F.col("lat").alias("latitude"), "type", "menu_no")
    return accepted.join(keys, ["cafe_name", "longitude", "latitude", "type"])


def build_checks(matched: DataFrame, *more: str) -> DataFrame:
    return matched.select("restaurant_uuid", F.col("cafe_name").alias("name"),
                          F.col("report_date").alias("date"), "avg_check", *more)


# Fixes the order of a manager's reports, also where several fall on one day.
REPORT_ORDER = ["report_date", "cafe_name", "latitude", "longitude", "type", "menu_no", "manager"]


def venue_tenure(matched: DataFrame) -> DataFrame:
    """First and last dates of each manager at each venue, with what identifies both.

    A manager's rows are put in REPORT_ORDER; a row's next date is the date of the
    manager's following row anywhere. A stint therefore ends when the manager reports
    elsewhere, and repeated stints at a venue merge. The ordering is cut into weeks so
    that one manager's reports are not sorted in a single task.
    """
    week = F.floor(F.datediff("report_date", F.lit("1970-01-05").cast("date")) / 7)
    nexts = blocked_lead(matched, ["manager_phone"], REPORT_ORDER, "report_date", week, "next_date")
    return (nexts.groupBy("restaurant_uuid", "cafe_name", F.col("longitude").alias("lon"), F.col("latitude").alias("lat"), "type",
                          "menu_no", "manager", "manager_phone")
            .agg(F.min("report_date").alias("begin_date"), F.max("next_date").alias("end_date"))
            .select("restaurant_uuid", derived_uuid("manager", "manager_phone").alias("manager_uuid"), "cafe_name", "lon", "lat",
                    "type", "menu_no", "manager", "manager_phone", "begin_date", "end_date"))


def manager_tenure(matched: DataFrame) -> DataFrame:
    """The tenure table: venue, manager and the dates of `venue_tenure`."""
    return venue_tenure(matched).select("restaurant_uuid", "manager_uuid", F.col("manager").alias("name"), "manager_phone",
                                        "begin_date", "end_date")


def manager_gaps(tenure: DataFrame, last_day: Column) -> DataFrame:
    """Periods in which a venue had no manager or several, from its first day to `last_day`.

    A tenure covers the days from its begin to the day before its end, or all later days.
    Begins and ends are added up by venue and day; the running sum is the number of managers
    until the next day on which it changes. Only such days are kept, never one row per day."""
    venue = ["cafe_name", "lon", "lat", "type", "menu_no"]
    begins = tenure.select(*venue, F.col("begin_date").alias("from_date"), F.lit(1).alias("change"))
    ends = tenure.where(F.col("end_date").isNotNull()).select(*venue, F.col("end_date").alias("from_date"), F.lit(-1).alias("change"))
    order = Window.partitionBy(*venue).orderBy("from_date")
    days = (begins.unionByName(ends).groupBy(*venue, "from_date").agg(F.sum("change").alias("change"))
            .withColumn("managers", F.sum("change").over(order)).withColumn("_first", F.lag("from_date").over(order).isNull())
            .where((F.col("change") != 0) | F.col("_first")))
    until = F.coalesce(F.date_sub(F.lead("from_date").over(order), 1), last_day)
    return (days.withColumn("to_date", until).where(F.col("managers") != 1)
            .select(*venue, "from_date", "to_date", "managers"))


@dataclass
class CafeTables:
    accepted: DataFrame
    managers: DataFrame
    venues: DataFrame
    checks: DataFrame
    tenure: DataFrame
    typed_checks: DataFrame | None = None  # checks with their venue's type, for reports


def build_cafes(reports: DataFrame, menus: DataFrame) -> CafeTables:
    accepted = accepted_reports(reports)
    venues = build_venues(accepted, menus)
    matched = match_reports(accepted, venues)
    return CafeTables(accepted, build_managers(accepted), venues, build_checks(matched), manager_tenure(matched),
                      build_checks(matched, "type"))


def cafe_constraint_violations(reports: DataFrame, menus: DataFrame, t: CafeTables) -> DataFrame:
    distinct_raw = reports.select(*REPORT_COLUMNS).distinct()
    named = t.accepted.select("cafe_name").distinct()
    with_menu = distinct_menus(menus).select("cafe_name").distinct()
    return C.union_rules([
        C.count_rules(distinct_raw, {
            "report_type_enum": ~F.coalesce(F.col("type").isin(*VENUE_TYPES), F.lit(False)),
            "report_check_not_null": F.col("avg_check").isNull(),
            "report_location_not_null": F.col("latitude").isNull() | F.col("longitude").isNull(),
        }),
        C.count_rules(parse_menus(menus), {"menu_invalid_json": F.col("parsed").isNull()}),
        C.fixed_count(named.join(with_menu, "cafe_name", "left_anti"), "menu_missing"),
        C.duplicates(t.managers, ["phone"], "manager_phone_unique"),
        C.duplicates(t.checks, ["restaurant_uuid", "date"], "checks_key_unique"),
        C.count_rules(t.tenure, {"tenure_begin_before_end": F.col("end_date") <= F.col("begin_date")}),
    ])


# Reports -------------------------------------------------------------------------------------

def _checks_with_type(checks: DataFrame, venues: DataFrame) -> DataFrame:
    if "type" in checks.columns:
        return checks
    kinds = venues.select("restaurant_uuid", "type").distinct()
    return checks.join(kinds, "restaurant_uuid")


def top_restaurants(checks: DataFrame, venues: DataFrame, n: int = 3) -> DataFrame:
    """Top n venue names per type by mean daily check (rounded before ranking)."""
    means = (_checks_with_type(checks, venues).groupBy("type", "name")
             .agg(mean_rounded("avg_check").alias("avg_profit")))
    w = Window.partitionBy("type").orderBy(F.desc("avg_profit"), F.asc("name"))
    return (means.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
            .select("name", "type", "avg_profit"))


def _percent_change(new: Column, old: Column) -> Column:
    """round((new - old) / old * 100, 2), half away from zero, from exact cents;
    a zero `old` fails the job."""
    num = ((new - old) * 100).cast("bigint") * 10000
    den = (old * 100).cast("bigint")
    q = exact_div(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2) * F.signum(num).cast("bigint") \
        * F.signum(den).cast("bigint")
    pct = (q.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(9,2)")
    return F.when(old.isNull(), F.lit(None).cast("decimal(9,2)")).when(
        old == 0, F.raise_error(F.lit("previous mean check is zero")).cast("decimal(9,2)")).otherwise(pct)


def yearly_check_change(checks: DataFrame, venues: DataFrame, today: str = "2023-07-01") -> DataFrame:
    """Yearly mean check per venue for completed years and its % change from the
    venue's previous year with data."""
    cutoff = F.make_date(F.year(F.lit(today).cast("date")), F.lit(1), F.lit(1))
    yearly = (_checks_with_type(checks, venues).where(F.col("date") < cutoff)
              .groupBy("restaurant_uuid", "name", "type", F.year("date").alias("year"))
              .agg(mean_rounded("avg_check").alias("avg_check")))
    w = Window.partitionBy("restaurant_uuid").orderBy("year")
    with_prev = yearly.withColumn("prev_avg_check", F.lag("avg_check").over(w))
    return (with_prev.select(F.col("year").cast("int"), "name", "type", "avg_check", "prev_avg_check",
                             _percent_change(F.col("avg_check"), F.col("prev_avg_check")).alias("diff"))
            .orderBy("name", "year", "type"))


def manager_turnover(tenure: DataFrame, venues: DataFrame, n: int = 3) -> DataFrame:
    names = venues.select("restaurant_uuid", "name").distinct()
    return (tenure.select("restaurant_uuid", "manager_uuid").join(names, "restaurant_uuid")
            .groupBy("name").agg(F.count_distinct("manager_uuid").alias("changed"))
            .orderBy(F.desc("changed"), F.asc("name")).limit(n))


def widest_menu(venues: DataFrame, category: str = PIZZA) -> DataFrame:
    """Venue names with the most items in `category`, all ties kept."""
    sizes = (venues.select("name", F.size(F.col("menu")[category]).alias("items"))
             .where(F.col("items") > 0).groupBy("name").agg(F.sum("items").cast("bigint").alias("count")))
    top = sizes.agg(F.max("count").alias("_top"))
    return sizes.join(F.broadcast(top), F.col("count") == F.col("_top")).select("name", "count")


def priciest_item(venues: DataFrame, category: str = PIZZA) -> DataFrame:
    items = venues.select("name", F.explode(F.col("menu")[category]).alias("item", "price"))
    return (items.groupBy("name").agg(F.max("price").alias("price"))
            .select("name", F.lit(category).alias("category"), "price").orderBy(F.desc("price"), F.asc("name")))


def menu_items(venues: DataFrame) -> DataFrame:
    cats = venues.select("restaurant_uuid", "name", "type", F.explode("menu").alias("category", "items"))
    return cats.select("restaurant_uuid", "name", "type", "category",
                       F.explode("items").alias("item", "price"))


def venue_price_index(venues: DataFrame) -> DataFrame:
    """Menu prices per venue type and category: how many venues offer the category,
    how many items they list, and the mean (exact, rounded half away from zero to
    cents), lowest and highest item price."""
    items = menu_items(venues)
    return (items.groupBy("type", "category")
            .agg(F.count_distinct("restaurant_uuid").alias("venues"), F.count(F.lit(1)).alias("items"),
                 mean_rounded("price", 8, 2).alias("price_avg"), F.min("price").alias("price_min"),
                 F.max("price").alias("price_max"))
            .orderBy("type", "category"))


def closest_pair(venues: DataFrame) -> DataFrame:
    """The closest pair of differently named venues of the same type, in metres."""
    best = _closest_pair(venues, group="type", label="name")
    return best.select(F.col("label1").alias("name1"), F.col("label2").alias("name2"),
                       F.col("grp").alias("type"), "distance")


def district_extremes(venues: DataFrame, grid: dict = DISTRICT_GRID) -> DataFrame:
    """Districts with the most and the fewest venues (at least one), ties kept."""
    spark = venues.sparkSession
    cells = grid_cells(grid["name_prefix"], grid["lon0"], grid["lat0"], grid["width"], grid["height"],
                       grid["cols"], grid["rows"], spark)
    inside = in_cells(venues.select("lon", "lat"), cells, grid["lon0"], grid["lat0"], grid["width"],
                      grid["height"])
    counts = inside.groupBy(F.col("cell_name").alias("name")).agg(F.count(F.lit(1)).alias("count"))
    ends = counts.agg(F.max("count").alias("_hi"), F.min("count").alias("_lo"))
    return (counts.join(F.broadcast(ends), (F.col("count") == F.col("_hi")) | (F.col("count") == F.col("_lo")))
            .select("name", "count").orderBy(F.desc("count"), F.asc("name")))


def district_checks(venues: DataFrame, checks: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district, the venues strictly inside its borders, their checks and the mean check.

    Every district has a row. Borders may have holes and detached parts."""
    inside = points_in_areas(venues.select("restaurant_uuid", "lon", "lat"), districts.select("district_id", "area"), "district_id")
    found = (inside.select("restaurant_uuid", "district_id").join(checks.select("restaurant_uuid", "avg_check"), "restaurant_uuid", "left")
             .groupBy("district_id").agg(F.count_distinct("restaurant_uuid").alias("venues"), F.count("avg_check").alias("checks"),
                                         mean_rounded("avg_check").alias("avg_check")))
    return districts.select("district_id", "name").join(found, "district_id", "left").fillna(0, ["venues", "checks"])


def check_quantiles(checks: DataFrame, venues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily checks per type and year
    (rank error at most rows / accuracy)."""
    q = F.percentile_approx("avg_check", [0.5, 0.9], accuracy)
    return (_checks_with_type(checks, venues).groupBy("type", F.year("date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("type", "year", "rows", F.col("_q")[0].cast("decimal(9,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(9,2)").alias("p90")))


def delete_venues(t: CafeTables, names: DataFrame) -> CafeTables:
    """Delete every venue with a listed name, with its checks and tenure rows
    (ON DELETE CASCADE); managers stay."""
    doomed = t.venues.join(names.select("name").distinct(), "name").select("restaurant_uuid").distinct()
    return CafeTables(t.accepted, t.managers, delete_keys(t.venues, doomed, "restaurant_uuid"),
                      cascade(t.checks, doomed, "restaurant_uuid", "restaurant_uuid"),
                      cascade(t.tenure, doomed, "restaurant_uuid", "restaurant_uuid"))


# Jobs over a folder of raw tables ------------------------------------------------------------

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_raw(spark, folder, "cafe_reports"), read_raw(spark, folder, "cafe_menus")


def cafes(spark: SparkSession, folder: str) -> CafeTables:
    return build_cafes(*_inputs(spark, folder))


def cafe_build_job(spark, folder):
    """Quarantine bad reports and menus, write managers, venues, checks and tenure."""
    reports, menus = _inputs(spark, folder)
    store = TableStore(spark, run_folder(spark, "cafe_build"))
    store.write(quarantine_reports(reports), "report_quarantine")
    store.write(rejected_menus(menus), "menu_rejects")
    accepted = store.write(accepted_reports(reports), "accepted")
    venues = store.write(build_venues(accepted, menus), "venues")
    managers = store.write(build_managers(accepted), "managers")
    matched = match_reports(accepted, venues)
    checks = store.write(build_checks(matched), "checks")
    tenure = store.write(manager_tenure(matched), "tenure")
    store.write(cafe_constraint_violations(reports, menus, CafeTables(accepted, managers, venues, checks, tenure)),
                "violations")
    return checks


def cafe_managers_job(spark, folder):
    return build_managers(accepted_reports(_inputs(spark, folder)[0]))


def cafe_venues_job(spark, folder):
    return cafes(spark, folder).venues.select("restaurant_uuid", "name", "lon", "lat", "type", "menu")


def cafe_report_quarantine_job(spark, folder):
    return quarantine_reports(_inputs(spark, folder)[0])


def manager_tenure_job(spark, folder):
    return cafes(spark, folder).tenure


def manager_tenure_ties_job(spark, folder):
    """Tenure with everything that identifies the venue and the manager."""
    reports, menus = _inputs(spark, folder)
    accepted = accepted_reports(reports)
    return venue_tenure(match_reports(accepted, build_venues(accepted, menus)))


def manager_gaps_job(spark, folder):
    """Periods without a manager, or with several, up to the last accepted report."""
    last_day = accepted_reports(_inputs(spark, folder)[0]).agg(F.max("report_date")).scalar()
    return manager_gaps(manager_tenure_ties_job(spark, folder), last_day)


def district_checks_job(spark, folder):
    t = cafes(spark, folder)
    return district_checks(t.venues, t.checks, read_raw(spark, folder, "cafe_districts"))


def cafe_constraint_check_job(spark, folder):
    reports, menus = _inputs(spark, folder)
    return cafe_constraint_violations(reports, menus, build_cafes(reports, menus))


def top_restaurants_job(spark, folder):
    t = cafes(spark, folder)
    return top_restaurants(t.typed_checks, t.venues)


def yearly_check_change_job(spark, folder):
    t = cafes(spark, folder)
    return yearly_check_change(t.typed_checks, t.venues)


def manager_turnover_job(spark, folder):
    t = cafes(spark, folder)
    return manager_turnover(t.tenure, t.venues)


def widest_menu_job(spark, folder):
    return widest_menu(cafes(spark, folder).venues)


def priciest_item_job(spark, folder):
    return priciest_item(cafes(spark, folder).venues)


def menu_items_job(spark, folder):
    return menu_items(cafes(spark, folder).venues)


def venue_price_index_job(spark, folder):
    return venue_price_index(cafes(spark, folder).venues)


def closest_pair_job(spark, folder):
    return closest_pair(cafes(spark, folder).venues)


def district_extremes_job(spark, folder):
    return district_extremes(cafes(spark, folder).venues)


def check_quantiles_job(spark, folder):
    t = cafes(spark, folder)
    return check_quantiles(t.typed_checks, t.venues)


def venue_delete_cascade_job(spark, folder):
    """Delete every venue name that has a bar; return the remaining checks."""
    reports, menus = _inputs(spark, folder)
    store = TableStore(spark, run_folder(spark, "venue_delete"))
    t = build_cafes(reports, menus)
    names = t.venues.where(F.col("type") == "bar").select("name").distinct()
    kept = delete_venues(t, names)
    store.write(kept.venues, "venues")
    store.write(kept.tenure, "tenure")
    return store.write(kept.checks, "checks")
