"""Car sales: load the dealer export, stage it, normalise it into six shop tables,
check their constraints and report on prices and buyers.

Staging splits the free-text `auto` ("Brand Model words, colour") and `person`
columns and rebuilds the list price from the discounted one. The shop tables are
built from distinct staged values; keys are consecutive integers assigned in the
order of each table's natural key, so rebuilding gives the same keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.expr import mean_rounded, money, word
from ledgerframe.operators import constraints as C
from ledgerframe.operators.keys import assign_keys, rank_in_groups
from ledgerframe.operators.tables import apply_defaults, cascade, delete_keys, set_null
from ledgerframe.session import run_folder
from ledgerframe.sources.raw import read_raw, read_raw_csv
from ledgerframe.sources.store import TableStore

# Sales of this model line were exported without a brand origin; they are German.
PATCH_PATTERN = "Vester 9%"
PATCH_ORIGIN = "Germany"

RAW_COLUMNS = ["id", "auto", "gasoline_consumption", "price", "date", "person", "phone",
               "discount", "brand_origin"]
STAGED_COLUMNS = ["id", "car_brand", "car_model", "car_color", "brand_origin", "gasoline_consumption",
                  "price", "discounted_price", "discount", "sale_date", "first_name", "last_name", "phone"]


def patch_origin(raw: DataFrame, pattern: str = PATCH_PATTERN, origin: str = PATCH_ORIGIN) -> DataFrame:
    """Overwrite brand_origin wherever `auto` matches the LIKE pattern (case-sensitive)."""
    return raw.withColumn("brand_origin",
                          F.when(F.col("auto").like(pattern), F.lit(origin)).otherwise(F.col("brand_origin")))


def _reject_reason() -> F.Column:
    return (F.when(F.col("date").isNull(), "date_null")
            .when(F.col("person").isNull(), "person_null")
            .when(F.col("phone").isNull(), "phone_null"))


def quarantine_raw_sales(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that staging rejects (NULL date, person or phone), unchanged,
    with the first reason that applies."""
    return (raw.select(*RAW_COLUMNS).distinct().withColumn("reason", _reject_reason())
            .where(F.col("reason").isNotNull()))


def auto_parts() -> list[Column]:
    """Brand, model and colour from `auto`, "Brand Model words, colour"."""
    brand = F.split_part("auto", F.lit(" "), F.lit(1))
    head = F.split_part("auto", F.lit(","), F.lit(1))
    return [brand.alias("car_brand"), F.substr(head, F.length(brand) + 1).alias("car_model"),
            F.split_part("auto", F.lit(","), F.lit(2)).alias("car_color")]


def split_sales(raw: DataFrame, pattern: str = PATCH_PATTERN, origin: str = PATCH_ORIGIN) -> DataFrame:
    """Staged rows: one per distinct accepted raw row, with the origin patched and
    the text columns split.

    * car_brand: text before the first space of `auto`
    * car_model: text after the brand up to the first comma, leading space kept
    * car_color: text between the first and second comma, leading space kept
    * first_name, last_name: first two words of `person` (a title counts as a word)
    * price: the list price, rebuilt from the discounted raw price
    """
    accepted = raw.select(*RAW_COLUMNS).distinct().where(_reject_reason().isNull())
    patched = patch_origin(accepted, pattern, origin)
    list_price = F.when(F.col("discount") < 1, F.col("price")).otherwise(
        F.col("price") * 100 / (100 - F.col("discount").cast("double")))
    return patched.select(
        "id",
        *auto_parts(),
        "brand_origin",
        money("gasoline_consumption", 3, 1).alias("gasoline_consumption"),
        money(list_price).alias("price"),
        money("price").alias("discounted_price"),
        "discount",
        F.col("date").alias("sale_date"),
        word("person", 1).alias("first_name"),
        word("person", 2).alias("last_name"),
        "phone",
    )


def build_clients(raw: DataFrame) -> DataFrame:
    """One client per distinct (person, phone) of the raw rows, before any split."""
    pairs = raw.where(F.col("person").isNotNull() & F.col("phone").isNotNull()).select("person", "phone").distinct()
    keyed = assign_keys(pairs, ["person", "phone"])
    return keyed.select("id", word("person", 1).alias("first_name"), word("person", 2).alias("last_name"), "phone")


def build_countries(staged: DataFrame) -> DataFrame:
    names = staged.where(F.col("brand_origin").isNotNull()).select(F.col("brand_origin").alias("name")).distinct()
    return assign_keys(names, ["name"]).select("id", "name")


def brand_origins(staged: DataFrame) -> DataFrame:
    """(name, country): each brand with its one origin; a brand with two origins
    fails the job."""
    origins = (staged.where(F.col("brand_origin").isNotNull())
               .groupBy(F.col("car_brand").alias("name"))
               .agg(F.min("brand_origin").alias("country"), F.max("brand_origin").alias("_other")))
    # As a filter the check stays in the plan of reports that don't read the country.
    one = F.when(F.col("country") == F.col("_other"), True).otherwise(
        F.raise_error(F.concat(F.lit("brand has two origins: "), F.col("name"))).cast("boolean"))
    return origins.where(one).select("name", "country")


def build_brands(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """One brand per name with its country."""
    linked = brand_origins(staged).join(
        countries.select(F.col("name").alias("country"), F.col("id").alias("country_id")), "country")
    return assign_keys(linked, ["name"]).select("id", "name", "country", "country_id")


def build_colors(staged: DataFrame) -> DataFrame:
    names = staged.select(F.col("car_color").alias("name")).distinct()
    return assign_keys(names, ["name"]).select("id", "name")


def build_cars(staged: DataFrame, brands: DataFrame) -> DataFrame:
    """One car per distinct (model, brand, consumption) whose brand exists."""
    models = staged.select(F.col("car_model").alias("name"), F.col("car_brand").alias("brand"),
                           "gasoline_consumption").distinct()
    linked = models.join(brands.select(F.col("name").alias("brand"), F.col("id").alias("brand_id")), "brand")
    return assign_keys(linked, ["name", "brand", "gasoline_consumption"]).select(
        "id", "name", "brand", "brand_id", "gasoline_consumption")


def build_sales(staged: DataFrame, clients: DataFrame, colors: DataFrame, cars: DataFrame,
                keep_source: bool = False) -> DataFrame:
    """The keyed fact table.

    A staged row joins every client with its phone, the colour with its name and
    every car with its model and brand name, so shared phones and cars that differ
    only in consumption multiply rows, as the lookups are defined. With
    `keep_source`, each fact row also carries the id of the staged row it came from
    (`staged_id`).
    """
    facts = (staged
             .join(clients.select(F.col("id").alias("client_id"), "phone"), "phone")
             .join(colors.select(F.col("id").alias("color_id"), F.col("name").alias("car_color")), "car_color")
             .join(cars.select(F.col("id").alias("car_id"), F.col("name").alias("car_model"),
                               F.col("brand").alias("car_brand")), ["car_model", "car_brand"])
             .select(F.col("id").alias("staged_id"), "client_id", "car_id", "color_id", "sale_date",
                     F.col("price").alias("car_price"), "discount", "discounted_price"))
    keyed = assign_keys(facts, ["staged_id", "client_id", "car_id", "color_id"])
    return keyed.select(*(["staged_id"] if keep_source else []), "id", "client_id", "car_id", "color_id",
                        "sale_date", "car_price", "discount", "discounted_price")


def sold_cars(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """The fact rows of the shop, named instead of keyed.

    The same lookups as `build_sales` (every client with the sale's phone, the
    colour, every car of the model and brand), made on the natural keys the
    surrogate ids stand for, so that reports need no numbering: no global sort and
    no checkpoint, and Catalyst prunes what a report does not read. Columns:
    first_name, last_name, car_name, brand_name, brand_origin, sale_date,
    car_price.
    """
    people = (raw.where(F.col("person").isNotNull() & F.col("phone").isNotNull())
              .select("person", "phone").distinct()
              .select("phone", word("person", 1).alias("first_name"), word("person", 2).alias("last_name")))
    models = (staged.select("car_model", "car_brand", "gasoline_consumption").distinct()
              .join(brand_origins(staged).select(F.col("name").alias("car_brand"),
                                                  F.col("country").alias("brand_origin")), "car_brand"))
    return (staged.drop("brand_origin", "first_name", "last_name", "gasoline_consumption")
            .join(people, "phone")
            .join(models, ["car_model", "car_brand"])
            .select("first_name", "last_name", F.col("car_model").alias("car_name"),
                    F.col("car_brand").alias("brand_name"), "brand_origin", "sale_date",
                    F.col("price").alias("car_price")))


class CarShop:
    """The six shop tables of one raw export, each built on first use.

    Building a table numbers its rows (an eager checkpoint), so a job that needs
    only the brands does not pay for clients or the fact table."""

    def __init__(self, raw: DataFrame, staged: DataFrame | None = None, **tables: DataFrame):
        self.raw = raw
        self._staged = staged
        self.__dict__.update(tables)

    @cached_property
    def staged(self) -> DataFrame:
        return self._staged if self._staged is not None else split_sales(self.raw)

    @cached_property
    def clients(self) -> DataFrame:
        return build_clients(self.raw)

    @cached_property
    def countries(self) -> DataFrame:
        return build_countries(self.staged)

    @cached_property
    def brands(self) -> DataFrame:
        return build_brands(self.staged, self.countries)

    @cached_property
    def colors(self) -> DataFrame:
        return build_colors(self.staged)

    @cached_property
    def cars(self) -> DataFrame:
        return build_cars(self.staged, self.brands)

    @cached_property
    def sourced_sales(self) -> DataFrame:
        return build_sales(self.staged, self.clients, self.colors, self.cars, keep_source=True)

    @cached_property
    def sales(self) -> DataFrame:
        return self.sourced_sales.drop("staged_id")

    @cached_property
    def sold(self) -> DataFrame:
        return sold_cars(self.raw, self.staged)


def build_car_shop(raw: DataFrame, staged: DataFrame | None = None) -> CarShop:
    return CarShop(raw, staged)


def car_constraint_violations(raw: DataFrame, shop: CarShop) -> DataFrame:
    """(rule, violations) for every declared rule of the staging and shop tables."""
    s = shop.sales
    return C.union_rules([
        C.fixed_count(quarantine_raw_sales(raw), "staging_not_null"),
        C.fixed_count(shop.staged.where(F.col("brand_origin").isNull()), "country_name_not_null"),
        C.duplicates(shop.brands, ["name"], "brand_name_unique"),
        C.duplicates(shop.countries, ["name"], "country_name_unique"),
        C.duplicates(shop.colors, ["name"], "color_name_unique"),
        C.count_rules(shop.cars, {"car_consumption_non_negative": F.col("gasoline_consumption") < 0}),
        C.count_rules(s, {
            "sale_price_positive": F.col("car_price") <= 0,
            "sale_discount_non_negative": F.col("discount") < 0,
            "sale_discounted_not_above_price": F.col("discounted_price") > F.col("car_price"),
        }),
        C.orphans(s, "client_id", shop.clients, "id", "sale_client_fk"),
        C.orphans(s, "car_id", shop.cars, "id", "sale_car_fk"),
        C.orphans(s, "color_id", shop.colors, "id", "sale_color_fk"),
    ])


# Reports -------------------------------------------------------------------------------------

def missing_consumption(raw: DataFrame) -> DataFrame:
    """Number of distinct raw rows without a fuel consumption (a count, despite the
    column's name)."""
    return (raw.select(*RAW_COLUMNS).distinct().where(F.col("gasoline_consumption").isNull())
            .agg(F.count(F.lit(1)).cast("bigint").alias("nulls_percentage_gasoline_consumption")))


def brand_year_prices(sold: DataFrame, first_year: int = 2015, last_year: int = 2022) -> DataFrame:
    """Mean list price per brand and sale year within [first_year, last_year]
    (`sold`: fact rows with brand_name, sale_date and car_price)."""
    in_range = sold.where((F.col("sale_date") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
                          & (F.col("sale_date") < F.make_date(F.lit(last_year + 1), F.lit(1), F.lit(1))))
    return (in_range.groupBy("brand_name", F.year("sale_date").alias("year"))
            .agg(mean_rounded("car_price").alias("price_avg"))
            .select("brand_name", F.col("year").cast("int"), "price_avg")
            .orderBy("brand_name", "year"))


def monthly_prices(sales: DataFrame, year: int = 2022) -> DataFrame:
    """Mean list price for each of the 12 months of `year`; 0.00 for empty months."""
    spark = sales.sparkSession
    in_year = sales.where((F.col("sale_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                          & (F.col("sale_date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    means = in_year.groupBy(F.month("sale_date").alias("month")).agg(mean_rounded("car_price").alias("price_avg"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (months.join(F.broadcast(means), "month", "left")
            .select("month", F.lit(year).cast("int").alias("year"),
                    F.coalesce("price_avg", F.lit(0).cast("decimal(9,2)")).cast("decimal(9,2)").alias("price_avg"))
            .orderBy("month"))


def client_cars(sold: DataFrame) -> DataFrame:
    """Every buyer's cars as one text: 'model, brand' items, duplicates kept, sorted,
    joined by ', '. Clients with the same full name merge."""
    rows = sold.select(F.concat("first_name", F.lit(" "), "last_name").alias("person"),
                       F.concat("car_name", F.lit(", "), "brand_name").alias("item"))
    # repeated purchases of one item travel as one (item, count) pair
    counted = rows.groupBy("person", "item").agg(F.count(F.lit(1)).alias("n"))
    items = F.array_sort(F.collect_list(F.struct("item", "n")))
    text = F.array_join(F.flatten(F.transform(items, lambda x: F.array_repeat(x["item"], x["n"].cast("int")))), ", ")
    return counted.groupBy("person").agg(text.alias("cars")).orderBy("person")


def country_price_range(sold: DataFrame) -> DataFrame:
    """Highest and lowest list price per brand country."""
    return sold.groupBy("brand_origin").agg(F.max("car_price").alias("price_max"),
                                            F.min("car_price").alias("price_min"))


def clients_with_prefix(clients: DataFrame, prefix: str = "+1") -> DataFrame:
    """Number of distinct client phones starting with `prefix`, compared exactly."""
    return (clients.where(F.col("phone").startswith(prefix))
            .agg(F.count_distinct("phone").cast("bigint").alias("persons_from_usa_count")))


def build_stocks(sales: DataFrame) -> DataFrame:
    """Stock units: one per distinct (car, colour, list price) sold."""
    units = sales.select("car_id", "color_id", F.col("car_price").alias("price")).distinct()
    return assign_keys(units, ["car_id", "color_id", "price"], name="sku_id").select(
        "sku_id", "car_id", "color_id", "price")


def match_stock(shop: CarShop, stocks: DataFrame) -> DataFrame:
    """Link each staged sale to the fact sales built from it and to the stock unit
    of its car, colour and list price, in sale-date order.

    The link to the fact table goes through the staged row's id, so a client with
    many sales on one day links each sale to its own fact rows only; the work
    grows with the number of fact rows, never with pairs of a client's sales.
    """
    sold = shop.staged.select(F.col("id").alias("staged_id"), "price", "discount", "discounted_price", "sale_date")
    facts = (sold
             .join(shop.sourced_sales.select("staged_id", F.col("id").alias("sale_id"), "car_id", "color_id"),
                   "staged_id"))
    units = stocks.select("sku_id", F.col("car_id").alias("_car"), F.col("color_id").alias("_color"),
                          F.col("price").alias("_price"))
    # a sale whose list price is unknown links to the unit with the unknown price
    linked = facts.join(units, (F.col("car_id") == F.col("_car")) & (F.col("color_id") == F.col("_color"))
                        & F.col("price").eqNullSafe(F.col("_price")))
    return (linked.select("sku_id", "sale_id", F.col("price").alias("car_price"), "discount", "discounted_price",
                          "sale_date")
            .orderBy("sale_date", "sale_id", "sku_id").drop("sale_date"))


def allocate_stock(staged: DataFrame, stocks: DataFrame) -> DataFrame:
    """Give every staged sale a stock unit of its own: the k-th sale of a car, colour and list
    price, by date and id, gets the k-th such unit by sku_id.

    Sales that get none and units left over follow as rows without the other side, so each
    sale and each unit is in exactly one row. A null price fits nothing. Ranks are part of the
    join key, so a car that sells in great numbers is spread over many tasks."""
    fits = ["car_brand", "car_model", "car_color", "price"]
    sales = staged.select(F.col("id").alias("sale_id"), "sale_date", *fits)
    units = stocks.select("sku_id", *auto_parts(), "price")
    ranked = rank_in_groups(sales, fits, ["sale_date", "sale_id"], "_k").join(
        rank_in_groups(units, fits, ["sku_id"], "_k"), [*fits, "_k"], "full")
    unfit = F.greatest(*[F.col(c).isNull() for c in fits])
    rest = sales.where(unfit).unionByName(units.where(unfit), allowMissingColumns=True)
    return ranked.drop("_k").unionByName(rest).select("sale_id", "sku_id", "sale_date", *fits)


SALE_DEFAULTS = {"sale_date": "2024-04-01", "discount": "0", "discounted_price": "0.00"}


def insert_sales(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sale records with `given`, the names of the fields each has, as rows of the sales
    table; and the rejected ones, which have no price. Omitted fields take their default."""
    known = F.col("car_price").isNotNull()
    return apply_defaults(records.where(known), "given", SALE_DEFAULTS), records.where(~known)


def _add_missing(table: DataFrame, rows: DataFrame, order_by: list[str]) -> DataFrame:
    """`table` with those of `rows` that it lacks, numbered after its largest id. Equal rows
    are told apart by their number: a table with one of two equal rows gets the other."""
    missing = rows.select(*table.drop("id").columns).exceptAll(table.drop("id"))
    return table.unionByName(assign_keys(missing, order_by, after=table.agg(F.max("id"))))


def load_into_shop(store: TableStore, shop: CarShop, raw: DataFrame, name: str) -> CarShop:
    """Bring the six tables up to date with `raw`, all exports so far, and write them as `name`.

    Rows already in a table keep their id. Sales are looked up anew over all exports, as a new
    client or car can also add rows for an older sale."""
    def write(kind: str, rows: DataFrame, order_by: list[str]) -> DataFrame:
        return store.write(_add_missing(getattr(shop, kind), rows, order_by), f"{name}_{kind}")

    staged = store.write(split_sales(raw), f"{name}_staged")
    clients = write("clients", build_clients(raw), ["phone", "first_name", "last_name"])
    countries = write("countries", build_countries(staged), ["name"])
    brands = write("brands", build_brands(staged, countries), ["name"])
    colors = write("colors", build_colors(staged), ["name"])
    cars = write("cars", build_cars(staged, brands), ["name", "brand", "gasoline_consumption"])
    sales = write("sales", build_sales(staged, clients, colors, cars), ["sale_date", "client_id", "car_id", "color_id"])
    return CarShop(raw, staged, clients=clients, countries=countries, brands=brands, colors=colors, cars=cars, sales=sales)


def delete_from_shop(shop: CarShop, country: str, brand: str, color: str, phone_prefix: str) -> dict[str, DataFrame]:
    """The six tables after deleting one country, one brand, one colour, the cars of
    unknown consumption and the clients whose phone starts with `phone_prefix`.

    Brands outlive their country and cars their brand, with the reference cleared; sales
    go with their client, car or colour.
    """
    countries = shop.countries.where(F.col("name") == country)
    brands = shop.brands.where(F.col("name") == brand)
    gone = {"client_id": shop.clients.where(F.col("phone").startswith(phone_prefix)),
            "car_id": shop.cars.where(F.col("gasoline_consumption").isNull()),
            "color_id": shop.colors.where(F.col("name") == color)}
    sales = shop.sales
    for key, rows in gone.items():
        sales = cascade(sales, rows, key, "id")
    kept_brands = set_null(delete_keys(shop.brands, brands, "id"), countries, "country_id", "id")
    kept_cars = set_null(delete_keys(shop.cars, gone["car_id"], "id"), brands, "brand_id", "id")
    return {
        "clients": delete_keys(shop.clients, gone["client_id"], "id"),
        "countries": delete_keys(shop.countries, countries, "id"),
        "brands": kept_brands.withColumn("country", F.when(F.col("country_id").isNotNull(), F.col("country"))),
        "colors": delete_keys(shop.colors, gone["color_id"], "id"),
        "cars": kept_cars.withColumn("brand", F.when(F.col("brand_id").isNotNull(), F.col("brand"))),
        "sales": sales,
    }


# Jobs over a folder of raw tables ------------------------------------------------------------

def load_raw_sales(spark: SparkSession, path: str) -> DataFrame:
    """Load the dealer export from CSV text (a file or a folder of files): header
    line, comma separated, double quotes around text with commas, the bare token
    `null` for NULL, typed by the raw schema. A malformed line fails the load.
    Lines are split independently, so large exports read in parallel; values must
    not contain line breaks."""
    return read_raw_csv(spark, path, "car_sales_raw")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "car_sales_raw")


def car_shop(spark: SparkSession, folder: str) -> CarShop:
    """The shop tables as one lazy plan over the raw export."""
    return build_car_shop(_raw(spark, folder))


def car_sales_staging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the export: quarantine rejected rows and write both tables."""
    raw = _raw(spark, folder)
    store = TableStore(spark, run_folder(spark, "car_staging"))
    store.write(quarantine_raw_sales(raw), "quarantine")
    return store.write(split_sales(raw), "staged")


def car_sales_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_raw_sales(_raw(spark, folder))


def car_shop_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage, write the five dimensions and the fact table, then check every rule.

    Each table is written and read back before the next one uses it, so the later
    joins start from files instead of recomputing the staging plan.
    """
    raw = _raw(spark, folder)
    store = TableStore(spark, run_folder(spark, "car_shop"))
    staged = store.write(split_sales(raw), "staged")
    clients = store.write(build_clients(raw), "clients")
    countries = store.write(build_countries(staged), "countries")
    brands = store.write(build_brands(staged, countries), "brands")
    colors = store.write(build_colors(staged), "colors")
    cars = store.write(build_cars(staged, brands), "cars")
    sales = store.write(build_sales(staged, clients, colors, cars), "sales")
    shop = CarShop(raw, staged, clients=clients, countries=countries, brands=brands, colors=colors, cars=cars,
                   sales=sales)
    store.write(car_constraint_violations(raw, shop), "violations")
    return sales


def car_shop_next_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the shop with the sales before 2023, load the later ones into it, twice, and list
    all sales with the load that added them. The second time changes nothing."""
    raw = _raw(spark, folder)
    store = TableStore(spark, run_folder(spark, "car_shop_next_load"))
    built = build_car_shop(raw.where("date is null or date < date'2023-01-01'"))
    first = CarShop(built.raw, built.staged, **{name: store.write(getattr(built, name), f"first_{name}") for name in
                                                ("clients", "countries", "brands", "colors", "cars", "sales")})
    shop = load_into_shop(store, load_into_shop(store, first, raw, "second"), raw, "again")
    last = F.coalesce(first.sales.agg(F.max("id")).scalar(), F.lit(0))
    return (shop.sales.join(shop.clients.withColumnRenamed("id", "client_id"), "client_id")
            .join(shop.cars.select(F.col("id").alias("car_id"), "brand", F.col("name").alias("car")), "car_id")
            .join(shop.colors.select(F.col("id").alias("color_id"), F.col("name").alias("color")), "color_id")
            .select("id", F.when(F.col("id") <= last, 1).otherwise(2).alias("load"), "first_name", "last_name", "phone",
                    "brand", "car", "color", "sale_date", "car_price", "discount", "discounted_price"))


def car_shop_delete_job(spark, folder):
    """Delete master rows of the shop, write all six tables, and list the sales left."""
    store = TableStore(spark, run_folder(spark, "car_shop_delete"))
    left = {name: store.write(table, name) for name, table in
            delete_from_shop(car_shop(spark, folder), "Germany", "Umbra", " red", "001-").items()}
    cars = left["cars"].select(F.col("id").alias("car_id"), F.col("name").alias("car"), "brand", "brand_id")
    brands = left["brands"].select(F.col("id").alias("brand_id"), "country")
    return (left["sales"].join(left["clients"].select(F.col("id").alias("client_id"), "phone"), "client_id")
            .join(cars, "car_id").join(brands, "brand_id", "left")
            .join(left["colors"].select(F.col("id").alias("color_id"), F.col("name").alias("color")), "color_id")
            .select("phone", "car", "brand", "country", "color", "sale_date", "car_price", "discount", "discounted_price"))


def car_clients_job(spark, folder):
    return build_clients(_raw(spark, folder))


def car_countries_job(spark, folder):
    return car_shop(spark, folder).countries


def car_brands_job(spark, folder):
    return car_shop(spark, folder).brands


def car_colors_job(spark, folder):
    return car_shop(spark, folder).colors


def car_models_job(spark, folder):
    return car_shop(spark, folder).cars


def car_constraint_check_job(spark, folder):
    raw = _raw(spark, folder)
    return car_constraint_violations(raw, build_car_shop(raw))


def car_stock_match_job(spark, folder):
    shop = car_shop(spark, folder)
    return match_stock(shop, build_stocks(shop.sales))


def stock_allocation_job(spark, folder):
    """Every staged sale with its unit of the stock list, and what is left of both."""
    return allocate_stock(car_shop(spark, folder).staged, read_raw(spark, folder, "car_stocks"))


def null_consumption_count_job(spark, folder):
    return missing_consumption(_raw(spark, folder))


def brand_year_prices_job(spark, folder):
    return brand_year_prices(car_shop(spark, folder).sold)


def monthly_prices_job(spark, folder):
    return monthly_prices(car_shop(spark, folder).sold)


def client_cars_job(spark, folder):
    return client_cars(car_shop(spark, folder).sold)


def country_price_range_job(spark, folder):
    return country_price_range(car_shop(spark, folder).sold)


def usa_client_count_job(spark, folder):
    return clients_with_prefix(_raw(spark, folder).where(F.col("person").isNotNull()))
