from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import cars
from tests.conftest import data_dir

FACT = ["first_name", "last_name", "phone", "brand", "car", "color", "sale_date", "car_price", "discount", "discounted_price"]


def _named_sales(shop):
    return (shop.sales.join(shop.clients.withColumnRenamed("id", "client_id"), "client_id")
            .join(shop.cars.select(F.col("id").alias("car_id"), "brand", F.col("name").alias("car")), "car_id")
            .join(shop.colors.select(F.col("id").alias("color_id"), F.col("name").alias("color")), "color_id"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_second_export_keeps_ids_and_completes_the_shop(spark, folder):
    path = data_dir(folder)
    raw = spark.read.parquet(f"{path}/car_sales_raw.parquet")
    got = cars.car_shop_next_load_job(spark, path).collect()
    assert sorted(r.id for r in got) == list(range(1, len(got) + 1))
    whole = _named_sales(cars.build_car_shop(raw)).select(FACT).collect()
    assert Counter(tuple(r[c] for c in FACT) for r in got) == Counter(map(tuple, whole))
    before = _named_sales(cars.build_car_shop(raw.where("date is null or date < date'2023-01-01'"))).select("id", *FACT).collect()
    assert sorted((tuple(r[c] for c in ["id", *FACT]) for r in got if r.load == 1), key=lambda r: r[0]) == sorted(
        map(tuple, before), key=lambda r: r[0])
    assert {r.load for r in got} == {1, 2}
