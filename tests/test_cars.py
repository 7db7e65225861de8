import datetime as dt

import pytest

from ledgerframe.plans import cars
from ledgerframe.sources.raw import RAW_SCHEMAS

D = dt.date(2022, 3, 5)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["car_sales_raw"])


def test_split_keeps_leading_spaces_and_rebuilds_list_price(spark):
    df = raw(spark, [(1, "Acme Road Star, red", 7.25, 900.0, D, "Dr. Ann Lee", "+1 555", 10, "USA"),
                     (2, "Acme Road Star, red", None, 100.02, D, "Bob", "+1 556", 20, "USA")])
    rows = {r.id: r for r in cars.split_sales(df).collect()}
    r = rows[1]
    assert (r.car_brand, r.car_model, r.car_color, r.first_name, r.last_name) == ("Acme", " Road Star", " red", "Dr.", "Ann")
    assert str(r.price) == "1000.00" and str(r.discounted_price) == "900.00"
    assert str(rows[2].price) == "125.03" and rows[2].gasoline_consumption is None and rows[2].last_name == ""


def test_shared_phone_multiplies_fact_rows(spark):
    df = raw(spark, [(1, "Acme X, red", 1.0, 10.0, D, "Ann Lee", "1", 0, "USA"),
                     (2, "Acme X, red", 1.0, 10.0, D, "Bob Lee", "1", 0, "USA")])
    shop = cars.build_car_shop(df)
    assert shop.sales.count() == 4
    assert sorted(r.id for r in shop.sales.collect()) == [1, 2, 3, 4]


def test_patch_quarantine_and_null_count(spark):
    df = raw(spark, [(1, "Vester 9 Long, red", None, 10.0, D, "A B", "1", 0, None),
                     (1, "Vester 9 Long, red", None, 10.0, D, "A B", "1", 0, None),
                     (2, "Acme X, red", 1.0, 10.0, None, "A B", "1", 0, "USA"),
                     (3, "Acme X, red", 1.0, 10.0, D, "A B", None, 0, "USA"),
                     (4, "Acme X, red", 1.0, 10.0, D, "A B", "1", 0, "USA")])
    staged = cars.split_sales(df).collect()
    assert sorted(r.id for r in staged) == [1, 4]
    assert [r.brand_origin for r in staged if r.id == 1] == ["Germany"]
    q = {r.id: r.reason for r in cars.quarantine_raw_sales(df).collect()}
    assert q == {2: "date_null", 3: "phone_null"}
    assert cars.missing_consumption(df).first()[0] == 1


def test_monthly_prices_fills_empty_months(spark):
    df = raw(spark, [(1, "Acme X, red", 1.0, 10.0, dt.date(2022, 3, 1), "A B", "1", 0, "USA"),
                     (2, "Acme X, red", 1.0, 20.01, dt.date(2022, 3, 9), "A C", "2", 0, "USA")])
    rows = cars.monthly_prices(cars.build_car_shop(df).sales, 2022).collect()
    assert len(rows) == 12 and [r.month for r in rows] == list(range(1, 13))
    assert str(rows[2].price_avg) == "15.01" and all(str(r.price_avg) == "0.00" for i, r in enumerate(rows) if i != 2)


def test_brand_with_two_origins_fails(spark):
    df = raw(spark, [(1, "Acme X, red", 1.0, 10.0, D, "A B", "1", 0, "USA"),
                     (2, "Acme Y, red", 1.0, 10.0, D, "A B", "1", 0, "Japan")])
    with pytest.raises(Exception, match="two origins"):
        cars.build_car_shop(df).brands.collect()


def test_stock_match_links_each_sale_to_its_own_facts(spark):
    # one client buys two different cars on one day
    df = raw(spark, [(1, "Acme X, red", 1.0, 10.0, D, "Ann Lee", "1", 0, "USA"),
                     (2, "Acme Y, blue", 1.0, 20.0, D, "Ann Lee", "1", 0, "USA")])
    shop = cars.build_car_shop(df)
    got = cars.match_stock(shop, cars.build_stocks(shop.sales)).collect()
    prices = {r.id: r.car_price for r in shop.sales.collect()}
    assert len(got) == 2 and {r.sale_id for r in got} == set(prices)
    assert all(prices[r.sale_id] == r.car_price for r in got)


def test_stock_match_covers_every_fact_row_once(spark):
    from tests.conftest import data_dir
    for sf in ("sf0.01", "odd"):
        shop = cars.car_shop(spark, data_dir(sf))
        stocks = cars.build_stocks(shop.sales)
        units = {r.sku_id: (r.car_id, r.color_id, r.price) for r in stocks.collect()}
        sales = {r.id: r for r in shop.sales.collect()}
        got = cars.match_stock(shop, stocks).collect()
        assert sorted(r.sale_id for r in got) == sorted(sales)
        for r in got:
            s = sales[r.sale_id]
            assert units[r.sku_id] == (s.car_id, s.color_id, s.car_price)
            assert (r.car_price, r.discount, r.discounted_price) == (s.car_price, s.discount, s.discounted_price)
        dates = [sales[r.sale_id].sale_date for r in got]
        assert dates == sorted(dates)
