"""DuckDB statements of what the car sales jobs return.

They rebuild the same tables from the raw export with window-function keys, so each
statement is an independent restatement of the rules in plain SQL.
"""

from ledgerframe.plans import sql_common as q

_SHOP = f"""
WITH raw AS (SELECT DISTINCT * FROM car_sales_raw),
staged AS (
  SELECT id,
    split_part(auto, ' ', 1) AS car_brand,
    substr(split_part(auto, ',', 1), length(split_part(auto, ' ', 1)) + 1) AS car_model,
    split_part(auto, ',', 2) AS car_color,
    CASE WHEN auto LIKE 'Vester 9%' THEN 'Germany' ELSE brand_origin END AS brand_origin,
    {q.money('gasoline_consumption', 3, 1)} AS gasoline_consumption,
    {q.money('CASE WHEN discount < 1 THEN price ELSE price * 100 / (100 - CAST(discount AS DOUBLE)) END')} AS price,
    {q.money('price')} AS discounted_price,
    discount, date AS sale_date,
    split_part(person, ' ', 1) AS first_name, split_part(person, ' ', 2) AS last_name, phone
  FROM raw WHERE date IS NOT NULL AND person IS NOT NULL AND phone IS NOT NULL),
clients AS (
  SELECT row_number() OVER (ORDER BY person, phone) AS id, split_part(person, ' ', 1) AS first_name,
         split_part(person, ' ', 2) AS last_name, phone
  FROM (SELECT DISTINCT person, phone FROM car_sales_raw WHERE person IS NOT NULL AND phone IS NOT NULL)),
countries AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name
  FROM (SELECT DISTINCT brand_origin AS name FROM staged WHERE brand_origin IS NOT NULL)),
brands AS (
  SELECT row_number() OVER (ORDER BY b.name) AS id, b.name, b.country, c.id AS country_id
  FROM (SELECT car_brand AS name, min(brand_origin) AS country FROM staged
        WHERE brand_origin IS NOT NULL GROUP BY car_brand) b JOIN countries c ON c.name = b.country),
colors AS (
  SELECT row_number() OVER (ORDER BY name) AS id, name FROM (SELECT DISTINCT car_color AS name FROM staged)),
cars AS (
  SELECT row_number() OVER (ORDER BY m.name, m.brand, m.gasoline_consumption NULLS FIRST) AS id,
         m.name, m.brand, b.id AS brand_id, m.gasoline_consumption
  FROM (SELECT DISTINCT car_model AS name, car_brand AS brand, gasoline_consumption FROM staged) m
  JOIN brands b ON b.name = m.brand),
sales AS (
  SELECT row_number() OVER (ORDER BY s.id, cl.id, ca.id, co.id) AS id, cl.id AS client_id, ca.id AS car_id,
         co.id AS color_id, s.sale_date, s.price AS car_price, s.discount, s.discounted_price
  FROM staged s JOIN clients cl ON cl.phone = s.phone JOIN colors co ON co.name = s.car_color
  JOIN cars ca ON ca.name = s.car_model AND ca.brand = s.car_brand)
"""

CAR_SALES_STAGING = _SHOP + "SELECT * FROM staged"
CAR_CLIENTS = _SHOP + "SELECT * FROM clients"
CAR_COUNTRIES = _SHOP + "SELECT * FROM countries"
CAR_BRANDS = _SHOP + "SELECT * FROM brands"
CAR_COLORS = _SHOP + "SELECT * FROM colors"
CAR_MODELS = _SHOP + "SELECT * FROM cars"
CAR_SHOP_BUILD = _SHOP + "SELECT * FROM sales"

CAR_SALES_QUARANTINE = """
SELECT *, CASE WHEN date IS NULL THEN 'date_null' WHEN person IS NULL THEN 'person_null'
               ELSE 'phone_null' END AS reason
FROM (SELECT DISTINCT * FROM car_sales_raw)
WHERE date IS NULL OR person IS NULL OR phone IS NULL
"""

NULL_CONSUMPTION_COUNT = """
SELECT CAST(count(*) AS BIGINT) AS nulls_percentage_gasoline_consumption
FROM (SELECT DISTINCT * FROM car_sales_raw) WHERE gasoline_consumption IS NULL
"""

BRAND_YEAR_PRICES = _SHOP + f"""
SELECT b.name AS brand_name, CAST(year(s.sale_date) AS INTEGER) AS year, {q.exact_mean('s.car_price')} AS price_avg
FROM sales s JOIN cars c ON c.id = s.car_id JOIN brands b ON b.id = c.brand_id
WHERE year(s.sale_date) BETWEEN 2015 AND 2022
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_PRICES = _SHOP + f"""
SELECT CAST(m.month AS INTEGER) AS month, 2022 AS year, CAST(coalesce(a.p, 0) AS DECIMAL(9,2)) AS price_avg
FROM range(1, 13) m(month)
LEFT JOIN (SELECT month(sale_date) AS month, {q.exact_mean('car_price')} AS p
           FROM sales WHERE year(sale_date) = 2022 GROUP BY 1) a ON a.month = m.month
ORDER BY 1
"""

CLIENT_CARS = _SHOP + """
SELECT cl.first_name || ' ' || cl.last_name AS person,
       array_to_string(list_sort(list(c.name || ', ' || b.name)), ', ') AS cars
FROM sales s JOIN clients cl ON cl.id = s.client_id JOIN cars c ON c.id = s.car_id
JOIN brands b ON b.id = c.brand_id
GROUP BY 1 ORDER BY 1
"""

COUNTRY_PRICE_RANGE = _SHOP + """
SELECT co.name AS brand_origin, max(s.car_price) AS price_max, min(s.car_price) AS price_min
FROM sales s JOIN cars c ON c.id = s.car_id JOIN brands b ON b.id = c.brand_id
JOIN countries co ON co.id = b.country_id
GROUP BY 1
"""

USA_CLIENT_COUNT = _SHOP + """
SELECT CAST(count(DISTINCT phone) AS BIGINT) AS persons_from_usa_count FROM clients WHERE starts_with(phone, '+1')
"""

CAR_CONSTRAINT_CHECK = _SHOP + """
SELECT * FROM (VALUES
  ('staging_not_null', (SELECT CAST(count(*) AS BIGINT) FROM raw WHERE date IS NULL OR person IS NULL OR phone IS NULL)),
  ('country_name_not_null', (SELECT CAST(count(*) AS BIGINT) FROM staged WHERE brand_origin IS NULL)),
  ('brand_name_unique', (SELECT CAST(count(*) AS BIGINT) - count(DISTINCT name) FROM brands)),
  ('country_name_unique', (SELECT CAST(count(*) AS BIGINT) - count(DISTINCT name) FROM countries)),
  ('color_name_unique', (SELECT CAST(count(*) AS BIGINT) - count(DISTINCT name) FROM colors)),
  ('car_consumption_non_negative', (SELECT CAST(count(*) AS BIGINT) FROM cars WHERE gasoline_consumption < 0)),
  ('sale_price_positive', (SELECT CAST(count(*) AS BIGINT) FROM sales WHERE car_price <= 0)),
  ('sale_discount_non_negative', (SELECT CAST(count(*) AS BIGINT) FROM sales WHERE discount < 0)),
  ('sale_discounted_not_above_price', (SELECT CAST(count(*) AS BIGINT) FROM sales WHERE discounted_price > car_price)),
  ('sale_client_fk', (SELECT CAST(count(*) AS BIGINT) FROM sales WHERE client_id NOT IN (SELECT id FROM clients))),
  ('sale_car_fk', (SELECT CAST(count(*) AS BIGINT) FROM sales WHERE car_id NOT IN (SELECT id FROM cars))),
  ('sale_color_fk', (SELECT CAST(count(*) AS BIGINT) FROM sales WHERE color_id NOT IN (SELECT id FROM colors)))
) AS t(rule, violations)
"""

STOCK_ALLOCATION = _SHOP + """,
s AS (SELECT *, row_number() OVER (PARTITION BY car_brand, car_model, car_color, price ORDER BY sale_date, id) AS k
      FROM staged),
u AS (SELECT sku_id, split_part(auto, ' ', 1) AS car_brand,
             substr(split_part(auto, ',', 1), length(split_part(auto, ' ', 1)) + 1) AS car_model,
             split_part(auto, ',', 2) AS car_color, price FROM car_stocks),
n AS (SELECT *, row_number() OVER (PARTITION BY car_brand, car_model, car_color, price ORDER BY sku_id) AS k FROM u)
SELECT s.id AS sale_id, n.sku_id, s.sale_date, coalesce(s.car_brand, n.car_brand) AS car_brand,
       coalesce(s.car_model, n.car_model) AS car_model, coalesce(s.car_color, n.car_color) AS car_color,
       coalesce(s.price, n.price) AS price
FROM s FULL JOIN n ON s.car_brand = n.car_brand AND s.car_model = n.car_model AND s.car_color = n.car_color
  AND s.price = n.price AND s.k = n.k
"""
