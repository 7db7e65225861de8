"""DuckDB statements of what the delivery reports return."""

from ledgerframe.plans import sql_common as q

ABOVE_AVERAGE_DISHES = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
l AS (SELECT u.l.item AS item, u.l.count AS cnt FROM o, UNNEST(o.lines) AS u(l)),
t AS (SELECT item, sum(cnt) AS total FROM l GROUP BY item),
s AS (SELECT sum(total) AS s, count(*) AS n FROM t)
SELECT d.name, CAST(sum(t.total) AS BIGINT) AS orders_quantity
FROM t, s, dishes d
WHERE t.total * s.n > s.s AND d.object_id = t.item
GROUP BY d.name
ORDER BY orders_quantity DESC, d.name
"""

_USERS = f"""users AS (
  SELECT lower(user_id) AS user_id, first_name, last_name, city_id, gender,
         CAST(substr(birth_date, 1, 10) AS DATE) AS birth_date,
         CAST(try_strptime(registration_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS TIMESTAMPTZ)
           AS registration_date
  FROM app_users
  WHERE regexp_full_match(user_id, {q.UUID_RE})
    AND (birth_date IS NULL OR (regexp_full_match(substr(birth_date, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         AND try_strptime(substr(birth_date, 1, 10), '%Y-%m-%d') IS NOT NULL))
    AND (registration_date IS NULL
         OR try_strptime(registration_date, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NOT NULL)
    AND coalesce(length(first_name) <= 100, true) AND coalesce(length(last_name) <= 100, true)
    AND coalesce(length(gender) <= 10, true))"""

_BANDS = """bands AS (
  SELECT user_id, age, CASE WHEN age BETWEEN 1 AND 20 THEN '0-20' WHEN age BETWEEN 21 AND 30 THEN '20-30'
                            WHEN age BETWEEN 31 AND 40 THEN '30-40' WHEN age BETWEEN 41 AND 100 THEN '40-100' END AS "group"
  FROM (SELECT user_id, CAST(date_part('year', age(DATE '2023-09-30', birth_date)) AS INTEGER) AS age
        FROM users WHERE birth_date IS NOT NULL)
  WHERE age BETWEEN 1 AND 100)"""

_PAST = """past AS (
  SELECT o.order_id, o.user_id, CAST(o.order_dt AS DATE) AS day, d.spicy, d.fish, d.meat, u.l.count AS count
  FROM (SELECT DISTINCT * FROM food_orders) o, UNNEST(o.lines) AS u(l)
  JOIN dishes d ON d.object_id = u.l.item
  WHERE o.order_dt <= TIMESTAMP '2023-09-30 23:59:59')"""

USERS_RETYPE = f"WITH {_USERS} SELECT * FROM users"

BIRTHDAY_USERS = f"""WITH {_USERS}
SELECT user_id, first_name, last_name, city_id, gender FROM users
WHERE city_id = 4 AND day(birth_date) = 31 AND month(birth_date) = 12
"""

AGE_BANDS = f'WITH {_USERS}, {_BANDS} SELECT user_id, age, "group" FROM bands'

PAST_ORDER_ITEMS = f"WITH {_PAST} SELECT * FROM past"

PREFERENCE_REPORT = f"""WITH {_USERS}, {_BANDS}, {_PAST},
t AS (SELECT DISTINCT p.day, b."group", p.spicy, p.fish, p.meat, p.count FROM past p JOIN bands b USING (user_id)),
n AS (SELECT count(*) AS total FROM t)
SELECT day, "group",
       CAST(CAST((coalesce(sum(spicy), 0) * 20000 + n.total) // (2 * n.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(4,2)) AS spicy,
       CAST(CAST((coalesce(sum(fish), 0) * 20000 + n.total) // (2 * n.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(4,2)) AS fish,
       CAST(CAST((coalesce(sum(meat), 0) * 20000 + n.total) // (2 * n.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(4,2)) AS meat
FROM t, n GROUP BY day, "group", n.total ORDER BY day, "group"
"""

UNPAID_ORDERS = """
SELECT CAST(count(*) FILTER (WHERE s.status_id = 1) - count(*) FILTER (WHERE s.status_id = 2) AS BIGINT) AS unpaid
FROM (SELECT DISTINCT order_id FROM food_orders WHERE city_id = 1) o
JOIN (SELECT DISTINCT * FROM order_statuses) s USING (order_id)
"""

LOGS_BETWEEN = """
SELECT DISTINCT * FROM user_logs
WHERE datetime BETWEEN TIMESTAMP '2023-05-01 00:00:00' AND TIMESTAMP '2023-05-02 23:59:59'
"""

VISITOR_TIMELINE = """
SELECT event, datetime FROM (SELECT DISTINCT * FROM user_logs)
WHERE lower(visitor_uuid) = (SELECT lower(arg_min(visitor_uuid, log_id)) FROM user_logs) AND datetime IS NOT NULL
ORDER BY datetime, log_id
"""

LATEST_ORDER_STATUS = """
WITH o AS (SELECT DISTINCT * FROM food_orders),
u AS (SELECT user_id FROM o GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT o.order_id, o.order_dt, o.final_cost, s.status_name
FROM o JOIN (SELECT DISTINCT * FROM order_statuses) s USING (order_id)
WHERE o.user_id = (SELECT user_id FROM u)
ORDER BY s.status_dt IS NULL DESC, s.status_dt DESC, s.status_id DESC, o.order_id LIMIT 1
"""

SLOWEST_ROUTINES = """
SELECT routine AS query, round(avg(exec_ms), 2) AS mean, round(sum(exec_ms), 2) AS total,
       round(min(exec_ms), 2) AS min, round(max(exec_ms), 2) AS max, count(*) AS calls,
       CAST(sum(rows_affected) AS BIGINT) AS rows
FROM routine_calls GROUP BY routine ORDER BY avg(exec_ms) DESC, routine LIMIT 5
"""

LOGS_REBUCKET = f"""
SELECT lower(visitor_uuid) AS visitor_uuid, user_id, event, datetime, log_id
FROM (SELECT DISTINCT * FROM user_logs) WHERE regexp_full_match(visitor_uuid, {q.UUID_RE})
"""

DELIVERY_CONSTRAINT_CHECK = f"""
WITH o AS (SELECT DISTINCT * FROM food_orders),
od AS (SELECT DISTINCT ON (order_id) * FROM o),
lines AS (SELECT u.l.item AS item FROM od, UNNEST(od.lines) AS u(l)),
s AS (SELECT DISTINCT * FROM order_statuses),
lg AS (SELECT DISTINCT * FROM user_logs)
SELECT * FROM (VALUES
  ('order_id_unique', (SELECT CAST(count(*) - count(DISTINCT order_id) AS BIGINT) FROM o)),
  ('order_user_fk', (SELECT CAST(count(*) AS BIGINT) FROM od
                     WHERE lower(user_id) NOT IN (SELECT lower(user_id) FROM app_users))),
  ('line_dish_fk', (SELECT CAST(count(*) AS BIGINT) FROM lines
                    WHERE item IS NOT NULL AND item NOT IN (SELECT object_id FROM dishes))),
  ('status_order_fk', (SELECT CAST(count(*) AS BIGINT) FROM s WHERE order_id NOT IN (SELECT order_id FROM od))),
  ('user_id_uuid_form', (SELECT CAST(count(*) AS BIGINT) FROM app_users
                         WHERE NOT coalesce(regexp_full_match(user_id, {q.UUID_RE}), false))),
  ('user_birth_date_parse', (SELECT CAST(count(*) AS BIGINT) FROM app_users WHERE birth_date IS NOT NULL AND NOT
      coalesce(regexp_full_match(substr(birth_date, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
               AND try_strptime(substr(birth_date, 1, 10), '%Y-%m-%d') IS NOT NULL, false))),
  ('user_gender_length', (SELECT CAST(count(*) AS BIGINT) FROM app_users WHERE length(gender) > 10)),
  ('log_visitor_uuid_form', (SELECT CAST(count(*) AS BIGINT) FROM lg
                             WHERE NOT coalesce(regexp_full_match(visitor_uuid, {q.UUID_RE}), false))),
  ('log_event_length', (SELECT CAST(count(*) AS BIGINT) FROM lg WHERE length(event) > 128))
) AS t(rule, violations)
"""

_PAYMENTS = f"""WITH {q.CALLS_CTE},
pay AS (SELECT call_id, called_at, CAST(args ->> '$.order_id' AS BIGINT) AS order_id,
               CAST(round(CAST(args ->> '$.sum' AS DECIMAL(38,10)), 2) AS DECIMAL(14,2)) AS payment_sum
        FROM calls WHERE routine = 'add_payment' AND status = 'ok')"""

PAID_STATUS_APPEND = _PAYMENTS + " SELECT order_id, 2 AS status_id, called_at AS status_dt FROM pay"

PAYMENT_RECORDING = _PAYMENTS + """
SELECT row_number() OVER (ORDER BY call_id) AS payment_id, order_id, payment_sum FROM pay
"""

UNPAID_AFTER_PAYMENTS = _PAYMENTS + """,
st AS (SELECT order_id, status_id FROM (SELECT DISTINCT * FROM order_statuses)
       UNION ALL SELECT order_id, 2 FROM pay)
SELECT CAST(count(*) FILTER (WHERE st.status_id = 1) - count(*) FILTER (WHERE st.status_id = 2) AS BIGINT) AS unpaid
FROM (SELECT DISTINCT order_id FROM food_orders WHERE city_id = 1) o JOIN st USING (order_id)
"""

ORDERS_APPEND = f"""WITH {q.CALLS_CTE},
old AS (SELECT order_id, order_dt, user_id, device_type, total_cost, lines
        FROM (SELECT DISTINCT ON (order_id) * FROM food_orders)),
new AS (SELECT (SELECT max(order_id) FROM old) + row_number() OVER (ORDER BY call_id) AS order_id,
               called_at AS order_dt, lower(args ->> '$.user_id') AS user_id, args ->> '$.device_type' AS device_type,
               CAST(round(CAST(args ->> '$.total_cost' AS DECIMAL(38,10)), 2) AS DECIMAL(14,2)) AS total_cost,
               CAST([] AS STRUCT(item BIGINT, count INTEGER)[]) AS lines
        FROM calls WHERE routine = 'add_order' AND status = 'ok')
SELECT * FROM old UNION ALL SELECT * FROM new
"""

PAYMENT_RECONCILIATION = _PAYMENTS + """,
o AS (SELECT order_id, final_cost FROM (SELECT DISTINCT * FROM food_orders)),
p AS (SELECT order_id, count(*) AS payments, sum(payment_sum) AS paid FROM pay GROUP BY 1),
s AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_statuses WHERE status_id = 2) GROUP BY 1),
ids AS (SELECT order_id FROM o UNION SELECT order_id FROM p UNION SELECT order_id FROM s)
SELECT i.order_id, o.order_id IS NOT NULL AS known_order, o.final_cost, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(24,2)) AS paid, coalesce(s.n, 0) AS paid_statuses,
       CAST(o.final_cost - coalesce(p.paid, 0) AS DECIMAL(24,2)) AS balance
FROM ids i LEFT JOIN o USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN s USING (order_id)
"""

ORDER_STAGE_TIMES = """
WITH r AS (SELECT order_id, status_id, min(status_dt) AS at FROM order_statuses WHERE status_dt IS NOT NULL GROUP BY 1, 2),
t AS (SELECT o.city_id, r.status_id, date_diff('microsecond', c.at, r.at) AS took
      FROM r JOIN r c ON c.order_id = r.order_id AND c.status_id = 1 AND r.status_id <> 1
      JOIN (SELECT DISTINCT order_id, city_id FROM food_orders) o ON o.order_id = r.order_id)
SELECT city_id, status_id, count(*) AS orders, avg(took) / 60e6 AS mean_minutes, median(took) / 60e6 AS median_minutes,
       max(took) / 60e6 AS max_minutes
FROM t GROUP BY 1, 2
"""

DISH_PAIRS = """
WITH l AS (SELECT DISTINCT o.order_id, u.l.item AS item FROM food_orders o, UNNEST(o.lines) AS u(l)
           JOIN dishes d ON d.object_id = u.l.item),
c AS (SELECT item, count(*) AS n FROM l GROUP BY 1),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.item < b.item GROUP BY 1, 2)
SELECT p.item_a, p.item_b, da.name AS name_a, db.name AS name_b, p.together,
       p.together * (SELECT count(DISTINCT order_id) FROM l) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.item = p.item_a JOIN c cb ON cb.item = p.item_b
JOIN dishes da ON da.object_id = p.item_a JOIN dishes db ON db.object_id = p.item_b
"""

VISITOR_SESSIONS = """
WITH l AS (SELECT lower(visitor_uuid) AS visitor_uuid, lower(user_id) AS user_id, event, datetime
           FROM (SELECT DISTINCT * FROM user_logs) WHERE datetime IS NOT NULL),
c AS (SELECT *, datetime - lag(datetime) OVER w > INTERVAL 30 MINUTE AS cut FROM l
      WINDOW w AS (PARTITION BY visitor_uuid ORDER BY datetime)),
s AS (SELECT *, 1 + sum(CAST(coalesce(cut, false) AS BIGINT)) OVER (
        PARTITION BY visitor_uuid ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS session_no FROM c)
SELECT visitor_uuid, CAST(session_no AS BIGINT) AS session_no, min(datetime) AS started, max(datetime) AS ended,
       count(*) AS events, count(DISTINCT user_id) AS users, bool_or(event = 'cart') AS reached_cart,
       bool_or(event = 'order') AS reached_order, bool_or(event = 'payment') AS reached_payment
FROM s GROUP BY 1, 2
"""

ORDER_REPORT_REFRESH = _PAYMENTS + """,
o AS (SELECT DISTINCT order_id, CAST(order_dt AS DATE) AS day, city_id, final_cost FROM food_orders),
p AS (SELECT order_id, count(*) AS n, sum(payment_sum) AS paid, max(called_at) >= TIMESTAMP '2024-03-25' AS late
      FROM pay GROUP BY 1)
SELECT day, city_id, count(*) AS orders, CAST(coalesce(sum(final_cost), 0) AS DECIMAL(24,2)) AS billed,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS payments, CAST(coalesce(sum(paid), 0) AS DECIMAL(24,2)) AS paid,
       day IN (SELECT day FROM o JOIN p USING (order_id) WHERE late) AS refreshed
FROM o LEFT JOIN p USING (order_id) GROUP BY 1, 2
"""

ORDERS_STREAM = f"""WITH {q.CALLS_CTE}
SELECT coalesce((SELECT max(order_id) FROM food_orders), 0) + row_number() OVER (ORDER BY call_id) AS order_id, call_id,
       called_at AS order_dt, lower(args ->> '$.user_id') AS user_id, args ->> '$.device_type' AS device_type,
       CAST(round(CAST(args ->> '$.total_cost' AS DECIMAL(38,10)), 2) AS DECIMAL(14,2)) AS total_cost
FROM calls WHERE routine = 'add_order' AND status = 'ok'
"""

ORDER_COHORTS = """
WITH o AS (SELECT lower(user_id) AS u, CAST(date_trunc('month', order_dt) AS DATE) AS month, final_cost
           FROM (SELECT DISTINCT order_id, user_id, order_dt, final_cost FROM food_orders)),
c AS (SELECT u, min(month) AS cohort FROM o GROUP BY 1),
n AS (SELECT cohort, count(*) AS users FROM c GROUP BY 1),
g AS (SELECT cohort, users, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE) AS month FROM n)
SELECT g.cohort, g.month, g.users, count(DISTINCT o.u) AS buyers, count(o.u) AS orders,
       CAST(coalesce(sum(o.final_cost), 0) AS DECIMAL(24,2)) AS revenue, count(DISTINCT o.u) / g.users AS share
FROM g LEFT JOIN (o JOIN c USING (u)) ON c.cohort = g.cohort AND o.month = g.month
GROUP BY 1, 2, 3
"""

ORDER_LEAD_UP = """
WITH o AS (SELECT DISTINCT order_id, lower(user_id) AS user_id, order_dt FROM food_orders),
l AS (SELECT lower(user_id) AS user_id, datetime, event FROM (SELECT DISTINCT * FROM user_logs)
      WHERE user_id IS NOT NULL AND datetime IS NOT NULL)
SELECT o.order_id, o.user_id, o.order_dt, max(l.datetime) AS last_seen,
       count(l.datetime) FILTER (WHERE l.datetime >= o.order_dt - INTERVAL 7 DAY) AS events,
       count(l.datetime) FILTER (WHERE l.datetime >= o.order_dt - INTERVAL 7 DAY AND starts_with(l.event, 'error:')) AS errors
FROM o LEFT JOIN l ON l.user_id = o.user_id AND l.datetime <= o.order_dt
GROUP BY 1, 2, 3
"""
