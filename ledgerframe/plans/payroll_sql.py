"""DuckDB statements of what the payroll reports return."""

from ledgerframe.plans import sql_common as q

_LOG_ENTRIES = f"""WITH {q.CALLS_CTE},
entries AS (
  SELECT call_id, called_at, lower(args ->> '$.employee_id') AS employee_id,
         lower(args ->> '$.project_id') AS project_id, CAST(args ->> '$.work_date' AS DATE) AS work_date,
         CAST(args ->> '$.worked_hours' AS BIGINT) AS worked_hours
  FROM calls WHERE routine = 'log_work' AND status = 'ok'),
judged AS (
  SELECT e.*, CASE WHEN p.is_active = false THEN 'Project already closed'
                   WHEN e.worked_hours < 1 OR e.worked_hours > 24 THEN 'Invalid hours' END AS message
  FROM entries e LEFT JOIN projects p ON lower(p.id) = e.project_id)"""

_CLOSES = f"""{q.CALLS_CTE},
closes AS (
  SELECT c.call_id, c.called_at, p.id AS project_id, lower(p.id) AS project_key, p.is_active, p.estimated_time
  FROM calls c JOIN projects p ON lower(p.id) = lower(c.args ->> '$.project_id')
  WHERE c.routine = 'close_project' AND c.status = 'ok'),
judged_closes AS (
  SELECT *, call_id = min(call_id) OVER (PARTITION BY project_key) AND coalesce(is_active, true) AS ok FROM closes),
stats AS (
  SELECT lower(project_id) AS project_key, sum(work_hours) AS hours, count(employee_id) AS n
  FROM work_logs GROUP BY 1),
bonus AS (
  SELECT j.project_id, j.project_key, j.called_at,
         least((3 * (j.estimated_time - s.hours)) // (4 * s.n), 16) AS bonus
  FROM judged_closes j JOIN stats s ON s.project_key = j.project_key
  WHERE j.ok AND j.estimated_time IS NOT NULL AND s.n > 0 AND 3 * (j.estimated_time - s.hours) > 0)"""

ROUTINE_CALL_VALIDATION = f"WITH {q.CALLS_CTE} SELECT call_id, routine, status FROM calls"

WORK_LOG_INTAKE = _LOG_ENTRIES + """
SELECT call_id, employee_id, project_id, work_date, CAST(worked_hours AS INTEGER) AS work_hours,
       coalesce(worked_hours > 16, false) OR coalesce(work_date > CAST(called_at AS DATE), false)
         OR coalesce(work_date < CAST(called_at AS DATE) - 7, false) AS required_review,
       false AS is_paid
FROM judged WHERE message IS NULL
"""

PROJECT_CLOSING = "WITH " + _CLOSES + """
SELECT w.employee_id, b.project_id, CAST(b.called_at AS DATE) AS work_date, CAST(b.bonus AS INTEGER) AS work_hours,
       false AS required_review, false AS is_paid
FROM bonus b JOIN (SELECT DISTINCT lower(project_id) AS project_key, employee_id FROM work_logs
                   WHERE employee_id IS NOT NULL) w ON w.project_key = b.project_key
WHERE b.bonus > 0
"""

PAYROLL_REJECTIONS = _LOG_ENTRIES + ", " + _CLOSES.replace(q.CALLS_CTE + ",", "", 1) + """
SELECT call_id, 'log_work' AS routine, message FROM judged WHERE message IS NOT NULL
UNION ALL
SELECT call_id, 'close_project' AS routine, 'Project already closed' AS message FROM judged_closes WHERE NOT ok
"""

BEST_PROJECT_WORKERS = """
WITH sums AS (
  SELECT w.project_id, e.name, sum(w.work_hours) AS work_hours
  FROM work_logs w JOIN employees e ON e.id = w.employee_id GROUP BY 1, 2 HAVING sum(w.work_hours) IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY work_hours DESC, name) AS r FROM sums)
SELECT project_id, name AS employee, CAST(work_hours AS BIGINT) AS work_hours FROM ranked WHERE r <= 3
"""

MONTH_SALARY = """
WITH h AS (
  SELECT employee_id, sum(work_hours) AS worked_hours FROM work_logs
  WHERE required_review = false AND is_paid = false AND work_date BETWEEN DATE '2023-11-01' AND DATE '2023-12-31'
  GROUP BY 1)
SELECT h.employee_id AS id, CAST(h.worked_hours AS BIGINT) AS worked_hours,
       CAST(CASE WHEN h.worked_hours <= 160 THEN CAST(e.rate AS DECIMAL(20,2)) * h.worked_hours
            ELSE CAST(e.rate AS DECIMAL(20,2)) * 160 + CAST(e.rate AS DECIMAL(20,2)) * (h.worked_hours - 160) * 1.25
            END AS DECIMAL(9,2)) AS salary
FROM h JOIN employees e ON e.id = h.employee_id
"""

RATE_INDEXING = f"""
WITH s AS (SELECT sum(rate) AS total, count(rate) AS n FROM employees)
SELECT id, name, CAST(rate + CASE WHEN rate * s.n < s.total THEN {q.trunc_div('rate * 7', '100')}
                                  ELSE {q.trunc_div('rate * 5', '100')} END AS INTEGER) AS rate
FROM employees, s
"""

RATE_HISTORY_SEED = """
SELECT row_number() OVER (ORDER BY id) AS id, id AS employee_id, rate, DATE '2020-12-26' AS from_date
FROM employees WHERE rate IS NOT NULL
"""

_RATE_FOLD = f"""WITH RECURSIVE {q.CALLS_CTE},
elements AS (
  SELECT call_id, unnest(json_extract(args, '$[*]')) AS e,
         unnest(generate_series(1, len(json_extract(args, '$[*]')))) AS position
  FROM calls WHERE routine = 'update_employees_rate' AND status = 'ok'),
ch AS (
  SELECT x.call_id, CAST(x.position AS INTEGER) AS position, m.id AS employee_id, m.rate AS start_rate,
         CAST(x.e ->> '$.rate_change' AS BIGINT) AS rate_change,
         row_number() OVER (PARTITION BY m.id ORDER BY x.call_id, x.position) AS rn
  FROM elements x JOIN employees m ON lower(m.id) = lower(x.e ->> '$.employee_id')),
f(employee_id, rn, call_id, position, rate) AS (
  SELECT employee_id, rn, call_id, position,
         start_rate + {q.trunc_div('start_rate * rate_change', '100')} FROM ch WHERE rn = 1
  UNION ALL
  SELECT ch.employee_id, ch.rn, ch.call_id, ch.position, f.rate + {q.trunc_div('f.rate * ch.rate_change', '100')}
  FROM f JOIN ch ON ch.employee_id = f.employee_id AND ch.rn = f.rn + 1)"""

RATE_HISTORY_FROM_CHANGES = _RATE_FOLD + """
SELECT CAST(call_id AS BIGINT) AS call_id, position, employee_id, CAST(rate AS INTEGER) AS rate,
       DATE '2024-04-01' AS from_date
FROM f WHERE rate IS NOT NULL
"""

RATE_CHANGES_APPLY = _RATE_FOLD + """,
last AS (SELECT employee_id, arg_max_null(rate, rn) AS rate, true AS hit FROM f GROUP BY 1)
SELECT e.id, e.name, CAST(CASE WHEN l.hit THEN l.rate ELSE e.rate END AS INTEGER) AS rate
FROM employees e LEFT JOIN last l ON l.employee_id = e.id
"""

PROJECT_LABOUR_COST = _RATE_FOLD + "," + _LOG_ENTRIES.split(q.CALLS_CTE + ",", 1)[1] + """,
history AS (
  SELECT lower(id) AS employee_id, rate, DATE '2020-12-26' AS since, 0 AS call_id, 0 AS position
  FROM employees WHERE rate IS NOT NULL
  UNION ALL
  SELECT lower(f.employee_id), f.rate, CAST(c.called_at AS DATE), f.call_id, f.position
  FROM f JOIN routine_calls c USING (call_id) WHERE f.rate IS NOT NULL),
work AS (
  SELECT lower(employee_id) AS employee_id, lower(project_id) AS project_id, work_date, coalesce(work_hours, 0) AS hours
  FROM work_logs
  UNION ALL
  SELECT employee_id, project_id, work_date, coalesce(worked_hours, 0) FROM judged WHERE message IS NULL),
priced AS (
  SELECT w.*, (SELECT max((h.since, h.call_id, h.position, h.rate)) FROM history h
               WHERE h.employee_id = w.employee_id AND h.since <= w.work_date) AS h
  FROM work w)
SELECT project_id, CAST(date_trunc('month', work_date) AS DATE) AS month, CAST(sum(hours) AS BIGINT) AS hours,
       CAST(sum(hours * coalesce(h[4], 0)) AS BIGINT) AS cost,
       CAST(sum(CASE WHEN h IS NULL THEN hours ELSE 0 END) AS BIGINT) AS unpriced_hours
FROM priced GROUP BY 1, 2
"""

PROJECT_OVERRUNS = _LOG_ENTRIES + """,
work AS (
  SELECT lower(project_id) AS k, work_date, coalesce(work_hours, 0) AS h FROM work_logs
  UNION ALL SELECT project_id, work_date, coalesce(worked_hours, 0) FROM judged WHERE message IS NULL),
days AS (SELECT k, work_date, sum(sum(h)) OVER (PARTITION BY k ORDER BY work_date) AS total FROM work GROUP BY 1, 2)
SELECT p.id AS project_id, p.estimated_time,
       CAST(coalesce((SELECT sum(h) FROM work WHERE k = lower(p.id)), 0) AS BIGINT) AS hours,
       (SELECT min(work_date) FROM days WHERE k = lower(p.id) AND total > p.estimated_time) AS over_on
FROM projects p
"""
