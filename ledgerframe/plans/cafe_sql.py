"""DuckDB statements of what the cafe reports return."""

from ledgerframe.plans import sql_common as q

_TYPES = "('coffee_shop', 'restaurant', 'bar', 'pizzeria')"

CAFE_REPORT_QUARANTINE = f"""
SELECT *, CASE WHEN type IS NULL OR type NOT IN {_TYPES} THEN 'type'
               WHEN avg_check IS NULL THEN 'avg_check_null' ELSE 'location_null' END AS reason
FROM (SELECT DISTINCT * FROM cafe_reports)
WHERE type IS NULL OR type NOT IN {_TYPES} OR avg_check IS NULL OR latitude IS NULL OR longitude IS NULL
"""

CAFE_MANAGERS = f"""
SELECT {q.derived_uuid('manager', 'manager_phone')} AS manager_uuid, manager AS name, manager_phone AS phone
FROM (SELECT DISTINCT manager, manager_phone FROM (SELECT DISTINCT * FROM cafe_reports)
      WHERE type IN {_TYPES} AND avg_check IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
"""
