"""DuckDB expression snippets shared by the SQL statements of every domain."""


def exact_mean(x: str, scale: int = 2, precision: int = 9) -> str:
    """Mean of a decimal column rounded half away from zero from the exact quotient,
    computed in integer units of the last place."""
    units = f"CAST({x} * {10 ** scale} AS BIGINT)"
    s, n = f"sum({units})", f"count({units})"
    q = f"((2 * abs({s}) + {n}) // (2 * {n})) * sign({s})"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * {1 / 10 ** scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def money(x: str, precision: int = 9, scale: int = 2) -> str:
    """Double to decimal from its 15-significant-digit text."""
    return f"CAST(printf('%.15g', {x}) AS DECIMAL({precision},{scale}))"


UUID_RE = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"


def derived_uuid(*cols: str) -> str:
    """The lower-case UUID text the jobs derive from a natural key."""
    h = f"md5(to_json([{', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}]))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


_UUID_BARE = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"
_INT = "('UBIGINT', 'BIGINT')"
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def _uuid_at(doc: str, path: str) -> str:
    return (f"(json_type({doc}, '{path}') = 'VARCHAR' AND "
            f"regexp_full_match({doc} ->> '{path}', {_UUID_BARE}))")


def _opt_int_at(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}') IN {_INT} OR json_type({doc}, '{path}') = 'NULL', true)"


_SHAPE = f"""CASE routine
  WHEN 'log_work' THEN json_type(args) = 'OBJECT' AND {_uuid_at('args', '$.employee_id')}
    AND {_uuid_at('args', '$.project_id')} AND json_type(args, '$.work_date') = 'VARCHAR'
    AND regexp_full_match(args ->> '$.work_date', '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    AND try_strptime(args ->> '$.work_date', '%Y-%m-%d') IS NOT NULL AND {_opt_int_at('args', '$.worked_hours')}
  WHEN 'add_payment' THEN json_type(args) = 'OBJECT' AND json_type(args, '$.order_id') IN {_INT}
    AND json_type(args, '$.sum') IN {_NUM}
  WHEN 'update_employees_rate' THEN json_type(args) = 'ARRAY' AND coalesce(list_bool_and(list_transform(
    json_extract(args, '$[*]'), lambda e: json_type(e) = 'OBJECT' AND {_uuid_at('e', '$.employee_id')}
    AND {_opt_int_at('e', '$.rate_change')})), true)
  WHEN 'close_project' THEN json_type(args) = 'OBJECT' AND {_uuid_at('args', '$.project_id')}
  WHEN 'add_order' THEN json_type(args) = 'OBJECT' AND {_uuid_at('args', '$.user_id')}
    AND json_type(args, '$.device_type') = 'VARCHAR' AND json_type(args, '$.total_cost') IN {_NUM}
  WHEN 'indexing_salary' THEN json_type(args) = 'OBJECT' AND json_type(args, '$.p') IN {_INT}
  ELSE true END"""

# Every logged call with its status, as a CTE named `calls`.
CALLS_CTE = f"""calls AS (
  SELECT *, CASE WHEN NOT coalesce(json_valid(args), false) THEN 'invalid_json'
                 WHEN NOT coalesce({_SHAPE}, false) THEN 'bad_shape' ELSE 'ok' END AS status
  FROM routine_calls)"""


def trunc_div(a: str, b: str) -> str:
    return f"(sign({a}) * sign({b}) * (abs({a}) // abs({b})))"
