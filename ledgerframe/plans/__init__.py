"""Domain jobs. Each module holds DataFrame-to-DataFrame operators for one domain
and `*_job(spark, folder)` functions that read the raw tables from a folder and run
one report or build end to end."""

import importlib

_SQL_MODULES = ("cars_sql", "cafe_sql", "payroll_sql", "delivery_sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query `name` returns, over views named after the raw
    tables; used to test the Spark jobs against an independent engine."""
    for module in _SQL_MODULES:
        mod = importlib.import_module(f"ledgerframe.plans.{module}")
        if hasattr(mod, name.upper()):
            return getattr(mod, name.upper())
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    names = []
    for module in _SQL_MODULES:
        mod = importlib.import_module(f"ledgerframe.plans.{module}")
        names += [n.lower() for n in dir(mod) if n.isupper() and not n.startswith("_")]
    return sorted(names)
