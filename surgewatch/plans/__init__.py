"""Composed jobs and one entry point per named query.

Every entry point takes ``(spark, tables_dir)`` -- the folder holding the publication's tables
as Parquet -- plus optional settings, and returns a DataFrame.  SQL files beside a module state
the same results in plain SQL over tables registered under their own names; the tests run them
in DuckDB and compare.
"""

from __future__ import annotations

import importlib

_SQL_MODULES = ("detection", "coverage", "history_reports", "model", "loads", "exports",
                "quality", "stories", "streams", "audience", "similar_queries",
                "patterns")


def query_sql(name: str) -> str | None:
    """The plain-SQL statement ``<NAME>_SQL`` of a query, or None when it has none."""
    for module in _SQL_MODULES:
        try:
            mod = importlib.import_module(f"{__name__}.{module}")
        except ModuleNotFoundError:
            continue
        text = getattr(mod, f"{name.upper()}_SQL", None)
        if text is not None:
            return text
    return None
