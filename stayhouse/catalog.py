"""Registry of built-in queries and their reference SQL.

The reference SQL targets DuckDB and favors clarity over scalability. It lives in the `sql/` directory
next to each package's `queries` module. Tests check each query's output against its reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "quality",
    "loading",
    "collection",
    "marts",
    "revenue",
    "market",
    "models",
    "streaming",
    "plans",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [import_module(f"stayhouse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, if any. The SQL expects views named after the dataset's tables."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
