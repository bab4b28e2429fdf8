"""Catalog of queries and their reference SQL.

The SQL in ``sql/`` runs in DuckDB over views named after the input tables. It is written for clarity rather than
scale, and the tests validate each query against it. ``$name`` expands to the subquery in ``sql/shared/name.sql``.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillguard.queries import (
    cleaning,
    evaluation,
    features,
    losses,
    messages,
    registry,
    streams,
    training,
)

QUERY_MODULES = (
    cleaning,
    features,
    training,
    evaluation,
    losses,
    registry,
    messages,
    streams,
)

_SQL_DIR = files(__package__) / "sql"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the reference SQL for every query with an exact result, keyed by query name."""
    entries = sorted(
        (entry for entry in _SQL_DIR.iterdir() if entry.is_file()),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): expand_subqueries(
            entry.read_text(encoding="utf-8")
        )
        for entry in entries
    }


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with its shared subquery."""

    def load_subquery(match: re.Match) -> str:
        return (
            "(\n"
            + expand_subqueries(
                (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text(encoding="utf-8")
            )
            + ")"
        )

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
