"""Discover the named queries, and the independent reference SQL that defines the expected results of most of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from riskmart.plans import (
    clusters,
    dashboard,
    drift,
    health,
    loads,
    models,
    olap,
    rules,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (loads, health, olap, dashboard, models, clusters, rules, drift, streams)
_SQL = resources.files("riskmart.plans") / "sql"


def named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Map query names to DuckDB statements that compute the expected results from the input tables.

    A file in ``sql`` may reference any file in ``sql/shared`` as a table; these dependencies are prepended as CTEs.
    """
    shared_sql = _read_sql_files(_SQL / "shared")

    def resolve_dependencies(sql: str) -> list[str]:
        direct_deps = [
            name
            for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
            if name in shared_sql
        ]
        return [
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(shared_sql[name]), name)
        ]

    def prepend_ctes(sql: str) -> str:
        ctes = ",\n".join(
            f"{name} AS (\n{shared_sql[name]})"
            for name in dict.fromkeys(resolve_dependencies(sql))
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql

    return {name: prepend_ctes(sql) for name, sql in _read_sql_files(_SQL).items()}


def _read_sql_files(sql_dir) -> dict[str, str]:
    files = sorted(
        (file for file in sql_dir.iterdir() if file.name.endswith(".sql")),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
