"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

INFINITY = "double('Infinity')"


def named_columns(**expressions: str) -> list[Column]:
    """Build a column from each SQL expression, aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def map_values(column: str, mapping: Mapping) -> Column:
    """Look up a column's values in a small static mapping. Unmatched values become null."""
    return coalesce(
        *(when(col(column) == key, value) for key, value in mapping.items()), lit(None)
    )


def sql_string_list(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals. Values are not escaped, so pass only library constants."""
    return ", ".join(f"'{value}'" for value in values)


def double(value: float) -> str:
    """Format a finite number as a double literal that round-trips exactly through Spark."""
    return f"({float(value)!r}D)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a naive datetime as a literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def group_key(columns: Iterable[str]) -> str:
    """Combine zero or more grouping columns into a struct for use as a null-safe join key."""
    return f"struct({', '.join(columns) or 'true AS whole'})"


def is_among(value: str, numbers: Iterable[int]) -> str:
    """Build an ``IN`` predicate over integers, or ``false`` if ``numbers`` is empty."""
    in_list = ", ".join(f"{number:d}L" for number in sorted(numbers))
    return f"({value} IN ({in_list}))" if in_list else "false"


def is_finite(value: str) -> str:
    """Build a predicate that excludes both infinities and NaN, which Spark sorts above infinity."""
    return f"({value} > -{INFINITY} AND {value} < {INFINITY})"


def is_valid_amount(value: str) -> str:
    """Build a predicate that matches finite, non-negative values.

    Spark treats -0.0 and 0.0 as equal but Parquet pushdown filters do not, so the lower bound must be -0.0.
    """
    return f"({value} >= double('-0.0') AND {value} < {INFINITY})"


def signed_log(value: str) -> str:
    """Apply a sign-preserving log transform to compress the long tail of monetary values."""
    return f"(signum({value}) * log1p(abs({value})))"


def weighted_sum(values: Iterable[str], weights: Iterable[float]) -> str:
    return " + ".join(
        f"{value} * {double(weight)}"
        for value, weight in zip(values, weights, strict=True)
    )


def total(value: str) -> str:
    """Sum an expression, returning 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if ``denominator`` is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"
