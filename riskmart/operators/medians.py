"""Exact medians of groups too large for the built-in, which holds a whole group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmart.functions.expressions import group_key, named_columns
from riskmart.operators.joins import lookup
from riskmart.operators.ordering import order_by_value
from riskmart.sources.workspace import materialize

# The sketch's ranks are off by at most 1 / _ACCURACY of a group, well inside this margin around the middle.
_ACCURACY = 2_000
_MARGIN = 0.002


def exact_medians(
    rows: DataFrame, within: Sequence[str], column: str, *, row_id: str
) -> DataFrame:
    """One ``median`` per group of a finite, non-null column. ``rows`` is read twice.

    A quantile sketch brackets the middle of each group. Moving every other value to the nearer end of the
    bracket keeps the median, and leaves only 0.4% of the values to be shuffled and sorted.
    """
    keyed = rows.selectExpr(f"{group_key(within)} AS grp", f"{column} AS value", row_id)
    bracket = f"percentile_approx(value, array({0.5 - _MARGIN}D, {0.5 + _MARGIN}D), {_ACCURACY})"
    brackets = materialize(
        keyed.groupBy("grp").agg(*named_columns(size="count(*)", bracket=bracket))
    )
    values = (
        lookup(keyed, brackets, "grp", row_id=row_id)
        .groupBy(
            "grp",
            "size",
            *named_columns(value="least(greatest(value, bracket[0]), bracket[1])"),
        )
        .agg(*named_columns(copies="count(*)"))
    )
    lower, upper = (
        f"min(value) FILTER (WHERE reached >= {rank})"
        for rank in ("(size + 1) div 2", "size div 2 + 1")
    )
    return (
        order_by_value(values, ["value"], within=["grp"])
        .running_totals(reached="copies")
        .groupBy("grp")
        .agg(*named_columns(median=f"{lower} / 2 + {upper} / 2"))
        .select(*(f"grp.{name}" for name in within), "median")
    )
