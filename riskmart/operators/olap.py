"""Roll-up, drill-down, slice, dice, pivot and subtotals over a ``StarSchema``.

Every operation is a single scan with partial aggregation before the shuffle, so skew on day or type adds no cost.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, grouping_id, lit, stack, when

from riskmart.domain import TYPE_NAMES, require_one_of
from riskmart.functions.calendar import (
    PERIODS_OF_DAY,
    STEPS_PER,
    WEEKDAYS,
    period_number,
)
from riskmart.functions.categories import amount_band
from riskmart.functions.expressions import named_columns
from riskmart.operators.measures import (
    MEAN_AMOUNT,
    MEASURES,
    SUMS,
    with_measures,
    totals_by,
)
from riskmart.operators.star import Selection, StarSchema

# The column that each granularity groups by. HOUR is the hour of the day, across all days.
PERIODS = {
    "HOUR": "hour_of_day",
    "DAY": "day_number",
    "WEEK": "week_number",
    "MONTH": "month_number",
}
# A 30-day month does not divide evenly into weeks, so it drills down directly to days.
DRILL_PATH = {"MONTH": "DAY", "WEEK": "DAY", "DAY": "HOUR"}
SLICE_DIMENSIONS = ("type_name", "account_type", "risk_tier")
DEFAULT_SLICE_TYPE = "CASH_OUT"
DEFAULT_DICE_TYPES = ("TRANSFER", "CASH_OUT")

PIVOT_COLUMNS = {
    "type_name": TYPE_NAMES,
    "period_of_day": PERIODS_OF_DAY,
    "day_of_week": WEEKDAYS,
}
PIVOT_ROWS = (*PERIODS.values(), *PIVOT_COLUMNS)
PIVOT_MEASURES = ("tx_count", "total_amount", "fraud_count")


@dataclass(frozen=True)
class Filters:
    """Report filters, combined with AND. None disables a filter, and null values never match an active one."""

    types: tuple[str, ...] | None = None
    fraud_only: bool = False
    is_night: bool | None = None
    step_start: int | None = None
    step_end: int | None = None

    def __post_init__(self) -> None:
        if self.types is not None and not self.types:
            raise ValueError("types must name at least one transaction type")
        for name in self.types or ():
            require_one_of("type", name, TYPE_NAMES)
        if self.step_start is not None and self.step_start < 0:
            raise ValueError("step_start must not be negative")
        if self.step_end is not None and self.step_end < max(1, self.step_start or 0):
            raise ValueError("step_end must be at least 1 and not before step_start")

    def selection(self) -> Selection:
        type_conditions = (
            () if self.types is None else (col("type_name").isin(*self.types),)
        )
        row_conditions = []
        if self.fraud_only:
            row_conditions.append(col("is_fraud_actual") == 1)
        if self.is_night is not None:
            row_conditions.append(col("is_night") == self.is_night)
        if self.step_start is not None:
            row_conditions.append(col("step_number") >= self.step_start)
        if self.step_end is not None:
            row_conditions.append(col("step_number") <= self.step_end)
        return Selection(on_type=type_conditions, on_rows=tuple(row_conditions))


NO_FILTERS = Filters()


class ReportView(NamedTuple):
    """The fact selection and time granularity that define a report."""

    selection: Selection
    granularity: str


def period_column(granularity: str) -> str:
    require_one_of("granularity", granularity, PERIODS)
    return PERIODS[granularity]


def rollup(
    star: StarSchema, granularity: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Aggregate the measures and the mean amount by period."""
    return _aggregate_view(star, ReportView(filters.selection(), granularity))


def _aggregate_view(star: StarSchema, view: ReportView) -> DataFrame:
    grouped = star.rows(view.selection).groupBy(period_column(view.granularity))
    return grouped.agg(*named_columns(**MEASURES, avg_amount=MEAN_AMOUNT))


def rollup_all_levels(star: StarSchema) -> DataFrame:
    """Compute the roll-ups for all four granularities in one scan."""
    hourly_df = star.rows().groupBy(*PERIODS.values()).agg(*named_columns(**SUMS))
    stack_args = ", ".join(
        f"'{granularity}', {column}" for granularity, column in PERIODS.items()
    )
    return (
        hourly_df.selectExpr(
            "*", f"stack({len(PERIODS)}, {stack_args}) AS (granularity, period_no)"
        )
        .groupBy("granularity", "period_no")
        .agg(*named_columns(**MEASURES, avg_amount=MEAN_AMOUNT))
    )


def drill_view(
    level: str, parent_period: int, filters: Filters = NO_FILTERS
) -> ReportView:
    """Build a view that drills down from a month or week to days, or from a day to hours."""
    require_one_of("level", level, DRILL_PATH)
    if level == "MONTH":
        steps = STEPS_PER[level]
        period_selection = Selection(
            on_rows=(
                col("step_number").between(
                    (parent_period - 1) * steps + 1, parent_period * steps
                ),
            )
        )
    else:
        period_selection = Selection(on_period=(col(PERIODS[level]) == parent_period,))
    return ReportView(period_selection & filters.selection(), DRILL_PATH[level])


def drilldown(
    star: StarSchema, level: str, parent_period: int, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Aggregate the measures for each child of ``parent_period``, applying the parent report's filters."""
    view = drill_view(level, parent_period, filters)
    return totals_by(star.rows(view.selection), PERIODS[view.granularity])


def slice_view(dimension: str, value: str, granularity: str) -> ReportView:
    """Build a view filtered to one type or, if the star schema includes accounts, one origin attribute value."""
    require_one_of("dimension", dimension, SLICE_DIMENSIONS)
    conditions = (col(dimension) == value,)
    return ReportView(
        (
            Selection(on_type=conditions)
            if dimension == "type_name"
            else Selection(on_rows=conditions)
        ),
        granularity,
    )


def slice_by(
    star: StarSchema,
    dimension: str,
    value: str,
    granularity: str,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Compute the roll-up for one slice."""
    selection = (
        slice_view(dimension, value, granularity).selection & filters.selection()
    )
    return _aggregate_view(star, ReportView(selection, granularity))


def dice(
    star: StarSchema, granularity: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Aggregate the measures by period and type. Types default to transfers and cash withdrawals."""
    filters = replace(filters, types=filters.types or DEFAULT_DICE_TYPES)
    return totals_by(
        star.rows(filters.selection()), period_column(granularity), "type_name"
    )


def pivot(
    star: StarSchema,
    rows: str,
    columns: str,
    measure: str,
    filters: Filters = NO_FILTERS,
) -> DataFrame:
    """Build a pivot table with a fixed, lowercase column per value. Empty cells are null, or 0 for ``tx_count``."""
    require_one_of("rows", rows, PIVOT_ROWS)
    require_one_of("columns", columns, PIVOT_COLUMNS)
    require_one_of("measure", measure, PIVOT_MEASURES)
    if filters.step_start == 0:
        raise ValueError("A pivot's step_start must be at least 1")
    fill_value = "0" if measure == "tx_count" else "NULL"
    pivot_exprs = {
        value.lower(): f"coalesce(sum({measure}) FILTER (WHERE {columns} = '{value}'), {fill_value})"
        for value in PIVOT_COLUMNS[columns]
    }
    return (
        star.rows(filters.selection()).groupBy(rows).agg(*named_columns(**pivot_exprs))
    )


def aggregate_views(
    star: StarSchema, views: Mapping[str, ReportView], name_column: str
) -> DataFrame:
    """Compute several reports in one scan, aggregating the measures by view name and ``period_no``.

    Facts are first pre-aggregated by period and view membership, so only the aggregates are replicated for
    each view.
    """
    flags = {
        f"in_view_{index}": view.selection.condition()
        for index, view in enumerate(views.values())
    }
    periods = dict.fromkeys(period_column(view.granularity) for view in views.values())
    totals_df = totals_by(
        star.rows(*(view.selection for view in views.values())).withColumns(flags),
        *flags,
        *periods,
    )
    stack_args = [
        field
        for flag, (name, view) in zip(flags, views.items())
        for field in (lit(name), PERIODS[view.granularity], flag)
    ]
    return (
        totals_df.select(
            stack(lit(len(views)), *stack_args).alias(
                name_column, "period_no", "holds"
            ),
            *MEASURES,
        )
        .filter("holds")
        .groupBy(name_column, "period_no")
        .agg(*named_columns(**MEASURES))
    )


def subtotals(star: StarSchema, levels: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Aggregate the measures over named grouping sets. ``level_name`` distinguishes subtotals from nulls in the data."""
    columns = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )
    level_name = lit(None)
    for name, level in levels.items():
        grouping_mask = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in level
        )
        level_name = when(grouping_id() == grouping_mask, name).otherwise(level_name)
    return (
        totals_by(star.rows(), *columns)
        .groupingSets([list(level) for level in levels.values()], *columns)
        .agg(level_name.alias("level_name"), *named_columns(**MEASURES))
        .select("level_name", *columns, *MEASURES)
    )


def amount_cube(typed_facts_df: DataFrame) -> DataFrame:
    """Aggregate by period, type and amount band, deriving week, fortnight and month from each fact's ``step_number``."""
    units = ("WEEK", "FORTNIGHT", "MONTH")
    periods = {unit: period_number("step_number", unit) for unit in units}
    stack_args = ", ".join(f"'{unit}', `{unit}`" for unit in units)
    measures_df = with_measures(typed_facts_df.filter("step_number >= 1"))
    return (
        totals_by(
            measures_df,
            "type_name",
            *named_columns(amount_bin=amount_band("amount"), **periods),
        )
        .selectExpr(
            "*", f"stack({len(units)}, {stack_args}) AS (time_level, period_no)"
        )
        .groupBy("time_level", "period_no", "type_name", "amount_bin")
        .agg(*named_columns(**MEASURES))
    )
