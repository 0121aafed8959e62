"""Preset fraud reports, and reports on the first or last N hours, days, weeks or months."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskmart.domain import require_between, require_one_of
from riskmart.functions.calendar import STEPS_PER
from riskmart.functions.expressions import named_columns
from riskmart.operators.measures import MEASURES
from riskmart.operators.olap import (
    NO_FILTERS,
    PERIODS,
    Filters,
    ReportView,
    aggregate_views,
)
from riskmart.operators.star import Selection, StarSchema
from riskmart.sources.workspace import create_small_df

# Granularity and filters for each preset report.
PRESETS = {
    "weekly": ("WEEK", NO_FILTERS),
    "cashout": ("DAY", Filters(types=("CASH_OUT",))),
    "transfer": ("WEEK", Filters(types=("TRANSFER",))),
    "night": ("DAY", Filters(is_night=True)),
}


def run_preset_reports(star: StarSchema) -> DataFrame:
    """Aggregate each preset report by period and in total, with fraud rates over all facts and labelled facts."""
    views = {
        name: ReportView(filters.selection(), granularity)
        for name, (granularity, filters) in PRESETS.items()
    }
    return (
        aggregate_views(star, views, "report_name")
        .groupingSets(
            [["report_name", "period_no"], ["report_name"]], "report_name", "period_no"
        )
        .agg(*named_columns(is_total="grouping(period_no) = 1", **MEASURES))
        .selectExpr(
            "report_name",
            "is_total",
            "period_no",
            *MEASURES,
            "fraud_count / tx_count AS fraud_rate",
            "try_divide(fraud_count, labelled_count) AS labelled_fraud_rate",
        )
    )


class StepCoverage(NamedTuple):
    """The minimum and maximum step in the warehouse; both are 0 if it has no steps."""

    first_step: int
    last_step: int


class StepRange(NamedTuple):
    range_start: int
    range_end: int
    is_partial: bool


def get_step_coverage(facts: DataFrame) -> StepCoverage:
    return StepCoverage(
        *facts.selectExpr(
            "coalesce(min(step_number), 0)", "coalesce(max(step_number), 0)"
        ).first()
    )


@dataclass(frozen=True)
class PeriodReport:
    """A report such as "the last 7 days", grouped by ``unit`` unless ``granularity`` is given."""

    direction: str
    count: int
    unit: str
    granularity: str | None = None
    filters: Filters = NO_FILTERS

    def __post_init__(self) -> None:
        require_one_of("direction", self.direction, ("first", "last"))
        require_between("count", self.count, 1, 30)
        require_one_of("unit", self.unit, PERIODS)
        require_one_of("granularity", self.granularity or self.unit, PERIODS)

    def step_range(self, coverage: StepCoverage) -> StepRange:
        """Return the requested step range, flagged as partial if the warehouse does not fully cover it."""
        step_count = self.count * STEPS_PER[self.unit]
        end = step_count if self.direction == "first" else coverage.last_step
        start = end - step_count + 1
        return StepRange(
            max(1, start),
            end,
            not (coverage.first_step <= start and end <= coverage.last_step),
        )


def run_period_reports(
    star: StarSchema, coverage: StepCoverage, reports: Mapping[str, PeriodReport]
) -> DataFrame:
    """Return the measures per report and period, along with each report's step range."""
    step_ranges = {
        name: report.step_range(coverage) for name, report in reports.items()
    }
    views = {
        name: ReportView(
            Selection(on_rows=(col("step_number").between(*step_ranges[name][:2]),))
            & report.filters.selection(),
            report.granularity or report.unit,
        )
        for name, report in reports.items()
    }
    step_ranges_df = create_small_df(
        star.times.sparkSession,
        [(name, *step_range) for name, step_range in step_ranges.items()],
        "report_name string, range_start int, range_end int, is_partial boolean",
    )
    results = aggregate_views(star, views, "report_name").join(
        step_ranges_df, "report_name"
    )
    return results.select("report_name", "period_no", *StepRange._fields, *MEASURES)
