"""OLAP reports. Unless stated otherwise, each query includes all facts with a known time and type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskmart.functions.expressions import map_values
from riskmart.operators import olap, reports, requests
from riskmart.operators.measures import MEASURES, totals_by
from riskmart.operators.olap import Filters
from riskmart.operators.reports import PeriodReport
from riskmart.sources.exports import export_csv, export_each, read_export
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import materialize, new_folder
from riskmart.views import read_star, star_with_origin, typed_facts


def rollup_time_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction count, amount and confirmed fraud by hour of day, day, week and 30-day month."""
    return olap.rollup_all_levels(read_star(Warehouse(spark, data_dir)))


def rollup_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up confirmed daytime transfer fraud by day for steps 350 to 1000."""
    filters = Filters(
        types=("TRANSFER",),
        fraud_only=True,
        is_night=False,
        step_start=350,
        step_end=1000,
    )
    return olap.rollup(read_star(Warehouse(spark, data_dir)), "DAY", filters)


def drilldown_to_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from month 1 and week 3 to daily totals."""
    parents = {"MONTH": 1, "WEEK": 3}
    views = {level: olap.drill_view(level, parent) for level, parent in parents.items()}
    return olap.aggregate_views(
        read_star(Warehouse(spark, data_dir)), views, "parent_level"
    ).select(
        "parent_level",
        col("period_no").alias("day_number"),
        map_values("parent_level", parents).alias("parent_no"),
        *MEASURES,
    )


def drilldown_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down from day 15 to hourly totals, filtered to steps 343 to 720."""
    return olap.drilldown(
        read_star(Warehouse(spark, data_dir)),
        "DAY",
        15,
        Filters(step_start=343, step_end=720),
    )


def slice_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals for cash withdrawals."""
    return olap.slice_by(
        read_star(Warehouse(spark, data_dir)),
        "type_name",
        olap.DEFAULT_SLICE_TYPE,
        "WEEK",
    )


def slice_by_origin_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly totals for two slices: customer origin accounts and high-risk origin accounts."""
    slices = {"account_type": "CUSTOMER", "risk_tier": "HIGH"}
    views = {
        name: olap.slice_view(name, value, "WEEK") for name, value in slices.items()
    }
    return olap.aggregate_views(
        star_with_origin(Warehouse(spark, data_dir)), views, "slice_name"
    ).select(
        "slice_name",
        col("period_no").alias("week_number"),
        map_values("slice_name", slices).alias("slice_value"),
        *MEASURES,
    )


def dice_night_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate confirmed night-time fraud in transfers and cash withdrawals by day and type."""
    return olap.dice(
        read_star(Warehouse(spark, data_dir)),
        "DAY",
        Filters(fraud_only=True, is_night=True),
    )


def pivot_amount_weekday_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot total amount, with weekdays as rows and transaction types as columns."""
    return olap.pivot(
        read_star(Warehouse(spark, data_dir)),
        "day_of_week",
        "type_name",
        "total_amount",
    )


def pivot_count_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot transaction counts, with days as rows and periods of the day as columns."""
    return olap.pivot(
        read_star(Warehouse(spark, data_dir)), "day_number", "period_of_day", "tx_count"
    )


def pivot_fraud_week_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot confirmed cash-out fraud counts, with weeks as rows and weekdays as columns."""
    star = read_star(Warehouse(spark, data_dir))
    return olap.pivot(
        star, "week_number", "day_of_week", "fraud_count", Filters(types=("CASH_OUT",))
    )


def cube_week_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by week and type, with subtotals for each dimension and a grand total."""
    grouping_sets = {
        "week_type": ("week_number", "type_name"),
        "week": ("week_number",),
        "type": ("type_name",),
        "all": (),
    }
    return olap.subtotals(read_star(Warehouse(spark, data_dir)), grouping_sets)


def cube_time_type_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts with a known type by time, type and amount band, at week, fortnight and month granularity."""
    return olap.amount_cube(typed_facts(Warehouse(spark, data_dir)))


def subtotals_month_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with monthly subtotals and a grand total."""
    grouping_sets = {
        "day": ("month_number", "day_number"),
        "month": ("month_number",),
        "all": (),
    }
    return olap.subtotals(
        read_star(Warehouse(spark, data_dir)), grouping_sets
    ).withColumnRenamed("month_number", "month_no")


def preset_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four standard fraud reports, each with fraud rates and a total row."""
    return reports.run_preset_reports(read_star(Warehouse(spark, data_dir)))


def period_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run reports for the first months and last days, flag partial coverage, and export them as CSV."""
    warehouse = Warehouse(spark, data_dir)
    report_specs = {
        "first_month": PeriodReport("first", 1, "MONTH"),
        "first_3_months": PeriodReport("first", 3, "MONTH"),
        "cash_out_first_month": PeriodReport(
            "first", 1, "MONTH", "WEEK", Filters(types=("CASH_OUT",))
        ),
        "transfer_last_7_days": PeriodReport(
            "last", 7, "DAY", filters=Filters(types=("TRANSFER",))
        ),
    }
    coverage = reports.get_step_coverage(warehouse.table("fact_transactions"))
    results = materialize(
        reports.run_period_reports(read_star(warehouse), coverage, report_specs)
    )
    export_each(
        results, new_folder(spark, "period-reports"), "report_name", ["period_no"]
    )
    return results


def olap_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export totals by day and type as quoted CSV, then read them back."""
    group_keys = ["day_number", "type_name"]
    report = totals_by(read_star(Warehouse(spark, data_dir)).rows(), *group_keys)
    export_dir = new_folder(spark, "export")
    export_csv(report, export_dir, group_keys)
    # type_name is never null, so an empty CSV value in that column represents an empty string.
    return read_export(spark, export_dir, report.schema).fillna({"type_name": ""})


def olap_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report request and return its acceptance status and any rejection reason."""
    validated_df = requests.validate_requests(
        Warehouse(spark, data_dir).table("olap_requests")
    )
    return validated_df.select("request_id", "is_accepted", "reason")


def olap_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute all accepted roll-up, drill-down, slice and dice requests."""
    warehouse = Warehouse(spark, data_dir)
    return requests.execute_requests(
        warehouse.table("olap_requests"), read_star(warehouse).rows()
    )
