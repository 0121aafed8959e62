"""Commands for running OLAP reports and named queries."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace

from pyspark.sql import DataFrame, SparkSession

from riskmart.cli.common import add_command, add_export_argument, show_or_export
from riskmart.domain import TYPE_NAMES, require_one_of
from riskmart.operators import olap, reports
from riskmart.plans.catalog import named_queries
from riskmart.sources.schemas import SCHEMAS
from riskmart.sources.warehouse import Warehouse
from riskmart.views import read_star, star_with_origin


def register(subparsers) -> None:
    add_command(subparsers, "queries", _list_queries)
    query_parser = add_command(subparsers, "query", _query, "name", "folder")
    table_parser = add_command(subparsers, "table", _show_table, "warehouse")
    table_parser.add_argument("name", choices=SCHEMAS)

    rollup_parser = add_command(subparsers, "rollup", _rollup, "warehouse")
    dice_parser = add_command(subparsers, "dice", _dice, "warehouse")
    slice_parser = add_command(subparsers, "slice", _slice, "warehouse")
    slice_parser.add_argument(
        "--dimension", choices=olap.SLICE_DIMENSIONS, default="type_name"
    )
    slice_parser.add_argument("--value", default=olap.DEFAULT_SLICE_TYPE)
    for parser in (rollup_parser, dice_parser, slice_parser):
        parser.add_argument("--by", choices=olap.PERIODS, default="DAY")

    drilldown_parser = add_command(subparsers, "drilldown", _drilldown, "warehouse")
    drilldown_parser.add_argument("level", choices=olap.DRILL_PATH)
    drilldown_parser.add_argument("parent", type=int)

    pivot_parser = add_command(subparsers, "pivot", _pivot, "warehouse")
    pivot_parser.add_argument("--rows", choices=olap.PIVOT_ROWS, default="day_of_week")
    pivot_parser.add_argument(
        "--columns", choices=olap.PIVOT_COLUMNS, default="type_name"
    )
    pivot_parser.add_argument(
        "--measure", choices=olap.PIVOT_MEASURES, default="total_amount"
    )

    period_parser = add_command(subparsers, "period", _period_report, "warehouse")
    period_parser.add_argument("direction", choices=("first", "last"))
    period_parser.add_argument("count", type=int)
    period_parser.add_argument("unit", choices=olap.PERIODS)
    period_parser.add_argument("--by", choices=olap.PERIODS, help="by default the unit")

    olap_parsers = (
        rollup_parser,
        dice_parser,
        slice_parser,
        drilldown_parser,
        pivot_parser,
        period_parser,
    )
    for parser in olap_parsers:
        _add_filter_arguments(parser)
    for parser in (query_parser, table_parser, *olap_parsers):
        add_export_argument(parser)


def _add_filter_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--types", nargs="+", choices=TYPE_NAMES)
    parser.add_argument("--fraud-only", action="store_true")
    parser.add_argument("--night", action=BooleanOptionalAction)
    parser.add_argument("--from-step", type=int)
    parser.add_argument("--to-step", type=int)


def _parse_filters(options: Namespace) -> olap.Filters:
    types = options.types and tuple(options.types)
    return olap.Filters(
        types, options.fraud_only, options.night, options.from_step, options.to_step
    )


def _read_star(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_star(Warehouse(spark, options.warehouse))


def _list_queries(spark: SparkSession, options: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a directory of tables without modifying them."""
    queries = named_queries()
    require_one_of("name", options.name, queries)
    show_or_export(queries[options.name](spark, options.folder), options)


def _show_table(spark: SparkSession, options: Namespace) -> None:
    """Show or export a stored table, such as rejected_lines or live_ticker."""
    show_or_export(Warehouse(spark, options.warehouse).table(options.name), options)


def _rollup(spark: SparkSession, options: Namespace) -> None:
    """Aggregate transactions by hour of day, day, week or month."""
    show_or_export(
        olap.rollup(_read_star(spark, options), options.by, _parse_filters(options)),
        options,
    )


def _drilldown(spark: SparkSession, options: Namespace) -> None:
    """Drill down from a month or week to days, or from a day to hours."""
    show_or_export(
        olap.drilldown(
            _read_star(spark, options),
            options.level,
            options.parent,
            _parse_filters(options),
        ),
        options,
    )


def _slice(spark: SparkSession, options: Namespace) -> None:
    """Roll up a single transaction type, origin account type or origin risk tier."""
    warehouse = Warehouse(spark, options.warehouse)
    star_df = (
        read_star(warehouse)
        if options.dimension == "type_name"
        else star_with_origin(warehouse)
    )
    show_or_export(
        olap.slice_by(
            star_df,
            options.dimension,
            options.value,
            options.by,
            _parse_filters(options),
        ),
        options,
    )


def _dice(spark: SparkSession, options: Namespace) -> None:
    """Aggregate the selected transaction types by period and type."""
    show_or_export(
        olap.dice(_read_star(spark, options), options.by, _parse_filters(options)),
        options,
    )


def _pivot(spark: SparkSession, options: Namespace) -> None:
    """Build a pivot table for a single measure."""
    pivot_df = olap.pivot(
        _read_star(spark, options),
        options.rows,
        options.columns,
        options.measure,
        _parse_filters(options),
    )
    show_or_export(pivot_df, options)


def _period_report(spark: SparkSession, options: Namespace) -> None:
    """Report on the first or last N hours, days, weeks or months."""
    warehouse = Warehouse(spark, options.warehouse)
    report = reports.PeriodReport(
        options.direction,
        options.count,
        options.unit,
        options.by,
        _parse_filters(options),
    )
    coverage = reports.get_step_coverage(warehouse.table("fact_transactions"))
    show_or_export(
        reports.run_period_reports(
            read_star(warehouse), coverage, {"report": report}
        ).drop("report_name"),
        options,
    )
