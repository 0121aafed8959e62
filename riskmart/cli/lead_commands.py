"""Commands for investigating alerts, individual transactions and drift events."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from riskmart.cli.common import (
    add_command,
    add_export_argument,
    add_settings_arguments,
    show_or_export,
    print_json,
    parse_settings,
)
from riskmart.operators import alerts, drift, listings
from riskmart.operators.rules import DRIFT_SETTINGS, RuleSettings
from riskmart.sources.warehouse import Warehouse
from riskmart.views import read_alert_feed, read_dimensions, typed_facts


def register(subparsers) -> None:
    add_command(subparsers, "alerts", _show_alerts, "warehouse").add_argument(
        "--after",
        nargs=2,
        type=int,
        metavar=("TX_ID", "DRIFT_ID"),
        help="the cursors of the previous page",
    )
    recent_parser = add_command(subparsers, "recent", _list_recent_facts, "warehouse")
    recent_parser.add_argument("--limit", type=int, default=20)
    recent_parser.add_argument("--flagged-only", action="store_true")
    search_parser = add_command(subparsers, "search", _search_facts, "warehouse")
    search_parser.add_argument("terms", nargs="+")

    compare_parser = add_command(
        subparsers, "compare-drift", _compare_drift, "warehouse"
    )
    explain_parser = add_command(
        subparsers, "explain-drift", _explain_drift, "warehouse"
    )
    add_settings_arguments(explain_parser, DRIFT_SETTINGS)
    for parser, window in (
        (compare_parser, drift.COMPARISON_WINDOW),
        (explain_parser, drift.EVENT_WINDOW),
    ):
        parser.add_argument("drift_id", type=int)
        parser.add_argument(
            "--window", type=int, default=window, help="steps on each side"
        )
    for parser in (recent_parser, search_parser, compare_parser, explain_parser):
        add_export_argument(parser)


def _get_drift_event(warehouse: Warehouse, drift_id: int) -> DataFrame:
    event_df = warehouse.table("fact_drift_events").filter(col("drift_id") == drift_id)
    if event_df.isEmpty():
        raise ValueError(f"There is no drift event {drift_id}")
    return event_df


def _show_alerts(spark: SparkSession, options: Namespace) -> None:
    """Print the next page of the alert feed, or only the initial cursors if none are given."""
    alerts_df, max_ids = read_alert_feed(Warehouse(spark, options.warehouse))
    page, cursors = alerts.next_page(
        alerts_df, options.after and alerts.Cursors(*options.after), max_ids
    )
    print_json(
        {"items": [item.asDict() for item in page], "cursors": cursors._asdict()}
    )


def _list_recent_facts(spark: SparkSession, options: Namespace) -> None:
    """List the latest transactions, optionally only flagged ones."""
    warehouse = Warehouse(spark, options.warehouse)
    latest_df = listings.get_latest_facts(
        warehouse.table("fact_transactions"), options.limit, options.flagged_only
    )
    show_or_export(
        listings.enrich_with_dimensions(latest_df, *read_dimensions(warehouse)),
        options,
        desc("tx_id"),
    )


def _search_facts(spark: SparkSession, options: Namespace) -> None:
    """Search transactions by a substring of their id or type."""
    facts_df, types_df = map(
        Warehouse(spark, options.warehouse).table,
        ("fact_transactions", "dim_transaction_type"),
    )
    show_or_export(listings.search(facts_df, types_df, options.terms), options)


def _compare_drift(spark: SparkSession, options: Namespace) -> None:
    """Compare volume, fraud and flags by type before and after a drift event."""
    warehouse = Warehouse(spark, options.warehouse)
    show_or_export(
        drift.compare_before_after(
            _get_drift_event(warehouse, options.drift_id),
            typed_facts(warehouse),
            options.window,
        ),
        options,
    )


def _explain_drift(spark: SparkSession, options: Namespace) -> None:
    """List the fraud rules that appeared, disappeared or changed around a drift event."""
    warehouse = Warehouse(spark, options.warehouse)
    settings = parse_settings(options, RuleSettings)
    event_df = _get_drift_event(warehouse, options.drift_id)
    rules_df = drift.explain_by_rules(
        event_df, typed_facts(warehouse, "left"), options.window, settings
    )
    show_or_export(rules_df, options, "status", "rank_no")
