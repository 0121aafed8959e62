"""Risk dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.jobs.runs import get_latest_run
from riskmart.operators import alerts, dashboard, listings
from riskmart.operators.joins import union_by_name
from riskmart.sources.warehouse import Warehouse
from riskmart.views import read_alert_feed, read_dimensions, read_star


def overview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics, including the precision and recall of the model's alerts."""
    return dashboard.summary(Warehouse(spark, data_dir).table("fact_transactions"))


def overview_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and their breakdowns by type, week, day and model version, from a single warehouse snapshot."""
    warehouse = Warehouse(spark, data_dir)
    return dashboard.snapshot(
        *map(warehouse.table, ("fact_transactions", "dim_time", "dim_transaction_type"))
    )


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by transaction type and time of day."""
    return dashboard.heatmap(read_star(Warehouse(spark, data_dir)).rows())


def kpi_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, fraud rate, drift event count, and the latest model's recent accuracy and F1."""
    warehouse = Warehouse(spark, data_dir)
    latest_run = get_latest_run(warehouse)
    facts, events = map(warehouse.table, ("fact_transactions", "fact_drift_events"))
    return dashboard.compute_kpis(
        facts, events, latest_run.run_id if latest_run else None
    )


def model_version_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's live precision and recall with its held-out test metrics."""
    return dashboard.scorecard(
        *map(
            Warehouse(spark, data_dir).table,
            ("fact_transactions", "fact_model_evaluations"),
        )
    )


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest facts and the 20 latest flagged facts, including those with unmatched dimension keys."""
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.table("fact_transactions")
    latest_facts = union_by_name(
        listings.get_latest_facts(facts).selectExpr("*", "'all' AS list_name"),
        listings.get_latest_facts(facts, flagged_only=True).selectExpr(
            "*", "'flagged' AS list_name"
        ),
    )
    return listings.enrich_with_dimensions(
        latest_facts, *read_dimensions(warehouse), keep=["list_name"]
    )


def transaction_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts whose id or type contains '777' or 'Cash In'."""
    facts, types = map(
        Warehouse(spark, data_dir).table, ("fact_transactions", "dim_transaction_type")
    )
    return listings.search(facts, types, ["777", "Cash In"])


def alert_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page of the alert feeds (flagged or confirmed fraud, and drift events), starting at cursor 0."""
    items, max_ids = read_alert_feed(Warehouse(spark, data_dir))
    return alerts.all_pages(items, alerts.Cursors(0, 0), max_ids)
