"""Queries that detect drift in model error rates and analyse the activity around drift events."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import drift, listings, rolling
from riskmart.operators.adaptive_window import DriftDetector
from riskmart.sources.warehouse import Warehouse
from riskmart.views import typed_facts

_MODEL_KEYS = ["model_version"]
_ENTRY_COLUMNS = ("tx_id", "model_version", "row_no")
_ERROR_RATE_COLUMNS = ("error_rate_before", "error_rate_after")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling.compute_running_totals(
        Warehouse(spark, data_dir).table("fact_transactions"), "tx_id", _MODEL_KEYS
    )


def rolling_accuracy_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each labelled and scored fact, compute its model's rolling accuracy and F1 over the last 500 rows."""
    return rolling.with_accuracy_and_f1(_ledger(spark, data_dir), _MODEL_KEYS).select(
        *_ENTRY_COLUMNS, "accuracy", "f1"
    )


def error_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each labelled and scored fact, compute its model's error rate over the last 50 rows and the preceding 150."""
    return rolling.with_error_rates(_ledger(spark, data_dir), _MODEL_KEYS).select(
        *_ENTRY_COLUMNS, "is_error", *_ERROR_RATE_COLUMNS
    )


def drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts at which adaptive windowing detects a change in a model's error rate."""
    events = DriftDetector().events(
        _ledger(spark, data_dir), _MODEL_KEYS, keep=["tx_id", "step_number"]
    )
    return events.selectExpr(
        *_ENTRY_COLUMNS, "step_number AS detected_at_step", *_ERROR_RATE_COLUMNS
    )


def drift_cut_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest error rate change point for each model version and transaction type."""
    return drift.find_strongest_change_points(typed_facts(Warehouse(spark, data_dir)))


def drift_event_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged drift events, ranked newest first, with their saved rule totals."""
    return listings.build_drift_log(
        Warehouse(spark, data_dir).table("fact_drift_events")
    )


def drift_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, confirmed fraud and flags by type over the 100 steps before and after each logged event."""
    warehouse = Warehouse(spark, data_dir)
    return drift.compare_before_after(
        warehouse.table("fact_drift_events"), typed_facts(warehouse)
    )


def strongest_type_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transaction type with the largest change in confirmed fraud rate around each logged event."""
    warehouse = Warehouse(spark, data_dir)
    return drift.find_largest_rate_change(
        warehouse.table("fact_drift_events"), typed_facts(warehouse)
    )


def drift_rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fraud rules that appeared, disappeared or changed within 200 steps of each logged event."""
    warehouse = Warehouse(spark, data_dir)
    return drift.explain_by_rules(
        warehouse.table("fact_drift_events"), typed_facts(warehouse, "left")
    )
