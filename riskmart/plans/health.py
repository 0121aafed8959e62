"""Warehouse health queries: data quality checks, profiles and logs."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.domain import SIGNATURE_COLUMNS
from riskmart.operators import dashboard, listings, quality
from riskmart.plans.inputs import read_feed
from riskmart.sources.schemas import WAREHOUSE_TABLES
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import new_folder, save
from riskmart.views import read_dimensions, typed_facts

_PREVIEW_ROWS = 8


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks and report each as pass, warn or fail."""
    warehouse = Warehouse(spark, data_dir)
    return quality.run_checks(
        warehouse.table("fact_transactions"), warehouse.table("dim_time")
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose time, type or account foreign keys have no matching dimension row."""
    warehouse = Warehouse(spark, data_dir)
    return quality.find_orphan_keys(
        warehouse.table("fact_transactions"), *read_dimensions(warehouse)
    )


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dashboard, roll-up and slice totals by reporting the facts each drops due to unmatched join keys."""
    warehouse = Warehouse(spark, data_dir)
    return quality.reconcile(
        warehouse.table("fact_transactions"), *read_dimensions(warehouse)
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count and the schema of its Parquet files."""
    warehouse = Warehouse(spark, data_dir)
    return quality.build_catalog(
        {name: spark.read.parquet(*warehouse.paths(name)) for name in WAREHOUSE_TABLES}
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and time span of the feed and the warehouse, and the number of facts eligible for mining.

    Also writes a preview of the latest facts to a ``dataset-preview`` directory.
    """
    warehouse = Warehouse(spark, data_dir)
    save(latest_facts_preview(spark, data_dir), new_folder(spark, "dataset-preview"))
    return quality.profile(
        read_feed(spark, data_dir), typed_facts(warehouse, how="left")
    )


def latest_facts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight latest facts of a known transaction type, with the columns used by the models."""
    return listings.get_latest_facts(
        typed_facts(Warehouse(spark, data_dir)), _PREVIEW_ROWS
    ).select("tx_id", *SIGNATURE_COLUMNS, "model_version")


def type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count, amount, confirmed fraud and flags by transaction type."""
    return dashboard.volume_by_type(typed_facts(Warehouse(spark, data_dir)))


def recent_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight latest entries in the ingestion log."""
    return listings.get_latest_imports(
        Warehouse(spark, data_dir).table("ingestion_runs")
    )


def mining_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 latest training and mining runs, and the latest report of each kind."""
    return listings.get_run_status(Warehouse(spark, data_dir).table("mining_runs"))
