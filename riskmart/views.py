"""Base views over a warehouse snapshot, shared by batch jobs, streams and reports."""

from pyspark.sql import DataFrame

from riskmart.operators.alerts import Cursors, feed_items
from riskmart.operators.measures import with_measures
from riskmart.operators.mining_rows import build_mining_rows
from riskmart.operators.star import StarSchema, with_type
from riskmart.sources.warehouse import Warehouse

# High-water mark: the largest tx_id included in the fact summary.
SUMMARY_WATERMARK_KEY = "fact_summary/through"


def read_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the time, transaction type and account dimension tables."""
    return (
        warehouse.table("dim_time"),
        warehouse.table("dim_transaction_type"),
        warehouse.table("dim_account"),
    )


def typed_facts(warehouse: Warehouse, how: str = "inner") -> DataFrame:
    """Join facts to their transaction type name. Use ``how="left"`` to keep facts with an unknown type."""
    return with_type(
        warehouse.table("fact_transactions"),
        warehouse.table("dim_transaction_type"),
        how,
    )


def read_current_summary(warehouse: Warehouse) -> DataFrame | None:
    """Return the fact summary, or None if it is missing or stale."""
    watermark = warehouse.note(SUMMARY_WATERMARK_KEY)
    is_current = watermark is not None and watermark == warehouse.largest_id(
        "fact_transactions"
    )
    return warehouse.table("fact_summary") if is_current else None


def read_star(warehouse: Warehouse) -> StarSchema:
    """Return the star schema for OLAP reports by time and type, using the summary if current, else the fact table."""
    facts_df = read_current_summary(warehouse) or with_measures(
        warehouse.table("fact_transactions")
    )
    return StarSchema(
        facts_df, warehouse.table("dim_time"), warehouse.table("dim_transaction_type")
    )


def star_with_origin(warehouse: Warehouse) -> StarSchema:
    """Return the star schema for slicing by origin account.

    Always reads the fact table, because the summary has no account dimension.
    """
    return StarSchema(
        with_measures(warehouse.table("fact_transactions")), *read_dimensions(warehouse)
    )


def read_mining_rows(warehouse: Warehouse) -> DataFrame:
    """Return the facts usable for mining, deduplicated by signature."""
    return build_mining_rows(typed_facts(warehouse))


def read_alert_feed(
    warehouse: Warehouse, missing_ok: bool = False
) -> tuple[DataFrame, Cursors]:
    """Return the items of both alert feeds and the maximum ids of their source tables."""
    read_table = warehouse.table_or_empty if missing_ok else warehouse.table
    typed_facts_df = with_type(
        read_table("fact_transactions"), read_table("dim_transaction_type")
    )
    return feed_items(typed_facts_df, read_table("fact_drift_events")), largest_ids(
        warehouse
    )


def largest_ids(warehouse: Warehouse) -> Cursors:
    return Cursors(
        *map(warehouse.largest_id, ("fact_transactions", "fact_drift_events"))
    )
