"""Warehouse initialisation and maintenance: table creation, pre-aggregation and compaction."""

from pyspark.sql import DataFrame

from riskmart.jobs.loading import add_missing_types, replace_summary, upsert_time
from riskmart.operators.measures import with_measures
from riskmart.operators.quality import row_counts
from riskmart.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from riskmart.sources.turns import takes_turn
from riskmart.sources.warehouse import Load, Warehouse


def create_missing_tables(load: Load) -> None:
    """Create each missing warehouse table as an empty table with its declared schema."""
    for name in WAREHOUSE_TABLES:
        if name not in load.tables and not load.warehouse.has_table(name):
            load.replace(name, load.table(name))


@takes_turn
def start_up(warehouse: Warehouse) -> DataFrame:
    """Create missing tables, seed the five standard transaction types, and upsert the time dimension.

    Returns one row per table with its initial, inserted, corrected and final row counts.
    """
    with warehouse.load() as load:
        tables_before = {
            name: warehouse.table_or_empty(name) for name in WAREHOUSE_TABLES
        }
        add_missing_types(load)
        corrected_count = upsert_time(load).filter("change_kind = 'corrected'").count()
        create_missing_tables(load)

    counts_before = row_counts(tables_before).withColumnRenamed(
        "row_count", "rows_before"
    )
    counts_after = row_counts(
        {name: warehouse.table(name) for name in ("dim_time", "dim_transaction_type")}
    )
    return counts_before.join(counts_after, "table_name", "left").selectExpr(
        "table_name",
        "rows_before",
        "coalesce(row_count - rows_before, 0) AS rows_inserted",
        f"IF(table_name = 'dim_time', {corrected_count}L, 0) AS rows_corrected",
        "coalesce(row_count, rows_before) AS rows_after",
    )


@takes_turn
def build_summary(warehouse: Warehouse) -> None:
    """Pre-aggregate the fact table so that OLAP reports avoid scanning it. Later loads keep the summary current."""
    with warehouse.load() as load:
        replace_summary(load, with_measures(warehouse.table("fact_transactions")))


@takes_turn
def compact(warehouse: Warehouse, small_bytes: int = 256 * 2**20) -> dict[str, int]:
    """Compact small files left by incremental loads and return the number of parts merged per table.

    Large parts are not rewritten, and old files are retained for readers of the previous snapshot.
    """
    with warehouse.load() as load:
        merged_counts = {
            name: load.merge_small_parts(name, small_bytes) for name in SCHEMAS
        }
    return {
        name: part_count for name, part_count in merged_counts.items() if part_count
    }
