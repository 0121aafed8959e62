"""Ingestion queries: validation, dimension upserts and batch imports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.jobs import imports, loading
from riskmart.jobs.startup import start_up
from riskmart.operators import uploads
from riskmart.operators.dimensions import first_mentions
from riskmart.plans.inputs import read_feed, read_valid_feed, branch_warehouse
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import materialize, new_folder, save, create_small_df

_log = logging.getLogger(__name__)


def warehouse_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the warehouse, backfill the type and time dimensions, and report the changes per table."""
    return start_up(branch_warehouse(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected feed rows separately and return each row's validation result."""
    valid_df, rejected_df = imports.split_feed(
        read_feed(spark, data_dir), new_folder(spark, "validated")
    )
    return valid_df.unionByName(rejected_df).select("seq_no", "is_valid", "reasons")


def _parse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = Warehouse(spark, data_dir).table("upload_lines")
    return uploads.parse_lines(
        lines, materialize(uploads.read_headers(lines).drop("batch_id"))
    )


def csv_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid lines of all uploads to a single typed table, regardless of column layout."""
    return save(
        uploads.typed_rows(_parse_uploads(spark, data_dir)),
        new_folder(spark, "typed-uploads"),
    )


def csv_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid upload lines with all of their rejection reasons."""
    return save(
        uploads.rejected_rows(_parse_uploads(spark, data_dir)),
        new_folder(spark, "quarantine"),
    )


def csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full upload import, from header validation to ingestion logging, and return a per-file summary."""
    warehouse = branch_warehouse(spark, data_dir)
    return imports.import_uploads(warehouse, warehouse.table("upload_lines")).drop(
        "skipped_as_repeat"
    )


def time_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the time dimension to cover the feed, fix stale calendar values, and return the changed rows."""
    max_step = read_valid_feed(spark, data_dir).agg(F.max("step_number")).first()[0]
    with branch_warehouse(spark, data_dir).load() as load:
        return loading.upsert_time(load, max_step or 0)


def account_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every account referenced by a valid feed transaction into the account dimension."""
    first_occurrences = materialize(first_mentions(read_valid_feed(spark, data_dir)))
    with branch_warehouse(spark, data_dir).load() as load:
        accounts = loading.upsert_accounts(load, first_occurrences)
    return accounts.selectExpr("account_id", "is_new", "* EXCEPT (account_id, is_new)")


def scored_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid feed transactions and append them to the fact table with their dimension keys."""
    facts = imports.append_batch(
        branch_warehouse(spark, data_dir), read_feed(spark, data_dir), "tx_feed"
    )
    leading_columns = "tx_id, time_key, step_number"
    return facts.selectExpr(
        *leading_columns.split(", "),
        f"* EXCEPT ({leading_columns}, ingested_at, seq_no)",
    )


def signature_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the warehouse, deduplicating by signature, and return each row's outcome."""
    outcomes, totals = imports.merge_extract(
        branch_warehouse(spark, data_dir), read_feed(spark, data_dir), "tx_feed"
    )
    _log.info("Merged the feed: %s", totals)
    return outcomes


def merge_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed twice and return the loaded, rejected and duplicate row counts for each merge."""
    warehouse = branch_warehouse(spark, data_dir)
    results = [
        (
            merge_no,
            *imports.merge_extract(warehouse, read_feed(spark, data_dir), "tx_feed")[1],
        )
        for merge_no in (1, 2)
    ]
    count_fields = ", ".join(f"{name} bigint" for name in imports.MergeResult._fields)
    return create_small_df(spark, results, f"merge_no int, {count_fields}")
