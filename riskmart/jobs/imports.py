"""Batch ingestion jobs: appends, deduplicating merges, bulk loads and CSV uploads."""

from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskmart.functions.expressions import named_columns
from riskmart.jobs.loading import (
    append_drift_events,
    append_transactions,
    log_imports,
    replace_summary,
)
from riskmart.jobs.runs import get_active_tree
from riskmart.jobs.startup import create_missing_tables
from riskmart.operators import uploads, validation
from riskmart.operators.adaptive_window import DriftDetector
from riskmart.operators.facts import new_signatures
from riskmart.operators.joins import lookup
from riskmart.operators.measures import with_measures
from riskmart.operators.rolling import compute_running_totals
from riskmart.operators.star import with_type
from riskmart.operators.trees import Tree, score
from riskmart.sources.turns import takes_turn
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import materialize, save, create_small_df

_UPLOAD_COUNTS = (
    "total_rows",
    "valid_rows",
    "rejected_rows",
    "fraud_flagged",
    "drift_triggered",
)


class LoadTotals(NamedTuple):
    loaded_rows: int
    rejected_rows: int


class MergeResult(NamedTuple):
    """Row counts for a merge. Each source row is counted as loaded, rejected or already present.

    Fraud flags and drift events cover loaded rows only. ``logged_total`` is the row count recorded in the
    ingestion log, or None if nothing was loaded.
    """

    source_rows: int
    loaded_rows: int
    rejected_rows: int
    already_present: int
    fraud_flagged: int
    drift_triggered: int
    logged_total: int | None
    warehouse_rows: int


def split_feed(feed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Validate the feed and write its rows, with validation results, to ``folder/valid`` and ``folder/rejected``."""
    validated = validation.validate_feed(feed)
    return save(validated.filter("is_valid"), f"{folder}/valid"), save(
        validated.filter("NOT is_valid"), f"{folder}/rejected"
    )


@takes_turn
def append_batch(warehouse: Warehouse, feed: DataFrame, batch_id: str) -> DataFrame:
    """Score and append valid rows with a known transaction type, without deduplication, and return the facts.

    Idempotent per ``batch_id``: a rerun returns the same facts and appends nothing.
    """
    note_key = f"batch/{batch_id}"
    with warehouse.load() as load:
        if warehouse.note(note_key) is None:
            first_id = load.largest_id("fact_transactions") + 1
            append_transactions(
                load,
                score(
                    validation.to_valid_transactions(feed), get_active_tree(warehouse)
                ),
                add_types=False,
            )
            load.notes[note_key] = [first_id, load.largest_id("fact_transactions")]
    return warehouse.added("fact_transactions").filter(
        col("tx_id").between(*warehouse.note(note_key))
    )


@takes_turn
def merge_extract(
    warehouse: Warehouse, feed: DataFrame, source_name: str
) -> tuple[DataFrame, MergeResult]:
    """Deduplicate valid rows by signature, then score them, load them and run drift detection.

    Rows are deduplicated against both the warehouse and earlier rows of the feed.
    Returns each row's ``outcome`` ('loaded', 'already_present' or 'rejected') and the totals.
    """
    transactions = validation.to_valid_transactions(feed)
    with warehouse.load() as load:
        existing = with_type(
            load.table("fact_transactions"), load.table("dim_transaction_type")
        )
        tree = get_active_tree(warehouse)
        new_rows = materialize(
            score(
                transactions.join(
                    new_signatures(transactions, existing), "seq_no", "left_semi"
                ),
                tree,
            )
        )
        total, valid = feed.selectExpr(
            "count(*)", f"count_if({validation.IS_VALID})"
        ).first()
        loaded, flagged = new_rows.selectExpr(
            "count(*)", "count_if(is_fraud_pred = 1)"
        ).first()
        rejected, event_count, logged_total = total - valid, 0, None
        if loaded:
            append_transactions(load, new_rows)
            event_count, logged_total = (
                append_drift_events(load, _detect_drift_events(new_rows, tree)).count(),
                loaded + rejected,
            )
            log_imports(
                load,
                _build_log_entry(
                    warehouse.spark, source_name, LoadTotals(loaded, rejected)
                ),
            )
        fact_count = load.table("fact_transactions").count()
    result = MergeResult(
        total,
        loaded,
        rejected,
        valid - loaded,
        flagged,
        event_count,
        logged_total,
        fact_count,
    )

    joined = validation.validate_feed(feed).join(
        new_rows.selectExpr("seq_no", "true AS is_new"), "seq_no", "left"
    )
    outcome = "CASE WHEN is_new THEN 'loaded' WHEN is_valid THEN 'already_present' ELSE 'rejected' END"
    return joined.selectExpr("seq_no", f"{outcome} AS outcome"), result


def _build_log_entry(
    spark: SparkSession, source_name: str, totals: LoadTotals
) -> DataFrame:
    loaded, rejected = totals
    schema = "batch_id string, source_name string, total_rows bigint, valid_rows bigint, rejected_rows bigint"
    return create_small_df(
        spark, [(uuid4().hex, source_name, loaded + rejected, loaded, rejected)], schema
    )


def bulk_load(warehouse: Warehouse, feed: DataFrame) -> LoadTotals:
    """Run the initial load of the star schema and its summary. Facts are unscored because no model exists yet.

    Idempotent: a rerun after a completed load only returns the recorded totals.
    """
    with warehouse.load() as load:
        if warehouse.note("bulk_load") is None:
            if not warehouse.table_or_empty("fact_transactions").isEmpty():
                raise ValueError(
                    f"{warehouse.folder} already holds facts; merge or append instead"
                )
            replace_summary(
                load,
                with_measures(
                    append_transactions(
                        load, score(validation.to_valid_transactions(feed), None)
                    )
                ),
            )
            create_missing_tables(load)
            loaded_rows = load.largest_id("fact_transactions")
            load.notes["bulk_load"] = LoadTotals(
                loaded_rows, feed.count() - loaded_rows
            )._asdict()
    return LoadTotals(**warehouse.note("bulk_load"))


@takes_turn
def import_uploads(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Validate, score, check for drift, load and log uploaded CSV files. Returns one summary row per file.

    A file missing a required column is rejected entirely. A file whose name and content are already in the
    ingestion log is summarised and marked ``skipped_as_repeat``, but not reloaded. Invalid lines are quarantined
    in ``rejected_lines`` with their rejection reasons.
    """
    headers = materialize(uploads.read_headers(lines))
    rejected_line_text = expr("IF(reasons = '', NULL, line_text)")
    parsed = materialize(
        uploads.parse_lines(lines, headers).withColumn("line_text", rejected_line_text)
    )
    with warehouse.load() as load:
        tree = get_active_tree(warehouse)
        scored = score(
            validation.to_valid_transactions(
                uploads.typed_rows(parsed).withColumnRenamed("line_id", "seq_no")
            ),
            tree,
        )
        events = _detect_drift_events(scored, tree, "file_name")
        logged_batches = load.table("ingestion_runs").selectExpr(
            "batch_id", "true AS is_logged"
        )
        summary = materialize(
            _summarise_uploads(headers, parsed, scored, events).join(
                logged_batches, "batch_id", "left"
            )
        )

        pending = summary.filter("status = 'loaded' AND is_logged IS NULL")
        if not pending.isEmpty():
            filter_pending = partial(
                lookup,
                table=pending.select("file_name"),
                key="file_name",
                how="left_semi",
            )
            append_transactions(load, filter_pending(scored, row_id="seq_no"))
            append_drift_events(load, filter_pending(events, row_id="seq_no"))
            load.append(
                "rejected_lines",
                filter_pending(uploads.rejected_rows(parsed), row_id="line_id"),
            )
            log_imports(load, pending.withColumnRenamed("file_name", "source_name"))
    return summary.selectExpr(
        "* EXCEPT (batch_id, is_logged)", "is_logged IS TRUE AS skipped_as_repeat"
    )


def _detect_drift_events(
    scored: DataFrame, tree: Tree | None, *group_cols: str
) -> DataFrame:
    """Detect drift from this import's prediction errors only, resetting the detector for each group."""
    events = DriftDetector().events(
        compute_running_totals(scored, "seq_no", group_cols),
        group_cols,
        keep=["seq_no", "step_number"],
    )
    return materialize(
        events.withColumn("model_version", lit(tree and tree.version).cast("string"))
    )


def _summarise_uploads(
    headers: DataFrame, parsed: DataFrame, scored: DataFrame, events: DataFrame
) -> DataFrame:
    line_aggs = named_columns(
        total_rows="count(*)",
        valid_rows="count_if(reasons = '')",
        rejected_rows="count_if(reasons != '')",
    )
    per_file_counts = (
        parsed.groupBy("file_name").agg(*line_aggs),
        scored.groupBy("file_name").agg(
            *named_columns(fraud_flagged="count_if(is_fraud_pred = 1)")
        ),
        events.groupBy("file_name").agg(*named_columns(drift_triggered="count(*)")),
    )
    for counts in per_file_counts:
        headers = headers.join(counts, "file_name", "left")
    return headers.selectExpr(
        "batch_id",
        "file_name",
        "IF(missing_columns = '', 'loaded', 'refused') AS status",
        "missing_columns",
        *(
            f"IF(missing_columns = '', coalesce({name}, 0), NULL) AS {name}"
            for name in _UPLOAD_COUNTS
        ),
    )
