"""Shared batch and streaming steps for loading transactions and drift events into a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskmart.functions.expressions import timestamp_literal
from riskmart.operators import dimensions
from riskmart.operators.drift import build_event_records
from riskmart.operators.facts import build_facts
from riskmart.operators.joins import fits_broadcast, union_by_name
from riskmart.operators.measures import with_measures, summarise_facts
from riskmart.sources.schemas import SCHEMAS, columns_of
from riskmart.sources.warehouse import Load
from riskmart.sources.workspace import materialize, scratch_scope, create_small_df
from riskmart.views import SUMMARY_WATERMARK_KEY, read_current_summary


def add_missing_types(load: Load) -> dict[str, int]:
    """Insert missing standard transaction types into the type dimension and return the keys of all five."""
    type_keys, missing = dimensions.standard_type_keys(
        load.table("dim_transaction_type")
    )
    if missing:
        new_types = create_small_df(
            load.warehouse.spark, missing, SCHEMAS["dim_transaction_type"]
        )
        load.append("dim_transaction_type", new_types)
    return type_keys | {tx_type.type_name: tx_type.type_key for tx_type in missing}


def add_missing_steps(load: Load, last_step: int) -> None:
    """Extend the time dimension to ``last_step`` without modifying existing rows."""
    if last_step <= (load.warehouse.note("dim_time/complete_to") or -1):
        return
    missing = dimensions.missing_steps(load.table("dim_time"), last_step)
    if not missing.isEmpty():
        load.append("dim_time", missing)
    load.notes["dim_time/complete_to"] = max(last_step, dimensions.MIN_TIME_STEPS)


def upsert_time(load: Load, last_step: int = 0) -> DataFrame:
    """Insert missing time steps and correct calendar attributes. Returns the changed rows with ``change_kind``."""
    existing = load.table("dim_time")
    inserted = dimensions.missing_steps(existing, last_step).withColumn(
        "change_kind", lit("inserted")
    )
    merged = union_by_name(dimensions.repair_calendar(existing), inserted)
    changes = merged.filter("change_kind IS NOT NULL")
    if not changes.isEmpty():
        load.replace("dim_time", merged.drop("change_kind"))
    return changes


def upsert_accounts(
    load: Load, account_refs: DataFrame, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Insert missing accounts and return ``columns`` and ``is_new`` for every referenced account.

    ``account_refs`` is the materialized output of ``first_mentions``. The join key is unique on both sides, so
    the joins cannot be skewed. With few accounts, as in a micro-batch, the dimension is not shuffled at all.
    """
    existing = materialize(
        dimensions.lookup_existing_accounts(
            load.table("dim_account").select(*columns), account_refs
        )
    )
    missing = account_refs.join(existing, "account_id", "left_anti")
    inserted = load.append(
        "dim_account",
        dimensions.build_new_accounts(missing, load.largest_id("dim_account")),
    )
    return union_by_name(
        existing.selectExpr("*", "false AS is_new"),
        inserted.selectExpr(*columns, "true AS is_new"),
    )


def append_transactions(
    load: Load, scored: DataFrame, *, add_types: bool = True
) -> DataFrame:
    """Append scored transactions to the fact table, inserting missing dimension rows, and return the facts.

    If ``add_types`` is false, transactions whose type is not in the warehouse are dropped. ``scored`` is scanned
    three times: to extract account ids, to size the id ranges, and to build the facts.
    """
    if add_types:
        type_keys = add_missing_types(load)
    else:
        type_keys, _ = dimensions.standard_type_keys(load.table("dim_transaction_type"))
    with scratch_scope(load.warehouse.spark):
        account_refs = materialize(dimensions.first_mentions(scored))
        add_missing_steps(load, account_refs.agg(F.max("last_step")).first()[0] or 0)
        facts = build_facts(
            scored,
            accounts=upsert_accounts(load, account_refs, ["acc_key", "account_id"]),
            busiest=dimensions.find_hot_account_names(account_refs),
            type_keys=type_keys,
            largest_id=load.largest_id("fact_transactions"),
            loaded_at=load.started_at,
        )
        # Range-partition large loads by step so that reports filtered by period can skip unrelated files.
        sort_facts = (
            facts.sortWithinPartitions if fits_broadcast(scored) else facts.orderBy
        )
        facts = load.append("fact_transactions", sort_facts("step_number", "tx_id"))
    if (
        summary := read_current_summary(load.warehouse)
    ) is not None and SUMMARY_WATERMARK_KEY not in load.notes:
        replace_summary(load, union_by_name(summary, with_measures(facts)))
    return facts


def replace_summary(load: Load, measures: DataFrame) -> None:
    """Overwrite the summary table and update its watermark. ``measures`` must cover all facts loaded so far."""
    load.replace("fact_summary", summarise_facts(measures))
    load.notes[SUMMARY_WATERMARK_KEY] = load.largest_id("fact_transactions")


def append_drift_events(load: Load, events: DataFrame) -> DataFrame:
    """Append drift events with new ids assigned in ``seq_no`` order, and return the stored records."""
    records = build_event_records(
        events, load.largest_id("fact_drift_events"), load.started_at
    )
    return load.append("fact_drift_events", records)


def log_imports(load: Load, imports: DataFrame) -> None:
    """Log each import's ``batch_id``, ``source_name`` and total, valid and rejected row counts."""
    log_entries = imports.selectExpr(
        "*", f"{timestamp_literal(load.started_at)} AS created_at"
    )
    load.append("ingestion_runs", log_entries.select(columns_of("ingestion_runs")))
