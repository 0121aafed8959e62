"""Explain streaming drift events with rule changes, using point-in-time data as of each event."""

from pyspark.sql import DataFrame

from riskmart.functions.expressions import named_columns, total
from riskmart.operators.drift import EVENT_WINDOW
from riskmart.operators.joins import force_repartition, union_by_name
from riskmart.operators.ordering import order_by_id
from riskmart.operators.rules import (
    CATEGORIES,
    find_changed_rules,
    count_baskets,
    merge_counts,
)
from riskmart.operators.star import with_type
from riskmart.operators.step_windows import (
    BUCKET_KEYS,
    explode_step_buckets,
    explode_event_buckets,
)
from riskmart.sources.warehouse import Load
from riskmart.sources.workspace import materialize

_STATUSES = ("emerged", "extinct", "shifted")


def write_rule_changes(
    load: Load, stream: str, transactions: DataFrame, events: DataFrame | None
) -> None:
    """Write the rule changes for a batch's persisted ``events`` and update the history for later batches.

    History is stored as basket counts per step, so the cost per event is independent of warehouse size. Each batch
    also counts the facts that other writers have committed since the previous one. If the stream loads this batch
    as facts too, it must do so before this call to avoid double counting them in the next batch.
    """
    warehouse = load.warehouse
    history_table = f"{stream}_basket_counts"
    cursor_key = f"stream/{stream}/counted_facts"
    batch_counts = count_baskets(transactions, ["step_number"])
    last_counted_id = warehouse.note(cursor_key)
    facts = with_type(
        *map(warehouse.table_or_empty, ("fact_transactions", "dim_transaction_type")),
        "left",
    )
    if last_counted_id is None:
        history = materialize(count_baskets(facts, ["step_number"]))
    else:
        history = warehouse.table(history_table, batch_counts.schema)
        if last_counted_id < warehouse.largest_id("fact_transactions"):
            uncounted_facts = facts.filter(f"tx_id > {last_counted_id}L")
            history = union_by_name(
                history, materialize(count_baskets(uncounted_facts, ["step_number"]))
            )
    load.notes[cursor_key] = load.largest_id("fact_transactions")

    if events is not None:
        first_drift_id = warehouse.largest_id("fact_drift_events") + 1
        batch_counts = materialize(
            _count_new_baskets(transactions, events, first_drift_id)
        )
        window_counts = materialize(
            _window_counts_as_of_events(events, union_by_name(history, batch_counts))
        )
        rules = load.append(
            "drift_rules", find_changed_rules(window_counts, "drift_id")
        )
        load.append("drift_rule_summaries", _summarise(events, window_counts, rules))
    load.replace(
        history_table,
        merge_counts(union_by_name(history, batch_counts), ["step_number"]),
    )


def _count_new_baskets(
    transactions: DataFrame, events: DataFrame, first_drift_id: int
) -> DataFrame:
    """Count the batch's baskets by step and ``moment``, the ID of the first drift event at or after each row.

    The batch's events have consecutive IDs, so ``moment`` is derived from the number of events preceding a row.
    """
    flagged_df = transactions.join(
        events.selectExpr("seq_no", "1 AS raised"), "seq_no", "left"
    ).fillna({"raised": 0})
    numbered_df = order_by_id(flagged_df, "seq_no").running_totals(
        {"next_id": first_drift_id}, next_id="raised"
    )
    return count_baskets(
        numbered_df.selectExpr("*", "next_id - raised AS moment"),
        ["step_number", "moment"],
    )


def _window_counts_as_of_events(
    events: DataFrame, basket_counts: DataFrame
) -> DataFrame:
    """Return point-in-time basket counts for each event's before and after windows.

    A null ``moment`` marks historical rows, which precede all events. Events read from a running sum per bucket and
    basket, so the cost scales with the number of events plus count rows rather than their product.
    """
    keys = [*BUCKET_KEYS, *CATEGORIES]
    increments = merge_counts(
        explode_step_buckets(basket_counts), [*BUCKET_KEYS, "moment"]
    )
    buckets = explode_event_buckets(
        events.selectExpr("drift_id", "detected_at_step", "drift_id AS moment"),
        EVENT_WINDOW,
    )
    lookups = (
        force_repartition(increments.select(keys), *keys)
        .distinct()
        .join(buckets, BUCKET_KEYS)
    )
    cumsum = f"sum(row_count) OVER (PARTITION BY {', '.join(keys)} ORDER BY moment)"
    counts = union_by_name(increments, lookups).selectExpr(
        "drift_id", "is_after", *CATEGORIES, f"{cumsum} AS row_count"
    )
    return merge_counts(
        counts.filter("drift_id IS NOT NULL AND row_count > 0"),
        ["drift_id", "is_after"],
    )


def _summarise(
    events: DataFrame, window_counts: DataFrame, rules: DataFrame
) -> DataFrame:
    agg_exprs = named_columns(
        seq_no="max(seq_no)",
        detected_at_step="max(detected_at_step)",
        before_rows=total("IF(NOT is_after, row_count, NULL)"),
        after_rows=total("IF(is_after, row_count, NULL)"),
        **{
            f"total_{name}": f"max(IF(status = '{name}', status_total, 0))"
            for name in _STATUSES
        },
        **{
            f"top_{name}": f"max(IF(status = '{name}' AND rank_no = 1, rule_id, NULL))"
            for name in _STATUSES[:2]
        },
    )
    return (
        union_by_name(events, window_counts, rules).groupBy("drift_id").agg(*agg_exprs)
    )
