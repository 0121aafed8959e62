"""Record drift events, locate change points, and compare facts before and after each event."""

from datetime import datetime

from pyspark.sql import DataFrame

from riskmart.functions.expressions import (
    double,
    named_columns,
    timestamp_literal,
    total,
)
from riskmart.functions.ratios import Ratio, abs_diff_sort_key
from riskmart.operators.ordering import order_by_id
from riskmart.operators.rolling import filter_evaluated
from riskmart.operators.rules import (
    DRIFT_SETTINGS,
    RuleSettings,
    find_changed_rules,
    count_baskets,
    merge_counts,
)
from riskmart.operators.step_windows import (
    BUCKET_KEYS,
    explode_step_buckets,
    explode_event_buckets,
)

# Window sizes in steps on each side of an event: one for event records and rule mining, one for volume comparisons.
EVENT_WINDOW = 200
COMPARISON_WINDOW = 100
# Minimum sample size on each side of an event for a type's fraud rate to be meaningful.
MIN_FACTS_PER_SIDE = 10

_SIDE_FILTERS = {"before": "NOT is_after", "after": "is_after"}


def build_event_records(
    events: DataFrame, max_existing_id: int, detected_at: datetime
) -> DataFrame:
    """Build drift table rows from events, assigning IDs in ``seq_no`` order and keeping it as the last column."""
    is_injected = "is_injected" if "is_injected" in events.columns else "false"
    numbered = order_by_id(events, "seq_no").row_numbers("drift_id", max_existing_id)
    return numbered.selectExpr(
        "drift_id",
        "step_number AS detected_at_step",
        f"{timestamp_literal(detected_at)} AS detected_at_ts",
        f"greatest(step_number - {EVENT_WINDOW}, 0) AS pre_window_start",
        "step_number AS pre_window_end",
        "step_number AS post_window_start",
        f"step_number + {EVENT_WINDOW} AS post_window_end",
        "error_rate_before",
        "error_rate_after",
        f"{is_injected} AS is_injected",
        "'{}' AS rules_json",
        "model_version",
        "seq_no",
    )


def _event_steps(events: DataFrame) -> DataFrame:
    """Return the distinct non-null event steps, so events at the same step share one computation."""
    return events.select("detected_at_step").dropna().distinct()


def _filter_to_event_range(
    facts: DataFrame, events: DataFrame, window: int
) -> DataFrame:
    """Limit the fact scan to the step range spanned by the event windows."""
    min_step, max_step = events.selectExpr(
        "min(detected_at_step)", "max(detected_at_step)"
    ).first()
    return facts.filter(
        "false"
        if min_step is None
        else f"step_number BETWEEN {min_step - window} AND {max_step + window - 1}"
    )


def _compare_around_steps(
    events: DataFrame, typed_facts: DataFrame, window: int
) -> DataFrame:
    step_aggs = {
        "transactions": "count(*)",
        "confirmed": "sum(is_fraud_actual)",
        "flagged": "sum(is_fraud_pred)",
    }
    side_aggs = {
        f"{side}_{name}": total(f"IF({predicate}, {name}, NULL)")
        for name in step_aggs
        for side, predicate in _SIDE_FILTERS.items()
    }
    facts_in_range = _filter_to_event_range(typed_facts, events, window)
    return (
        explode_step_buckets(
            facts_in_range.groupBy("step_number", "type_name").agg(
                *named_columns(**step_aggs)
            )
        )
        .join(explode_event_buckets(_event_steps(events), window), BUCKET_KEYS)
        .groupBy("detected_at_step", "type_name")
        .agg(*named_columns(**side_aggs))
    )


def compare_before_after(
    events: DataFrame, typed_facts: DataFrame, window: int = COMPARISON_WINDOW
) -> DataFrame:
    """Count transactions, confirmed frauds and alerts by type in equal windows before and after each event."""
    comparison = _compare_around_steps(events, typed_facts, window)
    return (
        events.select("drift_id", "detected_at_step")
        .join(comparison, "detected_at_step")
        .select("drift_id", "type_name", "detected_at_step", *comparison.columns[2:])
    )


def find_largest_rate_change(
    events: DataFrame, typed_facts: DataFrame, window: int = COMPARISON_WINDOW
) -> DataFrame:
    """Return the overall fraud rate before and after each event, and the eligible type that changed most, if any."""
    rate_before, rate_after = (
        Ratio(f"{side}_confirmed", f"greatest({side}_transactions, 1)")
        for side in _SIDE_FILTERS
    )
    is_eligible = (
        f"least(before_transactions, after_transactions) >= {MIN_FACTS_PER_SIDE} "
        "AND (before_confirmed != 0 OR after_confirmed != 0)"
    )
    rank_expr = f"row_number() OVER (PARTITION BY detected_at_step ORDER BY {is_eligible} DESC, change DESC, type_name)"
    overall_rates = {
        f"overall_rate_{side}": f"try_divide(sum({side}_confirmed), sum({side}_transactions))"
        for side in _SIDE_FILTERS
    }
    type_rates = f"struct(type_name, {rate_before.value()} AS type_rate_before, {rate_after.value()} AS type_rate_after)"
    rate_changes = (
        _compare_around_steps(events, typed_facts, window)
        .withColumn("change", abs_diff_sort_key(rate_before, rate_after))
        .selectExpr("*", f"{rank_expr} AS place")
        .groupBy("detected_at_step")
        .agg(
            *named_columns(
                **overall_rates,
                winner=f"max({type_rates}) FILTER (WHERE place = 1 AND {is_eligible})",
            )
        )
    )
    status_expr = """CASE
        WHEN overall_rate_before IS NULL OR overall_rate_after IS NULL THEN 'one_sided'
        WHEN winner IS NULL THEN 'no_evidence'
        ELSE 'named' END"""
    return (
        events.filter("detected_at_step IS NOT NULL")
        .join(rate_changes, "detected_at_step", "left")
        .selectExpr("drift_id", *overall_rates, f"{status_expr} AS status", "winner.*")
    )


def find_strongest_change_points(
    typed_facts: DataFrame, delta: float = 0.002, burn_in: int = 100
) -> DataFrame:
    """Find the step with the most significant change in error rate for each model version and type.

    ``strength`` is the absolute rate difference divided by its confidence bound. Facts are pre-aggregated by
    step, so each window partition holds one row per hour of event time regardless of data volume.
    """
    partition_clause = "PARTITION BY model_version, type_name"
    preceding_window = f"OVER ({partition_clause} ORDER BY step_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    confidence_term = (
        f"((1 / rows_before + 1 / rows_after) * ln(2 * ln(all_rows) / {double(delta)}))"
    )
    confidence_bound = f"(sqrt(2 * {confidence_term} * mean_error * (1 - mean_error)) + 2 * {confidence_term} / 3)"
    candidates = (
        filter_evaluated(typed_facts.filter("step_number IS NOT NULL"))
        .groupBy("model_version", "type_name", "step_number")
        .agg(*named_columns(facts="count(*)", errors="sum(is_error)"))
        .selectExpr(
            "*",
            f"sum(facts) {preceding_window} AS rows_before",
            f"sum(errors) {preceding_window} AS errors_before",
            f"sum(facts) OVER ({partition_clause}) AS all_rows",
            f"sum(errors) OVER ({partition_clause}) AS all_errors",
        )
        .filter("rows_before IS NOT NULL")
        .selectExpr(
            "*",
            "all_rows - rows_before AS rows_after",
            "all_errors / all_rows AS mean_error",
        )
        .selectExpr(
            "*",
            "errors_before / rows_before AS error_rate_before",
            "(all_errors - errors_before) / rows_after AS error_rate_after",
        )
        .selectExpr(
            "*",
            f"abs(error_rate_before - error_rate_after) / {confidence_bound} AS strength",
        )
    )
    return (
        candidates.selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY strength DESC, step_number) AS place",
        )
        .filter("place = 1")
        .selectExpr(
            "model_version",
            "type_name",
            "step_number AS cut_step",
            "rows_before",
            "rows_after",
            "error_rate_before",
            "error_rate_after",
            "strength",
            f"strength >= 1 AND all_rows > {burn_in:d} AS is_drift",
        )
    )


def explain_by_rules(
    events: DataFrame,
    facts: DataFrame,
    window: int = EVENT_WINDOW,
    settings: RuleSettings = DRIFT_SETTINGS,
) -> DataFrame:
    """Return the top fraud association rules that appeared, disappeared or changed around each event.

    ``facts`` must include ``type_name`` (null if unknown) and is scanned once for all events.
    """
    bucket_counts = merge_counts(
        explode_step_buckets(
            count_baskets(
                _filter_to_event_range(facts, events, window), ["step_number"]
            )
        ),
        BUCKET_KEYS,
    )
    window_counts = bucket_counts.join(
        explode_event_buckets(_event_steps(events), window), BUCKET_KEYS
    )
    changed_rules = find_changed_rules(
        merge_counts(window_counts, ["detected_at_step", "is_after"]),
        "detected_at_step",
        settings,
    )
    return (
        events.select("drift_id", "detected_at_step")
        .join(changed_rules, "detected_at_step")
        .drop("detected_at_step")
    )
