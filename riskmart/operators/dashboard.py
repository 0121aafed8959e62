"""Compute dashboard metrics for the warehouse and its models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from riskmart.domain import TYPE_NAMES
from riskmart.functions.calendar import PERIODS_OF_DAY
from riskmart.functions.expressions import named_columns, safe_divide, total
from riskmart.operators.joins import combine_aggregates
from riskmart.operators.measures import totals_by
from riskmart.operators.rolling import (
    MIN_EVALUATED_ROWS,
    ROLLING_ROWS,
    filter_evaluated,
)
from riskmart.operators.star import with_time, with_type

NOT_SCORED = "Not scored"
_MODEL_VERSION_EXPR = f"coalesce(model_version, '{NOT_SCORED}')"

_VOLUME_AGGREGATES = {
    "transactions": "count(*)",
    "amount": total("amount"),
    "confirmed": total("is_fraud_actual"),
    "flagged": total("is_fraud_pred"),
}


def _alert_counts(label_col: str, prediction_col: str) -> dict[str, str]:
    """Build the count expressions for precision and recall. Unlabelled alerts do not count against precision."""
    return {
        "flagged": f"count_if({prediction_col} = 1)",
        "labelled_flags": f"count_if({prediction_col} = 1 AND {label_col} IS NOT NULL)",
        "confirmed": f"count_if({label_col} = 1)",
        "true_positives": f"count_if({prediction_col} = 1 AND {label_col} = 1)",
    }


def _precision_recall_exprs(prefix: str) -> list[str]:
    return [
        f"try_divide(true_positives, labelled_flags) AS {prefix}_precision",
        f"try_divide(true_positives, confirmed) AS {prefix}_recall",
    ]


_LIVE_COUNTS = _alert_counts("is_fraud_actual", "is_fraud_pred")


def summary(facts: DataFrame) -> DataFrame:
    """Return a single row with transaction volume, time coverage, and alert precision and recall."""
    agg_cols = named_columns(
        **_VOLUME_AGGREGATES,
        true_positives=_LIVE_COUNTS["true_positives"],
        labelled_flags=_LIVE_COUNTS["labelled_flags"],
        first_step="min(step_number)",
        last_step="max(step_number)",
        last_ingested="max(ingested_at)",
    )
    return facts.agg(*agg_cols).selectExpr("*", *_precision_recall_exprs("alert"))


def snapshot(facts: DataFrame, time_dim: DataFrame, type_dim: DataFrame) -> DataFrame:
    """Aggregate volume overall and by type, week, day and model version in a single scan.

    A fact with no matching type or time row is excluded only from the sections that use that dimension.
    """
    pre_aggregated = (
        with_type(with_time(facts, time_dim, "left"), type_dim, "left")
        .groupBy(
            "type_name",
            "week_number",
            "day_number",
            *named_columns(timed="step IS NOT NULL", version=_MODEL_VERSION_EXPR),
        )
        .agg(*named_columns(**_VOLUME_AGGREGATES))
    )
    sections_expr = """stack(5,
        'total', 'all', true,
        'type', type_name, type_name IS NOT NULL,
        'week', string(week_number), timed,
        'day', string(day_number), timed,
        'version', version, true) AS (section_name, group_label, applies)"""
    section_rows = (
        pre_aggregated.selectExpr(sections_expr, *_VOLUME_AGGREGATES)
        .filter("applies")
        .drop("applies")
    )
    zero_total_row = facts.sparkSession.range(0, 1, 1, 1).selectExpr(
        "'total'", "'all'", *("0" for _ in _VOLUME_AGGREGATES)
    )
    grouped = section_rows.union(zero_total_row).groupBy("section_name", "group_label")
    return grouped.agg(
        *named_columns(**{name: f"sum({name})" for name in _VOLUME_AGGREGATES})
    )


def volume_by_type(typed_facts: DataFrame) -> DataFrame:
    return typed_facts.groupBy("type_name").agg(*named_columns(**_VOLUME_AGGREGATES))


def heatmap(star_df: DataFrame) -> DataFrame:
    """Return the transaction count and its ratio to the maximum for every combination of type and period of day."""

    def build_cell_expr(type_name: str, period: str) -> str:
        count_expr = total(
            f"IF(type_name = '{type_name}' AND period_of_day = '{period}', tx_count, 0)"
        )
        return f"struct('{type_name}' AS type_name, '{period}' AS period_of_day, {count_expr} AS transactions)"

    cells_sql = ", ".join(
        build_cell_expr(type_name, period)
        for type_name in TYPE_NAMES
        for period in PERIODS_OF_DAY
    )
    return (
        totals_by(star_df, "type_name", "period_of_day")
        .selectExpr(f"array({cells_sql}) AS grid")
        .selectExpr("inline(grid)", "array_max(grid.transactions) AS peak")
        .selectExpr(
            "* EXCEPT (peak)", f"{safe_divide('transactions', 'peak')} AS intensity"
        )
    )


def compute_kpis(
    facts: DataFrame, drift_events: DataFrame, model_version: str | None
) -> DataFrame:
    """Return a single row with volume, fraud percentage, drift count, and the model's rolling accuracy and F1."""
    version_lit = lit(model_version).cast("string")
    latest_facts = (
        filter_evaluated(facts)
        .filter(col("model_version") == version_lit)
        .orderBy(desc("tx_id"))
        .limit(ROLLING_ROWS)
    )
    metrics = {
        "accuracy": safe_divide("count_if(is_error = 0)", "count(*)"),
        "f1": safe_divide("2 * {true_positives}", "{flagged} + {confirmed}").format(
            **_LIVE_COUNTS
        ),
    }
    fraud_percentage = safe_divide(f"100 * {_LIVE_COUNTS['confirmed']}", "count(*)")
    return combine_aggregates(
        facts.agg(
            *named_columns(
                total_tx="count(*)", fraud_rate=f"bround({fraud_percentage}, 2)"
            )
        ),
        drift_events.agg(
            count("*").alias("drift_count"), version_lit.alias("model_version")
        ),
        latest_facts.selectExpr(
            *(
                f"IF(count(*) > {MIN_EVALUATED_ROWS}, bround({expr}, 4), 0) AS {name}"
                for name, expr in metrics.items()
            )
        ),
    )


def scorecard(facts: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Compare each model version's live precision and recall with its held-out test results."""
    live_counts = facts.groupBy(*named_columns(model_version=_MODEL_VERSION_EXPR)).agg(
        *named_columns(transactions="count(*)", **_LIVE_COUNTS)
    )
    test_counts = evaluations.groupBy("run_id").agg(
        *named_columns(**_alert_counts("actual", "predicted"))
    )
    return live_counts.selectExpr("*", *_precision_recall_exprs("live")).join(
        test_counts.selectExpr(
            "run_id AS model_version", *_precision_recall_exprs("test")
        ),
        "model_version",
        "left",
    )
