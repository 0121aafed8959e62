"""Evaluate training runs from their saved test set predictions. Fraud is the positive class."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskmart.functions.expressions import is_finite, named_columns, safe_divide
from riskmart.operators.joins import lookup
from riskmart.operators.ordering import order_by_value
from riskmart.sources.workspace import materialize

SCORES = {
    "precision_score": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
}

# Conditions that make a run's metrics unreliable.
WARNINGS = {
    "few_frauds": "tp + fn < 10",
    "no_frauds": "tp + fn = 0",
    "missed_all": "fn > 0 AND tp = 0",
    "nothing_flagged": "tp + fp = 0",
}


def confusion_counts(label_col: str, prediction_col: str) -> dict[str, str]:
    outcomes = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return {
        name: f"count_if({label_col} = {a} AND {prediction_col} = {p})"
        for name, (a, p) in outcomes.items()
    }


def with_metrics(confusion_matrices: DataFrame) -> DataFrame:
    """Add metrics, all-negative baseline accuracy and warnings to rows of ``tn``, ``fp``, ``fn`` and ``tp``."""
    row_count_expr = "(tn + fp + fn + tp)"
    warnings_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in WARNINGS.items()
    )
    return confusion_matrices.select(
        "*",
        *named_columns(
            test_rows=row_count_expr,
            accuracy=safe_divide("tp + tn", row_count_expr),
            **SCORES,
            baseline_accuracy=safe_divide("tn + fp", row_count_expr),
            warnings=f"concat_ws(',', {warnings_sql})",
        ),
    )


def run_metrics(evaluations: DataFrame) -> DataFrame:
    """Return one row per run with its confusion matrix and the columns added by ``with_metrics``."""
    valid_df = evaluations.filter("actual IN (0, 1) AND predicted IN (0, 1)")
    return with_metrics(
        valid_df.groupBy("run_id").agg(
            *named_columns(**confusion_counts("actual", "predicted"))
        )
    )


def precision_recall(evaluations: DataFrame) -> DataFrame:
    """Compute the precision-recall curve and average precision for each run with at least one positive label.

    Each distinct score is one threshold, so tied scores share a point. The curve can have as many points as
    there are rows, so running totals use range partitioning rather than a single window partition per run.
    """
    score_counts = (
        evaluations.filter(f"actual IN (0, 1) AND {is_finite('score')}")
        .groupBy("run_id", "score")
        .agg(*named_columns(tied="count(*)", tied_frauds="sum(actual)"))
    )
    curve_points = materialize(
        order_by_value(score_counts, [desc("score")], within=["run_id"])
        .running_totals(point_no="1", flagged="tied", tp="tied_frauds")
        .selectExpr("*", "tp / flagged AS precision_score")
    )
    run_totals = curve_points.groupBy("run_id").agg(
        *named_columns(frauds="max(tp)", area="sum(precision_score * tied_frauds)")
    )
    return lookup(
        curve_points, run_totals.filter("frauds > 0"), "run_id", row_id="point_no"
    ).selectExpr(
        "run_id",
        "point_no",
        "score AS threshold",
        "flagged",
        "tp",
        "precision_score",
        "tp / frauds AS recall",
        "area / frauds AS average_precision",
    )
