"""Rolling model performance metrics at each scored transaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmart.functions.expressions import safe_divide
from riskmart.operators.ordering import order_by_id, with_lags

ROLLING_ROWS = 500
# With this many evaluated rows or fewer, the sample is too small to report accuracy and F1.
MIN_EVALUATED_ROWS = 10
# Error rates compare the most recent window with the baseline window immediately before it.
RECENT_ROWS = 50
BASELINE_ROWS = 150

IS_EVALUATED = "(is_fraud_actual IS NOT NULL AND is_fraud_pred IS NOT NULL)"
IS_ERROR = "int(is_fraud_actual != is_fraud_pred)"

# Row number and running totals over evaluated rows. The total for any window is the difference between two rows.
RUNNING_TOTALS = {
    "row_no": f"int({IS_EVALUATED})",
    "errors": f"coalesce({IS_ERROR}, 0)",
    "hits": "int(is_fraud_actual <=> 1 AND is_fraud_pred <=> 1)",
    "positives": "coalesce(int(is_fraud_actual = 1) + int(is_fraud_pred = 1), 0)",
}

# These use the running totals and their ``old_*`` values, lagged by ROLLING_ROWS.
# Accuracy is null if no rows have been evaluated.
_WINDOW_ROWS = f"least(row_no, {ROLLING_ROWS})"
ACCURACY = f"try_divide({_WINDOW_ROWS} - (errors - old_errors), {_WINDOW_ROWS})"
F1 = safe_divide("2 * (hits - old_hits)", "positives - old_positives")
WINDOWED_TOTALS = ("errors", "hits", "positives")


def filter_evaluated(df: DataFrame) -> DataFrame:
    """Keep the rows that have both a label and a prediction, and add ``is_error``."""
    return df.filter(IS_EVALUATED).selectExpr("*", f"{IS_ERROR} AS is_error")


def compute_running_totals(
    df: DataFrame, id_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the evaluated rows with ``RUNNING_TOTALS`` accumulated in id order within each group."""
    return order_by_id(filter_evaluated(df), id_column, group_columns).running_totals(
        **RUNNING_TOTALS
    )


def with_accuracy_and_f1(
    running_totals: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add rolling ``accuracy`` and ``f1`` over the current row and the 499 preceding evaluated rows."""
    lags = {f"old_{name}": (name, ROLLING_ROWS) for name in WINDOWED_TOTALS}
    return with_lags(running_totals, group_columns, **lags).selectExpr(
        *running_totals.columns, f"{ACCURACY} AS accuracy", f"{F1} AS f1"
    )


def with_error_rates(
    running_totals: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the error rates of the last 50 evaluated rows and of the 150 before them; 0 for an empty window."""
    lags = {
        "to_recent": ("errors", RECENT_ROWS),
        "to_baseline": ("errors", RECENT_ROWS + BASELINE_ROWS),
    }
    baseline_rows = f"least(greatest(row_no - {RECENT_ROWS}, 0), {BASELINE_ROWS})"
    return with_lags(running_totals, group_columns, **lags).selectExpr(
        *running_totals.columns,
        f"{safe_divide('to_recent - to_baseline', baseline_rows)} AS error_rate_before",
        f"(errors - to_recent) / least(row_no, {RECENT_ROWS}) AS error_rate_after",
    )
