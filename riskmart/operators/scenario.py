"""What-if analysis of incoming transactions: account drains and simulated drift in fraud patterns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskmart.functions.calendar import period_number
from riskmart.functions.categories import depletion_band
from riskmart.functions.expressions import double, named_columns
from riskmart.operators.measures import with_measures, totals_by
from riskmart.operators.trees import Tree

SHIFT_FROM_STEP = 350
SHIFT_AMOUNT_FACTOR = 0.4


def shift_fraud(transactions: DataFrame, from_step: int = SHIFT_FROM_STEP) -> DataFrame:
    """Rewrite fraud at or after ``from_step`` as smaller transfers, and flag those rows with ``is_injected``.

    The origin's new balance and delta are recomputed from the new amount; destination columns are unchanged.
    """
    column_updates = {
        "type_name": "'TRANSFER'",
        "amount": f"bround(amount * {double(SHIFT_AMOUNT_FACTOR)}, 2)",
        "new_balance_orig": "bround(greatest(old_balance_orig - amount, 0), 2)",
        "orig_balance_delta": "new_balance_orig - old_balance_orig",
    }
    df = transactions.selectExpr(
        "*", f"is_fraud_actual <=> 1 AND step_number >= {from_step:d} AS is_injected"
    )
    # Order matters: later expressions read columns updated by earlier ones.
    for column, expression in column_updates.items():
        df = df.withColumn(column, expr(f"IF(is_injected, {expression}, {column})"))
    return df


def shift_impact(
    transactions: DataFrame, tree: Tree | None, from_step: int = SHIFT_FROM_STEP
) -> DataFrame:
    """Return weekly counts of the fraud that a tree detects before and after ``shift_fraud``."""
    is_detected = f"{tree.prediction()} = 1" if tree else "false"
    fraud_df = transactions.filter("is_fraud_actual = 1").selectExpr(
        "*", f"{is_detected} AS was_caught"
    )
    return (
        shift_fraud(fraud_df, from_step)
        .selectExpr("*", f"{is_detected} AS is_caught")
        .groupBy(*named_columns(week_number=period_number("step_number", "WEEK")))
        .agg(
            *named_columns(
                fraud_rows="count(*)",
                injected_rows="count_if(is_injected)",
                caught_before="count_if(was_caught)",
                caught_after="count_if(is_caught)",
                newly_missed="count_if(was_caught AND NOT is_caught)",
                newly_caught="count_if(is_caught AND NOT was_caught)",
            )
        )
    )


def drain_profile(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and fraud by transaction type and the origin account's depletion band."""
    depletion_expr = depletion_band("old_balance_orig", "new_balance_orig")
    return totals_by(
        with_measures(transactions),
        "type_name",
        *named_columns(drain_type=depletion_expr),
    )
