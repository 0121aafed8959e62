"""Measures shared by all OLAP reports. They are additive, so a row can be one fact or an aggregate of billions."""

from pyspark.sql import Column, DataFrame

from riskmart.functions.expressions import named_columns

# The contribution of one fact or transaction to each measure. A null label counts as neither fraud nor labelled.
_CONTRIBUTIONS = {
    "tx_count": "1L",
    "total_amount": "amount",
    "fraud_count": "coalesce(is_fraud_actual, 0L)",
    "labelled_count": "bigint(is_fraud_actual IS NOT NULL)",
    "amount_count": "bigint(amount IS NOT NULL)",
}
SUMS = {name: f"sum({name})" for name in _CONTRIBUTIONS}
MEASURES = {name: expr for name, expr in SUMS.items() if name != "amount_count"}
MEAN_AMOUNT = "try_divide(sum(total_amount), sum(amount_count))"


def with_measures(facts_df: DataFrame) -> DataFrame:
    """Add each row's contribution to every measure."""
    return facts_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _CONTRIBUTIONS.items())
    )


def totals_by(measures_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the four measures by ``keys``; null keys form their own group."""
    return measures_df.groupBy(*keys).agg(*named_columns(**MEASURES))


def summarise_facts(measures_df: DataFrame) -> DataFrame:
    """Pre-aggregate facts by time, type and label, leaving about fifteen rows per step.

    Each group keeps its lowest ``tx_id``. Summary rows can be re-aggregated together with newer facts.
    """
    grouped = measures_df.groupBy(
        "time_key", "type_key", "step_number", "is_fraud_actual"
    )
    return grouped.agg(*named_columns(tx_id="min(tx_id)", **SUMS))
