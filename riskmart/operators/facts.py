"""Build fact rows from scored transactions and deduplicate replayed transactions."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskmart.domain import SIGNATURE_COLUMNS
from riskmart.functions.expressions import map_values, named_columns, timestamp_literal
from riskmart.operators.joins import lookup, union_by_name
from riskmart.operators.ordering import order_by_id
from riskmart.sources.schemas import columns_of


def build_facts(
    scored_df: DataFrame,
    *,
    accounts: DataFrame,
    busiest: DataFrame,
    type_keys: Mapping[str, int],
    largest_id: int,
    loaded_at: datetime,
) -> DataFrame:
    """Build fact rows, assigning IDs after ``largest_id`` in ``seq_no`` order.

    ``accounts`` must contain every referenced account, and ``busiest`` lists the hot account IDs to salt.
    Transactions whose type is not in ``type_keys`` are dropped. ``seq_no`` is kept as the last column.
    """
    typed_df = scored_df.withColumn(
        "type_key", map_values("type_name", type_keys).cast("bigint")
    )
    enriched_df = typed_df = typed_df.filter("type_key IS NOT NULL")
    for role in ("orig", "dest"):
        account_keys = accounts.selectExpr(
            f"account_id AS name_{role}", f"acc_key AS {role}_acc_key"
        )
        enriched_df = lookup(
            enriched_df, account_keys, f"name_{role}", row_id="seq_no", hot=busiest
        )
    derived_cols = named_columns(
        time_key="bigint(step_number)",
        prediction_error="abs(is_fraud_actual - fraud_probability)",
        ingested_at=timestamp_literal(loaded_at),
    )
    numbered = (
        order_by_id(enriched_df, "seq_no")
        .counted_on(typed_df)
        .row_numbers("tx_id", largest_id)
    )
    return numbered.select("*", *derived_cols).select(
        *columns_of("fact_transactions"), "seq_no"
    )


def new_signatures(transactions: DataFrame, typed_facts: DataFrame) -> DataFrame:
    """Return the first ``seq_no`` for each transaction signature that is not already in the fact table.

    Uses a union and aggregation instead of a join, so null labels compare equal and duplicates are partially
    aggregated before the shuffle. Only facts within the transactions' step range are read.
    """
    min_step, max_step = transactions.selectExpr(
        "min(step_number)", "max(step_number)"
    ).first()
    facts_in_range = typed_facts.filter(
        col("step_number").between(lit(min_step), lit(max_step))
    )
    return (
        union_by_name(
            transactions.select(*SIGNATURE_COLUMNS, "seq_no"),
            facts_in_range.select(*SIGNATURE_COLUMNS),
        )
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(
            *named_columns(
                first_seq_no="min(seq_no)", is_stored="bool_or(seq_no IS NULL)"
            )
        )
        .filter("NOT is_stored")
        .selectExpr("first_seq_no AS seq_no")
    )
