"""Compute summary statistics for the clusters of each clustering run."""

import math

from pyspark.sql import DataFrame

from riskmart.domain import TYPE_NAMES
from riskmart.functions.expressions import named_columns
from riskmart.operators.medians import exact_medians
from riskmart.operators.mining_rows import HAS_VALID_FEATURES, IS_LABELLED

_CLUSTER_KEYS = ["run_id", "cluster_no"]


def members(assignments: DataFrame, typed_facts: DataFrame) -> DataFrame:
    """Join cluster assignments to facts with valid features, returning one row per run and assigned fact."""
    valid_facts = typed_facts.filter(HAS_VALID_FEATURES).select(
        "tx_id",
        "type_name",
        "amount",
        "orig_balance_delta",
        "dest_balance_delta",
        "is_fraud_actual",
    )
    return assignments.filter("cluster_no IS NOT NULL").join(valid_facts, "tx_id")


def profiles(members_df: DataFrame) -> DataFrame:
    """Compute each cluster's size, exact median amount, type distribution and confirmed fraud count.

    Scans the input three times.
    """
    agg_exprs = {
        "dominant_type": "mode(type_name, true)",
        **{
            f"{name.lower()}_rows": f"count_if(type_name = '{name}')"
            for name in TYPE_NAMES
        },
        "labelled_rows": f"count_if({IS_LABELLED})",
        "confirmed": "count_if(is_fraud_actual = 1)",
        "mean_origin_change": "avg(orig_balance_delta)",
    }
    return (
        members_df.groupBy(_CLUSTER_KEYS)
        .agg(*named_columns(member_rows="count(*)", **agg_exprs))
        .join(
            exact_medians(members_df, _CLUSTER_KEYS, "amount", row_id="tx_id"),
            _CLUSTER_KEYS,
        )
        .selectExpr(
            *_CLUSTER_KEYS, "member_rows", "median AS median_amount", *agg_exprs
        )
    )


def amount_sketches(members_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute each cluster's size and min, max and median amount in a single pass.

    Only the median is approximate, with a relative rank error of at most ``rank_error``.
    """
    return members_df.groupBy(_CLUSTER_KEYS).agg(
        *named_columns(
            member_rows="count(*)",
            min_amount="min(amount)",
            max_amount="max(amount)",
            median_amount=f"percentile_approx(amount, 0.5D, {math.ceil(1 / rank_error)})",
        )
    )
