"""Grow a CART tree level by level, with one aggregation over the training rows per level.

MLlib's classifier is not used because it merges sibling leaves with the same prediction, losing their separate scores.
"""

from collections.abc import Mapping
from itertools import count

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from riskmart.functions.expressions import double, named_columns
from riskmart.functions.features import FEATURES, MONEY_FEATURES
from riskmart.functions.impurity import weighted_impurity
from riskmart.operators.splitting import CLASS_COUNTS, TimeSplit
from riskmart.operators.trees import Leaf, Split, Tree
from riskmart.sources.workspace import materialize

# Maximum candidate thresholds per monetary feature, and the approximate sample size per class used to choose
# them. The candidates are then evaluated on the full training set.
_CANDIDATE_THRESHOLDS = 512
_SAMPLES_PER_CLASS = 16_384
# Smaller gains are floating-point error in a pure node.
_MIN_GAIN = 1e-12


def grow_tree(
    time_split: TimeSplit, criterion: str, max_depth: int, min_leaf_rows: int, seed: int
) -> Leaf | Split:
    """Fit a tree with balanced class weights and return its root. The leaves are not scored yet.

    The result is independent of row order and partitioning. Ties between splits are broken by feature order,
    then by the lower threshold.
    """
    thresholds = _candidate_thresholds(time_split, seed)
    bin_counts = materialize(_count_by_bin(time_split.train_rows(), thresholds))
    # During training, node n has children 2n and 2n + 1, and each split is stored as (feature, last left bin).
    node_splits: dict[int, tuple[str, int]] = {}

    def build_binned_tree(node: int) -> Leaf | Split:
        if node not in node_splits:
            return Leaf(node, 0, 0.0)
        return Split(
            node,
            *node_splits[node],
            build_binned_tree(2 * node),
            build_binned_tree(2 * node + 1),
        )

    for depth in range(max_depth):
        node_bins = bin_counts.selectExpr(
            "*", f"explode(array({Tree('', build_binned_tree(1)).leaf_id()})) AS node"
        )
        new_splits = _find_best_splits(
            node_bins.filter(f"node >= {2**depth}"),
            time_split.class_weights(),
            criterion,
            min_leaf_rows,
        )
        if not new_splits:
            break
        node_splits |= new_splits

    node_ids = count()

    def build_final_tree(node: int) -> Leaf | Split:
        if node not in node_splits:
            return Leaf(next(node_ids), 0, 0.0)
        feature, last_left_bin = node_splits[node]
        threshold = (
            float(thresholds[feature][last_left_bin]) if feature in thresholds else 0.5
        )
        return Split(
            next(node_ids),
            feature,
            threshold,
            build_final_tree(2 * node),
            build_final_tree(2 * node + 1),
        )

    return build_final_tree(1)


def _candidate_thresholds(time_split: TimeSplit, seed: int) -> dict[str, np.ndarray]:
    """Return sorted midpoints between sampled values of each monetary feature, at class-balanced quantiles."""
    non_fraud_fraction, fraud_fraction = (
        double(_SAMPLES_PER_CLASS / row_count) for row_count in time_split.train.counts
    )
    is_sampled = f"xxhash64(tx_id, {seed:d}) / {double(2**64)} + 0.5D <= IF(is_fraud_actual = 1, {fraud_fraction}, {non_fraud_fraction})"
    sample = (
        time_split.train_rows()
        .filter(is_sampled)
        .select("is_fraud_actual", *MONEY_FEATURES)
        .toArrow()
    )
    labels = sample["is_fraud_actual"].to_numpy()

    def compute_midpoints(values: np.ndarray) -> np.ndarray:
        distinct = np.unique(values)
        split_indices = np.arange(len(distinct) - 1)
        if len(split_indices) > _CANDIDATE_THRESHOLDS:
            values_by_class = [np.sort(values[labels == label]) for label in (0, 1)]
            balanced_cdf = (
                sum(
                    np.searchsorted(x, distinct[:-2], "right") / len(x)
                    for x in values_by_class
                )
                / 2
            )
            split_indices = np.searchsorted(
                balanced_cdf, np.linspace(0, 1, _CANDIDATE_THRESHOLDS)
            )
        lower = distinct[split_indices]
        upper = distinct[split_indices + 1]
        return np.unique(np.minimum(lower / 2 + upper / 2, np.nextafter(upper, lower)))

    return {
        feature: compute_midpoints(sample[feature].to_numpy())
        for feature in MONEY_FEATURES
    }


def _count_by_bin(df: DataFrame, thresholds: Mapping[str, np.ndarray]) -> DataFrame:
    """Count rows per class by type and feature bins. A value's bin index is the number of thresholds it exceeds."""
    for feature, feature_thresholds in thresholds.items():
        if not len(feature_thresholds):
            df = df.withColumn(f"{feature}_bin", lit(0))
            continue
        # Buckets include their lower edge, so place each edge just above its threshold.
        # Adding 0.0 normalizes -0.0, which Bucketizer treats as less than 0.0.
        edges = [
            -np.inf,
            *(np.nextafter(feature_thresholds, np.inf) + 0.0).tolist(),
            np.inf,
        ]
        bucketizer = Bucketizer(
            splits=edges, inputCol=feature, outputCol=f"{feature}_bin"
        )
        df = bucketizer.transform(df.withColumn(feature, col(feature) + 0.0))
    bin_cols = named_columns(
        **{feature: f"int({feature}_bin)" for feature in thresholds}
    )
    return df.groupBy("type_name", *bin_cols).agg(*named_columns(**CLASS_COUNTS))


def _find_best_splits(
    bin_counts: DataFrame,
    class_weights: tuple[float, float],
    criterion: str,
    min_leaf_rows: int,
) -> dict[int, tuple[str, int]]:
    """Return the best split as (feature, last left bin) for each node where splitting reduces impurity."""
    non_fraud_weight, fraud_weight = map(double, class_weights)

    def impurity_expr(non_fraud: str, fraud: str) -> str:
        return weighted_impurity(
            criterion,
            f"(({fraud}) * {fraud_weight})",
            f"(({non_fraud}) * {non_fraud_weight})",
        )

    bins_sql = ", ".join(f"int({expr})" for expr in FEATURES.values())
    partition_clause = "PARTITION BY node, feature"
    window_sums = {
        f"left_{name}": f"sum({name}) OVER ({partition_clause} ORDER BY bin)"
        for name in CLASS_COUNTS
    }
    window_sums |= {
        f"all_{name}": f"sum({name}) OVER ({partition_clause})" for name in CLASS_COUNTS
    }
    child_impurities = impurity_expr("left_honest", "left_fraud"), impurity_expr(
        "all_honest - left_honest", "all_fraud - left_fraud"
    )
    node_weight = f"(all_honest * {non_fraud_weight} + all_fraud * {fraud_weight})"
    best_splits = (
        bin_counts.selectExpr(
            "node", *CLASS_COUNTS, f"posexplode(array({bins_sql})) AS (feature, bin)"
        )
        .groupBy("node", "feature", "bin")
        .agg(*named_columns(**{name: f"sum({name})" for name in CLASS_COUNTS}))
        .repartition("node")
        .select("*", *named_columns(**window_sums))
        .filter(
            f"left_honest + left_fraud BETWEEN {min_leaf_rows:d} AND all_honest + all_fraud - {min_leaf_rows:d}"
        )
        .selectExpr(
            "*",
            f"({' + '.join(child_impurities)} - {impurity_expr('all_honest', 'all_fraud')}) / {node_weight} AS change",
        )
        .groupBy("node")
        .agg(F.min(struct("change", "feature", "bin")))
    )
    return {
        node: (list(FEATURES)[split.feature], split.bin)
        for node, split in best_splits.collect()
        if -split.change > _MIN_GAIN
    }
