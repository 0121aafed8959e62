"""Evaluate saved trees on labelled rows: node statistics, feature importances and weekly backtests."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from riskmart.functions.calendar import period_number
from riskmart.functions.expressions import named_columns, total
from riskmart.functions.features import FEATURES
from riskmart.operators.evaluation import SCORES, confusion_counts
from riskmart.operators.joins import union_by_name
from riskmart.operators.splitting import CLASS_COUNTS, ClassCounts
from riskmart.operators.trees import Leaf, Split, Tree
from riskmart.sources.workspace import materialize, create_small_df

_TREES_PER_SCAN = 16


@dataclass(frozen=True)
class NodeTraffic:
    """Counts of the legitimate and fraudulent rows reaching each tree node. Each class has a total weight of 1/2."""

    tree: Tree
    counts: Mapping[int, ClassCounts]

    @classmethod
    def from_leaves(
        cls, tree: Tree, leaf_counts: Iterable[tuple[int, int, int]]
    ) -> "NodeTraffic":
        """Roll up ``(leaf id, legitimate count, fraud count)`` tuples from each leaf to its ancestors."""
        paths = {node.id: (*ancestors, node.id) for node, ancestors in tree.walk()}
        counts = dict.fromkeys(paths, ClassCounts())
        for leaf_id, n_legit, n_fraud in leaf_counts:
            for node_id in paths[leaf_id]:
                counts[node_id] = counts[node_id].plus(ClassCounts(n_legit, n_fraud))
        return cls(tree, counts)

    def _weights(self, node_id: int) -> list[float]:
        class_totals = self.counts[self.tree.root.id]
        return [
            count / (2 * max(class_total, 1))
            for count, class_total in zip(self.counts[node_id], class_totals)
        ]

    def fraud_share(self, node_id: int) -> float:
        legit_weight, fraud_weight = self._weights(node_id)
        return fraud_weight / (legit_weight + fraud_weight) if fraud_weight else 0.0

    def impurity(self, node_id: int, criterion: str) -> float:
        fraud_prob = self.fraud_share(node_id)
        if criterion == "gini":
            return 2 * fraud_prob * (1 - fraud_prob)
        return sum(p * math.log2(1 / p) for p in (fraud_prob, 1 - fraud_prob) if p)

    def importances(
        self, criterion: str = "gini"
    ) -> list[tuple[str, int, float, float]]:
        """Return each feature's name, split count, weighted impurity decrease and normalised importance."""

        def weighted_impurity(node: Leaf | Split) -> float:
            return sum(self._weights(node.id)) * self.impurity(node.id, criterion)

        split_counts = Counter()
        gains = defaultdict(float)
        for node, _ in self.tree.walk():
            if isinstance(node, Split):
                split_counts[node.feature] += 1
                gains[node.feature] += (
                    weighted_impurity(node)
                    - weighted_impurity(node.left)
                    - weighted_impurity(node.right)
                )
        total_gain = sum(gains.values())
        return [
            (
                name,
                split_counts[name],
                gains[name],
                gains[name] / total_gain if total_gain else 0.0,
            )
            for name in FEATURES
        ]


def feature_importance(labelled: DataFrame, tree: Tree | None) -> DataFrame:
    """Return each feature's Gini importance on the labelled rows; all zeros if ``tree`` is None."""
    tree = tree or Tree("", Leaf(0, 0, 0.0))
    leaf_counts = (
        labelled.groupBy(*named_columns(leaf_id=tree.leaf_id()))
        .agg(*named_columns(**CLASS_COUNTS))
        .collect()
    )
    rows = NodeTraffic.from_leaves(tree, leaf_counts).importances()
    return create_small_df(
        labelled.sparkSession,
        rows,
        "feature string, splits int, gain double, importance double",
    )


def audit_trees(
    audit_fn: Callable[[DataFrame, Sequence[Tree]], DataFrame],
    labelled: DataFrame,
    trees: Iterable[Tree],
) -> DataFrame:
    """Apply ``node_table`` or ``backtest`` to the trees in batches, one scan each, to limit the query plan size."""
    batches = batched(trees, _TREES_PER_SCAN)
    first = next(batches, ())
    second = next(batches, None)
    if second is None:
        return audit_fn(labelled, first)
    labelled = materialize(labelled)
    return union_by_name(
        *(
            materialize(audit_fn(labelled, batch))
            for batch in chain([first, second], batches)
        )
    )


def _explode_by_tree(
    labelled: DataFrame, tree_exprs: Iterable[str], output_col: str
) -> DataFrame:
    """Explode each row into one row per tree, without a shuffle, adding ``tree_no`` and that tree's output."""
    array_sql = f"CAST(array({', '.join(tree_exprs)}) AS ARRAY<INT>)"
    return labelled.selectExpr(
        "*", f"posexplode({array_sql}) AS (tree_no, {output_col})"
    )


def node_table(labelled: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return one row per tree node with its sample and fraud counts, using a single scan for all trees."""
    nodes, paths = [], []
    for tree_no, tree in enumerate(trees):
        for node, ancestors in tree.walk():
            is_leaf = isinstance(node, Leaf)
            node_fields = (
                (None, None, node.prediction)
                if is_leaf
                else (node.feature, node.threshold, None)
            )
            parent_id = ancestors[-1] if ancestors else None
            nodes.append(
                (
                    tree_no,
                    tree.version,
                    node.id,
                    parent_id,
                    len(ancestors),
                    is_leaf,
                    *node_fields,
                )
            )
            paths += [
                (tree_no, node.id, path_node_id)
                for path_node_id in (*ancestors, node.id)
                if is_leaf
            ]
    spark = labelled.sparkSession
    nodes_df = create_small_df(
        spark,
        nodes,
        "tree_no int, run_id string, node_id int, parent_id int, node_depth int, is_leaf boolean, "
        "feature string, threshold double, prediction int",
    )
    path_counts = (
        _explode_by_tree(labelled, (tree.leaf_id() for tree in trees), "leaf_id")
        .groupBy("tree_no", "leaf_id")
        .agg(*named_columns(**CLASS_COUNTS))
        .join(
            create_small_df(spark, paths, "tree_no int, leaf_id int, node_id int"),
            ["tree_no", "leaf_id"],
        )
    )
    return (
        nodes_df.join(path_counts, ["tree_no", "node_id"], "left")
        .groupBy(nodes_df.columns[1:])
        .agg(*named_columns(samples=total("honest + fraud"), fraud_rows=total("fraud")))
    )


def backtest(labelled: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return each tree's weekly confusion matrix and metrics, using a single scan for all trees."""
    count_exprs = confusion_counts("is_fraud_actual", "predicted")
    versions = lit([tree.version for tree in trees]).cast("array<string>")
    return (
        _explode_by_tree(labelled, (tree.prediction() for tree in trees), "predicted")
        .groupBy(
            "tree_no", *named_columns(week_number=period_number("step_number", "WEEK"))
        )
        .agg(*named_columns(**count_exprs))
        .select(
            get(versions, "tree_no").alias("run_id"),
            "week_number",
            *count_exprs,
            *named_columns(**SCORES),
        )
    )
