"""Train the fraud decision tree and evaluate it on held-out time steps."""

from collections import defaultdict
from dataclasses import dataclass, replace
from typing import NamedTuple

from riskmart.domain import require_between, require_one_of
from riskmart.functions.expressions import named_columns
from riskmart.functions.impurity import IMPURITIES
from riskmart.operators.growing import grow_tree
from riskmart.operators.splitting import CLASS_COUNTS, ClassCounts, TimeSplit
from riskmart.operators.tree_audit import NodeTraffic
from riskmart.operators.trees import Leaf, Split, Tree
from riskmart.sources.workspace import scratch_scope


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 4
    min_samples_leaf: int = 5
    test_fraction: float = 0.25
    criterion: str = "gini"
    seed: int = 42

    def __post_init__(self) -> None:
        require_between("max_depth", self.max_depth, 2, 8)
        require_between("min_samples_leaf", self.min_samples_leaf, 1, 50)
        require_between("test_fraction", self.test_fraction, 0.15, 0.4)
        require_one_of("criterion", self.criterion, IMPURITIES)


class ConfusionMatrix(NamedTuple):
    tn: int
    fp: int
    fn: int
    tp: int


@dataclass(frozen=True)
class FittedTree:
    """A tree with per-node class counts for the training and test sets. All run metrics are derived from these."""

    tree: Tree
    train: NodeTraffic
    test: NodeTraffic

    def confusion(self, node_stats: NodeTraffic) -> ConfusionMatrix:
        """Return the confusion matrix for ``self.train`` or ``self.test``."""
        by_prediction = [ClassCounts(), ClassCounts()]
        for leaf in self.tree.leaves():
            by_prediction[leaf.prediction] = by_prediction[leaf.prediction].plus(
                node_stats.counts[leaf.id]
            )
        unflagged, flagged = by_prediction
        return ConfusionMatrix(
            tn=unflagged.honest, fp=flagged.honest, fn=unflagged.fraud, tp=flagged.fraud
        )

    def node_rows(self, criterion: str) -> list[tuple]:
        """Return one tuple per node: id, depth, feature, threshold, child ids, and training set statistics."""
        rows = []
        for node, ancestors in self.tree.walk():
            split_fields = (
                [None] * 4
                if isinstance(node, Leaf)
                else [node.feature, node.threshold, node.left.id, node.right.id]
            )
            counts = self.train.counts[node.id]
            impurity = self.train.impurity(node.id, criterion)
            prediction = int(self.train.fraud_share(node.id) > 0.5)
            rows.append(
                (
                    node.id,
                    len(ancestors),
                    *split_fields,
                    counts.rows,
                    counts.fraud,
                    impurity,
                    prediction,
                )
            )
        return rows

    def test_curve(self) -> list[dict]:
        """Return the test set's precision-recall curve by descending leaf score; empty if the set has no fraud."""
        n_fraud = self.test.counts[self.tree.root.id].fraud
        by_score = defaultdict(ClassCounts)
        for leaf in self.tree.leaves():
            by_score[leaf.score] = by_score[leaf.score].plus(self.test.counts[leaf.id])
        points, flagged = [], ClassCounts()
        for score, counts in sorted(by_score.items(), reverse=True):
            flagged = flagged.plus(counts)
            if counts.rows and n_fraud:
                points.append(
                    {
                        "threshold": score,
                        "precision": flagged.fraud / flagged.rows,
                        "recall": flagged.fraud / n_fraud,
                    }
                )
        return points


def fit_tree(
    split: TimeSplit, settings: TreeSettings, version: str = "unsaved"
) -> FittedTree:
    """Fit a class-balanced CART tree to the training set, then count train and test rows per leaf in one scan."""
    split.require_trainable()
    with scratch_scope(split.labelled.sparkSession):
        root = grow_tree(
            split,
            settings.criterion,
            settings.max_depth,
            settings.min_samples_leaf,
            settings.seed,
        )
    tree = Tree(version, root)

    leaf_counts = (
        split.rows()
        .groupBy("side", *named_columns(leaf_id=tree.leaf_id()))
        .agg(*named_columns(**CLASS_COUNTS))
        .collect()
    )
    train_stats, test_stats = (
        NodeTraffic.from_leaves(
            tree, (row[1:] for row in leaf_counts if row.side == subset)
        )
        for subset in ("train", "test")
    )
    return FittedTree(
        Tree(version, _with_leaf_scores(root, train_stats)), train_stats, test_stats
    )


def _with_leaf_scores(node: Leaf | Split, train_stats: NodeTraffic) -> Leaf | Split:
    """Return a copy of the subtree with each leaf scored by the class-weighted fraud rate of its training rows."""
    if isinstance(node, Split):
        return replace(
            node,
            left=_with_leaf_scores(node.left, train_stats),
            right=_with_leaf_scores(node.right, train_stats),
        )
    fraud_prob = train_stats.fraud_share(node.id)
    return Leaf(node.id, int(fraud_prob > 0.5), fraud_prob)
