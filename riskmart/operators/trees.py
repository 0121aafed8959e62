"""Decision tree models: JSON serialisation, and scoring with plain SQL expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskmart.functions.expressions import double
from riskmart.functions.features import FEATURES


@dataclass(frozen=True)
class Leaf:
    id: int
    prediction: int
    score: float


@dataclass(frozen=True)
class Split:
    """An internal node. Rows with ``feature <= threshold`` go to the left child."""

    id: int
    feature: str
    threshold: float
    left: Leaf | Split
    right: Leaf | Split


class NodeWithPath(NamedTuple):
    """A node with the ids of its ancestors, root first."""

    node: Leaf | Split
    ancestors: tuple[int, ...]


@dataclass(frozen=True)
class Tree:
    """A decision tree model, versioned by the id of its training run."""

    version: str
    root: Leaf | Split

    @classmethod
    def from_report(cls, version: str, report_json: str | None) -> Tree | None:
        """Parse the tree under a run report's "tree" key. Return None if it is missing or invalid."""
        try:
            tree = cls(version, _parse_node(json.loads(report_json)["tree"]))
        except (ValueError, TypeError, KeyError, OverflowError, RecursionError):
            return None
        node_ids = [node.id for node, _ in tree.walk()]
        return tree if len(set(node_ids)) == len(node_ids) else None

    def saved_form(
        self, get_extra_fields: Callable[[int], dict] = lambda node_id: {}
    ) -> dict:
        """Serialise the tree to the nested dict stored in reports, adding ``get_extra_fields(id)`` to each node."""

        def serialise_node(node: Leaf | Split) -> dict:
            if isinstance(node, Leaf):
                node_fields = {
                    "leaf": True,
                    "prediction": node.prediction,
                    "score": node.score,
                }
            else:
                node_fields = {
                    "leaf": False,
                    "feature": node.feature,
                    "threshold": node.threshold,
                }
                node_fields |= {
                    "left": serialise_node(node.left),
                    "right": serialise_node(node.right),
                }
            return {"id": node.id} | get_extra_fields(node.id) | node_fields

        return serialise_node(self.root)

    def outline(self) -> str:
        """Render the tree as indented text, listing the true branch first under each split condition."""
        lines = []
        for node, ancestors in self.walk():
            if isinstance(node, Split):
                text = f"{node.feature} <= {node.threshold:.3f}?"
            else:
                text = (
                    f"{'flag' if node.prediction else 'pass'} (score {node.score:.4f})"
                )
            lines.append("  " * len(ancestors) + text)
        return "\n".join(lines)

    def walk(self) -> Iterator[NodeWithPath]:
        """Yield all nodes in pre-order: parent, left subtree, right subtree."""
        stack = [NodeWithPath(self.root, ())]
        while stack:
            node, ancestors = entry = stack.pop()
            yield entry
            if isinstance(node, Split):
                stack += [
                    NodeWithPath(child, (*ancestors, node.id))
                    for child in (node.right, node.left)
                ]

    def leaves(self) -> list[Leaf]:
        return [node for node, _ in self.walk() if isinstance(node, Leaf)]

    def descend(self, get_leaf_value: Callable[[Leaf], object]) -> str:
        """Compile the tree to a SQL expression that evaluates to ``get_leaf_value(leaf)`` for each row's leaf."""

        def compile_node(node: Leaf | Split) -> str:
            if isinstance(node, Leaf):
                return str(get_leaf_value(node))
            condition = f"{FEATURES[node.feature]} <= {double(node.threshold)}"
            return f"IF({condition}, {compile_node(node.left)}, {compile_node(node.right)})"

        return compile_node(self.root)

    def leaf_id(self) -> str:
        return self.descend(lambda leaf: leaf.id)

    def prediction(self) -> str:
        return self.descend(lambda leaf: leaf.prediction)

    def score(self, decimals: int | None = None) -> str:
        return self.descend(
            lambda leaf: double(
                leaf.score if decimals is None else round(leaf.score, decimals)
            )
        )


def _parse_node(data: dict) -> Leaf | Split:
    if (
        data["leaf"] is True
        and data["prediction"] in (0, 1)
        and 0 <= data["score"] <= 1
    ):
        return Leaf(int(data["id"]), int(data["prediction"]), float(data["score"]))
    if (
        data["leaf"] is False
        and data["feature"] in FEATURES
        and math.isfinite(data["threshold"])
    ):
        children = _parse_node(data["left"]), _parse_node(data["right"])
        return Split(
            int(data["id"]), data["feature"], float(data["threshold"]), *children
        )
    raise ValueError("Neither a leaf nor a split")


def score(transactions: DataFrame, tree: Tree | None) -> DataFrame:
    """Add ``leaf_id``, ``is_fraud_pred``, ``fraud_probability`` and ``model_version``; null if ``tree`` is None."""
    leaf_id, prediction, probability = (
        (tree.leaf_id(), tree.prediction(), tree.score(4)) if tree else ["NULL"] * 3
    )
    scored = transactions.selectExpr(
        "*",
        f"int({leaf_id}) AS leaf_id",
        f"int({prediction}) AS is_fraud_pred",
        f"double({probability}) AS fraud_probability",
    )
    return scored.withColumn("model_version", lit(tree and tree.version).cast("string"))
