"""Packed R-trees over count vectors, stored as a table of leaves and joined level by level.

Each set is indexed as a point: its tokens are hashed into ``NUM_TOKEN_GROUPS`` groups and counted per group. The sum
of the element-wise minima of two points is an upper bound on the sets' overlap (Zhang et al., 2020). Applied to the
upper corners of two bounding boxes, the bound covers every point inside them, so entire subtrees can be pruned.

There is one tree per ``bucket``. Each point has a ``set_id``, ``size`` and ``counts``, the number of tokens exclusive
to the set (``own``), an upper bound on its overlap with a match found in this bucket (``reach``), and its connected
component ``label``, or null if unknown. No task holds more than two leaves of a tree at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    zip_with,
)

from riskmart.llm.joins import broadcast_or_salted_join
from riskmart.llm.storage import store
from riskmart.llm.texts import chunk_slices, sizes_to_offsets
from riskmart.operators.ordering import order_by_value

NUM_TOKEN_GROUPS = 64
LEAF_SIZE = 128
FAN_OUT = 32
_PAIRS_PER_BATCH = 1 << 19


def meets_similarity_threshold(overlap, total_size, percent: int):
    """Check whether an overlap gives a Jaccard similarity of at least ``percent``. Takes integer columns or arrays."""
    return 100 * overlap >= percent * (total_size - overlap)


@dataclass(frozen=True)
class CountTrees:
    """One R-tree per bucket, stored as ``leaves`` with ``bucket``, ``node`` (zero-based), ``box`` and ``points``."""

    leaves: DataFrame
    percent: int

    @classmethod
    def pack(cls, points: DataFrame, percent: int) -> CountTrees:
        """Bulk-load the leaves, ordering points by component and then by fewest exclusive tokens."""
        ranked = order_by_value(
            points, ["label", "own", "counts", "set_id"], within=["bucket"]
        ).row_numbers("rank", after=-1)
        labelled = ranked.withColumn("label", coalesce("label", "set_id"))
        point = struct("rank", "set_id", "size", "own", "reach", "label", "counts")
        leaves = labelled.groupBy(
            "bucket", expr(f"rank div {LEAF_SIZE}").alias("node")
        ).agg(
            _bounding_box("counts", "size", "reach", "label", "label"),
            sort_array(collect_list(point)).alias("points"),
        )
        return cls(store(leaves), percent)

    def likeliest_pairs(self) -> DataFrame:
        """Return at most one candidate per set: the earliest that passes the overlap bound.

        Only the first, previous and current leaves are searched. This runs in linear time and links a large cluster
        of near-duplicates to its most representative member.
        """
        node = col("node")
        candidate_nodes = array_distinct(
            array(lit(0), greatest(node - 1, lit(0)), node)
        )
        leaf_pairs = self.leaves.select(
            "bucket",
            explode(candidate_nodes).alias("left_node"),
            node.alias("right_node"),
        )
        return (
            self._point_pairs(leaf_pairs, earliest_only=True)
            .groupBy("right_id")
            .agg(F.min(struct("left_own", "left_id"))["left_id"].alias("left_id"))
        )

    def possible_pairs(self) -> DataFrame:
        """Return all distinct pairs of sets that share a bucket, have different labels and pass the overlap bound."""
        pairs = self._point_pairs(store(self._descend()), earliest_only=False)
        ordered_ids = least("left_id", "right_id").alias("left_id"), greatest(
            "left_id", "right_id"
        ).alias("right_id")
        return pairs.select(*ordered_ids).distinct()

    def _descend(self) -> DataFrame:
        """Self-join each tree from the root down and return the leaf pairs that remain after pruning."""
        levels = [self.leaves.select("bucket", "node", "box")]
        last_leaf = self.leaves.agg(F.max("node")).first()[0] or 0
        parent = expr(f"node div {FAN_OUT}")
        while FAN_OUT ** len(levels) <= last_leaf:
            box = _bounding_box(
                "box.corner",
                "box.least_size",
                "box.reach",
                "box.first_label",
                "box.last_label",
            )
            levels.append(
                store(levels[-1].groupBy("bucket", parent.alias("node")).agg(box))
            )

        pairs = (
            levels[-1]
            .filter("node = 0")
            .selectExpr("bucket", "node AS left_node", "node AS right_node")
        )
        for level in reversed(levels):
            pairs = pairs.toDF("bucket", "left_parent", "right_parent")
            for side in ("left", "right"):
                children = level.select("bucket", parent, "node", "box")
                children = children.toDF(
                    "bucket", f"{side}_parent", f"{side}_node", f"{side}_box"
                )
                pairs = pairs.join(children, ["bucket", f"{side}_parent"])
            may_match = _may_contain_match(
                col("left_box"), col("right_box"), self.percent
            )
            pairs = (
                pairs.filter("left_node <= right_node")
                .filter(may_match)
                .select("bucket", "left_node", "right_node")
            )
        return pairs

    def _point_pairs(self, leaf_pairs: DataFrame, earliest_only: bool) -> DataFrame:
        def alias_leaves(side: str) -> DataFrame:
            return self.leaves.selectExpr(
                "bucket", f"node AS {side}_node", f"points AS {side}_points"
            )

        percent = self.percent

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _compare_leaves(batch, percent, earliest_only)

        pairs = broadcast_or_salted_join(
            leaf_pairs,
            alias_leaves("left"),
            ["bucket", "left_node"],
            spread_by="right_node",
        )
        pairs = pairs.join(
            alias_leaves("right").hint("merge"), ["bucket", "right_node"]
        )
        pairs = pairs.selectExpr(
            "left_points", "right_points", "left_node = right_node AS same_leaf"
        )
        return pairs.mapInArrow(
            compare_batches, "left_id long, right_id long, left_own long"
        )


def _bounding_box(
    corner: str, size: str, reach: str, first_label: str, last_label: str
) -> Column:
    """Aggregate points or boxes into a bounding box. The overlap bound does not need the lower corner."""
    return struct(
        array(*(F.max(col(corner)[group]) for group in range(NUM_TOKEN_GROUPS))).alias(
            "corner"
        ),
        F.min(size).alias("least_size"),
        F.max(reach).alias("reach"),
        F.min(first_label).alias("first_label"),
        F.max(last_label).alias("last_label"),
    ).alias("box")


def _may_contain_match(left: Column, right: Column, percent: int) -> Column:
    same_component = least(left.first_label, right.first_label) == greatest(
        left.last_label, right.last_label
    )
    min_counts = zip_with(left.corner, right.corner, lambda x, y: least(x, y))
    count_bound = aggregate(min_counts, lit(0).cast("long"), lambda acc, x: acc + x)
    max_overlap = least(count_bound, left.reach, right.reach)
    return ~same_component & meets_similarity_threshold(
        max_overlap, left.least_size + right.least_size, percent
    )


class _Leaves:
    """An Arrow column of leaves, flattened into one NumPy array per point field."""

    def __init__(self, leaves: pa.ListArray):
        points = leaves.flatten()
        self.lengths = leaves.value_lengths().to_numpy()
        self._offsets = sizes_to_offsets(self.lengths)
        self.set_id, self.size, self.own, self.reach, self.label = (
            points.field(name).to_numpy()
            for name in ("set_id", "size", "own", "reach", "label")
        )
        self.counts = (
            points.field("counts").flatten().to_numpy().reshape(-1, NUM_TOKEN_GROUPS)
        )

    def points_of(self, leaf: int) -> np.ndarray:
        return np.arange(self._offsets[leaf], self._offsets[leaf + 1])


def _compare_leaves(
    batch: pa.RecordBatch, percent: int, earliest_only: bool
) -> Iterator[pa.RecordBatch]:
    left = _Leaves(batch["left_points"])
    right = _Leaves(batch["right_points"])
    same_leaf = batch["same_leaf"].to_pylist()

    def find_candidate_pairs(row: int) -> np.ndarray:
        left_idx = left.points_of(row)
        right_idx = right.points_of(row)
        sizes = left.size[left_idx, None] + right.size[right_idx]
        may_match = meets_similarity_threshold(
            np.minimum(left.reach[left_idx, None], right.reach[right_idx]),
            sizes,
            percent,
        )
        may_match &= left.label[left_idx, None] != right.label[right_idx]
        i, j = np.nonzero(np.triu(may_match, 1) if same_leaf[row] else may_match)
        pairs = np.stack([left_idx[i], right_idx[j]])
        max_overlap = np.minimum(left.counts[pairs[0]], right.counts[pairs[1]]).sum(
            axis=1, dtype=np.int64
        )
        pairs = pairs[:, meets_similarity_threshold(max_overlap, sizes[i, j], percent)]
        return (
            pairs[:, np.unique(pairs[1], return_index=True)[1]]
            if earliest_only
            else pairs
        )

    for chunk in chunk_slices(left.lengths * right.lengths, _PAIRS_PER_BATCH):
        left_idx, right_idx = np.hstack(
            [find_candidate_pairs(row) for row in range(chunk.start, chunk.stop)]
        )
        columns = {
            "left_id": left.set_id[left_idx],
            "right_id": right.set_id[right_idx],
            "left_own": left.own[left_idx],
        }
        yield pa.record_batch(columns)
