"""Approximate silhouette scores for clustering runs.

The exact silhouette requires all pairwise distances. Instead, every member is scored, in parallel blocks,
against a weighted sample of each cluster, whose size does not grow with the data.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskmart.domain import TYPE_NAMES, require_between
from riskmart.functions.expressions import (
    double,
    group_key,
    named_columns,
    safe_divide,
    weighted_sum,
)
from riskmart.operators.joins import lookup, force_repartition, union_by_name
from riskmart.operators.scaling import LOG_FEATURES, LOG_MONEY_COLUMNS, Z_COLUMNS
from riskmart.sources.workspace import materialize

_CLUSTER_KEYS = ["run_id", "cluster_no"]
_GRID_LEVELS = 4
_BLOCK_ROWS = 1 << 14
# Sized so that a chunk of pairwise distances fits in the CPU cache.
_PAIRS_PER_CHUNK = 1 << 16
# Floating-point error can produce a distance up to this value between identical points.
_DISTANCE_EPSILON = 1e-6


class _WeightedSample(NamedTuple):
    """Sample points for one cluster, each weighted by the number of members it represents."""

    points: np.ndarray
    weights: np.ndarray


def compute_silhouettes(
    member_features: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Return each run's ``member_rows``, ``clusters`` and mean Euclidean ``silhouette`` (null for a single cluster).

    The ``LOG_FEATURES`` columns are standardised over all members of the run. ``tolerance`` is the standard error
    of a member's mean distance to a cluster, relative to the standard deviation of those distances. About
    ``1 / tolerance**2`` points are sampled per cluster; clusters of that size or smaller are used in full.
    """
    require_between("tolerance", tolerance, 0.002, 1)
    stat_exprs = {}
    for column in LOG_FEATURES:
        stat_exprs[f"mean_{column}"] = f"avg({column})"
        stat_exprs[f"deviation_{column}"] = (
            f"IF(min({column}) < max({column}), stddev_pop({column}), 0)"
        )
    size_columns = named_columns(
        member_rows="count(*)", blocks=f"ceil(count(*) / {_BLOCK_ROWS})"
    )
    run_stats = materialize(
        member_features.groupBy("run_id").agg(
            *size_columns, *named_columns(**stat_exprs)
        )
    )
    z_score_exprs = {
        z: safe_divide(f"{name} - mean_{name}", f"deviation_{name}")
        for z, name in zip(Z_COLUMNS, LOG_FEATURES, strict=True)
    }
    points = lookup(member_features, run_stats, "run_id", row_id="tx_id").select(
        *_CLUSTER_KEYS,
        "tx_id",
        "blocks",
        *LOG_FEATURES,
        *named_columns(ticket="xxhash64(tx_id)", **z_score_exprs),
    )

    samples = _sample_clusters(member_features, points, math.ceil(tolerance**-2))
    blocks = union_by_name(
        points.selectExpr(
            *_CLUSTER_KEYS, *Z_COLUMNS, "0D AS weight", "pmod(ticket, blocks) AS block"
        ),
        samples.selectExpr(
            *_CLUSTER_KEYS,
            *Z_COLUMNS,
            "weight",
            "explode(sequence(0L, blocks - 1)) AS block",
        ),
    )
    return (
        force_repartition(blocks, "run_id", "block")
        .groupBy("run_id", "block")
        .applyInArrow(
            _score_block, "run_id string, scored bigint, clusters bigint, total double"
        )
        .groupBy("run_id")
        .agg(
            *named_columns(
                member_rows="sum(scored)",
                clusters="int(max(clusters))",
                silhouette="IF(max(clusters) > 1, sum(total) / sum(scored), NULL)",
            )
        )
    )


def _sample_clusters(
    member_features: DataFrame, points: DataFrame, sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` members per cluster, plus one per occupied cell of a grid over its range.

    Weights are stratified by cell: its member count is split evenly among its sampled points, so rare types and
    outliers are represented proportionally.
    """
    cluster_key = named_columns(cluster=group_key(_CLUSTER_KEYS))
    range_exprs = {
        f"{bound}_{column}": f"{bound}({column})"
        for column in LOG_MONEY_COLUMNS
        for bound in ("min", "max")
    }
    cluster_stats = materialize(
        member_features.groupBy(*cluster_key).agg(
            *named_columns(size="count(*)", **range_exprs)
        )
    )
    sample_keys = named_columns(
        cell=_grid_cell(),
        drawn=f"IF(ticket / {double(2**64)} + 0.5D <= {sample_size} / size, tx_id, NULL)",
    )
    return (
        lookup(
            points.select("*", *cluster_key), cluster_stats, "cluster", row_id="tx_id"
        )
        .groupBy(*_CLUSTER_KEYS, "blocks", *sample_keys)
        .agg(
            *named_columns(
                members="count(*)",
                **{column: f"min_by({column}, ticket)" for column in Z_COLUMNS},
            )
        )
        .selectExpr(
            "*", "avg(members) OVER (PARTITION BY run_id, cluster_no, cell) AS weight"
        )
    )


def _grid_cell() -> str:
    """Build SQL for one of at most 6 * 4**3 cell ids, from the type and four equal-width bins per money feature."""
    cell_expr = weighted_sum(
        list(LOG_FEATURES)[len(LOG_MONEY_COLUMNS) :], range(1, len(TYPE_NAMES) + 1)
    )
    for column in LOG_MONEY_COLUMNS:
        min_max_scaled = safe_divide(
            f"{column} - min_{column}", f"max_{column} - min_{column}"
        )
        cell_expr = f"({cell_expr}) * {_GRID_LEVELS} + least(floor({min_max_scaled} * {_GRID_LEVELS}), {_GRID_LEVELS - 1})"
    return f"int({cell_expr})"


def _score_block(block: pa.Table) -> pa.Table:
    points = np.column_stack([block[column].to_numpy() for column in Z_COLUMNS])
    cluster_ids, cluster_indices = np.unique(
        block["cluster_no"].to_numpy(), return_inverse=True
    )
    weights = block["weight"].to_numpy()
    is_own_cluster = cluster_indices[:, None] == np.arange(len(cluster_ids))
    is_member = weights == 0
    score_sum = 0.0
    if len(cluster_ids) > 1 and is_member.any():
        samples = [
            _WeightedSample(points[mask], weights[mask])
            for mask in is_own_cluster.T & ~is_member
        ]
        score_sum = _point_silhouettes(
            points[is_member], is_own_cluster[is_member], samples
        ).sum()
    metrics = {
        "scored": [is_member.sum()],
        "clusters": [len(cluster_ids)],
        "total": [score_sum],
    }
    return pa.table({"run_id": block["run_id"][:1]} | metrics)


def _point_silhouettes(
    points: np.ndarray, is_own_cluster: np.ndarray, samples: list[_WeightedSample]
) -> np.ndarray:
    """Return each point's silhouette coefficient. ``is_own_cluster`` is a mask with one column per cluster."""
    cluster_sizes = is_own_cluster @ [sample.weights.sum() for sample in samples]
    other_member_counts = np.rint(cluster_sizes) - 1
    intra_distances = np.zeros(len(points))
    for sample, mask in zip(samples, is_own_cluster.T, strict=True):
        intra_distances[mask] = _mean_distances(points[mask], sample)
    intra_distances *= cluster_sizes / np.maximum(other_member_counts, 1)
    inter_distances = _nearest_cluster_distances(points, ~is_own_cluster, samples)
    max_distances = np.maximum(intra_distances, inter_distances)
    is_defined = (max_distances > _DISTANCE_EPSILON) & (other_member_counts > 0)
    return np.divide(
        inter_distances - intra_distances,
        max_distances,
        out=np.zeros_like(max_distances),
        where=is_defined,
    )


def _nearest_cluster_distances(
    points: np.ndarray, is_other_cluster: np.ndarray, samples: list[_WeightedSample]
) -> np.ndarray:
    """Return each point's mean distance to the nearest cluster other than its own.

    Merging sample points into their centroid never increases a mean distance, so it gives a cheap lower bound. The
    cluster with the smallest bound is evaluated first; others are pruned unless their bound is below the current minimum.
    """
    lower_bounds = np.where(
        is_other_cluster.T,
        [_mean_distances(points, _coarsen_sample(sample)) for sample in samples],
        np.inf,
    )
    is_min_bound = lower_bounds == lower_bounds.min(axis=0)
    min_distances = np.full(len(points), np.inf)
    for candidate_masks in (is_min_bound, ~is_min_bound):
        for sample, lower_bound, is_candidate in zip(
            samples, lower_bounds, candidate_masks, strict=True
        ):
            mask = is_candidate & (lower_bound < min_distances)
            min_distances[mask] = np.minimum(
                min_distances[mask], _mean_distances(points[mask], sample)
            )
    return min_distances


def _coarsen_sample(sample: _WeightedSample) -> _WeightedSample:
    """Merge sample points on the same side of the mean in every feature into their weighted centroid."""
    orthant_ids = (sample.points > sample.points.mean(axis=0)) @ 2 ** np.arange(
        len(Z_COLUMNS)
    )
    weight_matrix = (np.unique(orthant_ids)[:, None] == orthant_ids) * sample.weights
    weights = weight_matrix.sum(axis=1)
    return _WeightedSample(weight_matrix @ sample.points / weights[:, None], weights)


def _mean_distances(points: np.ndarray, sample: _WeightedSample) -> np.ndarray:
    """Return each point's weighted mean distance to a cluster's sample."""
    # Move the origin to a sample point, so features that are constant in the sample become 0 and can be skipped
    # in the matrix product.
    points = points - sample.points[0]
    sample_points = sample.points - sample.points[0]
    is_varying = sample_points.any(axis=0)
    # The product of these two matrices gives the pairwise squared distances.
    left = np.column_stack(
        [(points**2).sum(axis=1), np.ones(len(points)), -2 * points[:, is_varying]]
    )
    right = np.vstack(
        [
            np.ones(len(sample_points)),
            (sample_points**2).sum(axis=1),
            sample_points.T[is_varying],
        ]
    )
    chunk_size = math.ceil(_PAIRS_PER_CHUNK / len(sample_points))
    distance_sums = np.empty(len(points))
    buffer = np.empty((chunk_size, len(sample_points)))
    for start in range(0, len(points), chunk_size):
        chunk = left[start : start + chunk_size]
        sq_distances = np.matmul(chunk, right, out=buffer[: len(chunk)])
        distance_sums[start : start + chunk_size] = (
            np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances)
            @ sample.weights
        )
    return distance_sums / sample.weights.sum()
