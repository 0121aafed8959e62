"""K-means with multiple restarts for several values of k, sharing each pass over the full dataset.

MLlib fits one restart at a time, so the 30 restarts of a clustering run would scan the data hundreds of times. Here
all restarts share each scan: first to sample each new centre with greedy k-means++, then for each Lloyd iteration.
Tasks return only their best candidates and per-cluster sums. Serializing a row to Python costs more than processing
it in a Lloyd iteration, so the scans read a materialized copy that packs many vectors into each row.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, xxhash64

from riskmart.functions.expressions import double, named_columns, weighted_sum
from riskmart.operators.scaling import Z_COLUMNS, ScaledRows
from riskmart.sources.workspace import materialize, scratch_scope

# Number of candidates sampled for each new centre. The one that reduces inertia the most is selected.
_NUM_INIT_CANDIDATES = 8
_MAX_STEPS = 1000
_CANCELLATION_ERROR = 1e-13
# Parquet and Arrow batches hold thousands of rows, so a packed row must stay small.
_POINTS_PER_ROW = 25
_POINTS_AT_ONCE = 10_000


class KMeansSettings(NamedTuple):
    """Restart count and tolerance. A restart converges when its relative inertia decrease is at most ``tolerance``."""

    starts: int
    tolerance: float


class Clustering(NamedTuple):
    """Rows are assigned to their nearest centre; ``inertia`` is the sum of squared distances to the cluster means."""

    centres: np.ndarray
    inertia: float


class _LloydStep(NamedTuple):
    """The result of assigning every row to its nearest centre."""

    grouping: Clustering
    means: np.ndarray
    is_complete: bool
    relative_gain: float


def fit_best_clusterings(
    scaled: ScaledRows, settings_by_k: Mapping[int, KMeansSettings], seed: int = 42
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering with k non-empty clusters for each k in ``settings_by_k``.

    Any k greater than the number of distinct vectors is omitted.
    """
    worst_first = sorted(
        run_restarts(scaled, settings_by_k, seed),
        key=lambda clustering: -clustering.inertia,
    )
    return {len(clustering.centres): clustering for clustering in worst_first}


def run_restarts(
    scaled: ScaledRows, settings_by_k: Mapping[int, KMeansSettings], seed: int = 42
) -> list[Clustering]:
    """Run every restart to convergence on all rows, discarding any that produces an empty cluster."""
    k_values = [
        k for k, settings in settings_by_k.items() for _ in range(settings.starts)
    ]
    with scratch_scope(scaled.rows.sparkSession):
        packed_df = materialize(_pack_vectors(scaled.rows))
        active, converged = (
            _init_centres(packed_df, k_values, np.random.default_rng(seed)),
            [],
        )
        for _ in range(_MAX_STEPS):
            if not active:
                return converged
            steps, active = _run_lloyd_step(packed_df, active), []
            for step in (step for step in steps if step.is_complete):
                if step.relative_gain > settings_by_k[len(step.means)].tolerance:
                    active.append(step.means)
                else:
                    converged.append(step.grouping)
    raise RuntimeError(f"K-means did not settle in {_MAX_STEPS} steps")


def assign_clusters(scaled_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Add ``cluster_no``, the index of each row's nearest centre."""
    # Squared distance minus the row's squared norm, which is the same for every centre.
    distance_exprs = (
        f"{double(centre @ centre)} + {weighted_sum(Z_COLUMNS, -2 * centre)}"
        for centre in clustering.centres
    )
    # explode() blocks predicate pushdown, which would duplicate the distance expressions in downstream filters.
    cluster_expr = (
        "explode(array(int(array_position(reach, array_min(reach))) - 1)) AS cluster_no"
    )
    distances_df = scaled_df.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS reach"
    )
    return distances_df.selectExpr(*scaled_df.columns, cluster_expr)


def with_distance(assigned_df: DataFrame) -> DataFrame:
    """Add each row's Euclidean ``distance`` to its cluster mean."""
    means = [
        mean
        for _, *mean in sorted(
            assigned_df.groupBy("cluster_no").avg(*Z_COLUMNS).collect()
        )
    ]
    offsets = {
        f"off_{column}": f"{column} - get(array({', '.join(map(double, cluster_means))}), cluster_no)"
        for column, cluster_means in zip(Z_COLUMNS, zip(*means))
    }
    squared_distance = " + ".join(f"{offset} * {offset}" for offset in offsets)
    return assigned_df.select("*", *named_columns(**offsets)).selectExpr(
        *assigned_df.columns, f"sqrt({squared_distance}) AS distance"
    )


def _pack_vectors(rows: DataFrame) -> DataFrame:
    """Pack several rows into each output row as binary columns: vectors in ``points`` and id hashes in ``tickets``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack([batch[column].to_numpy() for column in Z_COLUMNS])
            arrays = {"points": points, "tickets": batch["ticket"].to_numpy()}
            chunks = _chunk_slices(len(points), _POINTS_PER_ROW)
            yield pa.record_batch(
                {
                    name: [array[chunk].tobytes() for chunk in chunks]
                    for name, array in arrays.items()
                }
            )

    hashed_df = rows.select(*Z_COLUMNS, xxhash64("tx_id").alias("ticket"))
    return hashed_df.mapInArrow(pack_partition, "points binary, tickets binary")


def _points(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Unpack a batch into matrices with one vector per column, each small enough to fit in the CPU cache."""
    points = np.frombuffer(
        b"".join(batch["points"].to_numpy(zero_copy_only=False))
    ).reshape(-1, len(Z_COLUMNS))
    return (
        points[chunk].T.copy() for chunk in _chunk_slices(len(points), _POINTS_AT_ONCE)
    )


def _iter_id_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the id hashes for each matrix from ``_points``."""
    id_hashes = np.frombuffer(
        b"".join(batch["tickets"].to_numpy(zero_copy_only=False)), np.uint64
    )
    return (
        id_hashes[chunk] for chunk in _chunk_slices(len(id_hashes), _POINTS_AT_ONCE)
    )


def _chunk_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


def _init_centres(
    packed_df: DataFrame, k_values: Sequence[int], rng: np.random.Generator
) -> list[np.ndarray]:
    """Select k distinct initial centres for each k, skipping any k that exceeds the number of distinct vectors."""
    first_centres = _sample_candidates(
        packed_df, [np.empty((0, len(Z_COLUMNS)))], len(k_values), rng
    )[0]
    starts = {start_id: centre[None] for start_id, centre in enumerate(first_centres)}
    while pending_ids := [
        start_id
        for start_id, centres in starts.items()
        if len(centres) < k_values[start_id]
    ]:
        pending_starts = [starts.pop(start_id) for start_id in pending_ids]
        candidates_by_start = _sample_candidates(
            packed_df, pending_starts, _NUM_INIT_CANDIDATES, rng
        )
        start_ids = [
            start_id
            for start_id, candidates in zip(
                pending_ids, candidates_by_start, strict=True
            )
            for _ in candidates
        ]
        trials = _evaluate_candidates(packed_df, pending_starts, candidates_by_start)
        worst_first = np.argsort([trial.inertia for trial in trials])[::-1]
        starts |= {start_ids[index]: trials[index].centres for index in worst_first}
    return list(starts.values())


def _sample_candidates(
    packed_df: DataFrame, starts: list[np.ndarray], count: int, rng: np.random.Generator
) -> list[list[np.ndarray]]:
    """Sample ``count`` rows per restart, weighted by squared distance to the nearest centre.

    Uses weighted reservoir sampling: each row's priority is its weight divided by an exponential variate derived from
    its id hash, and the highest priority is selected. The result is independent of partitioning and task retries.
    """
    salts = rng.integers(2**63, size=(len(starts), count, 1), dtype=np.uint64) * 2 + 1

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_priorities = np.zeros((len(starts), count))
        samples = np.zeros((len(starts), count, len(Z_COLUMNS)))
        for batch in batches:
            for points, id_hashes in zip(
                _points(batch), _iter_id_hashes(batch), strict=True
            ):
                bounds = np.array([points.min(axis=1), points.max(axis=1)])
                for centres, start_salts, start_priorities, start_samples in zip(
                    starts, salts, max_priorities, samples, strict=True
                ):
                    salted_hashes = id_hashes * start_salts
                    eligible = np.flatnonzero(
                        (
                            salted_hashes
                            >= _min_hash_thresholds(bounds, centres, start_priorities)[
                                :, None
                            ]
                        ).any(axis=0)
                    )
                    if eligible.size:
                        priorities = _sampling_priorities(
                            points.take(eligible, axis=1),
                            centres,
                            salted_hashes.take(eligible, axis=1),
                        )
                        is_improved = priorities.max(axis=1) > start_priorities
                        start_priorities[is_improved] = priorities.max(axis=1)[
                            is_improved
                        ]
                        start_samples[is_improved] = points.T[
                            eligible[priorities.argmax(axis=1)]
                        ][is_improved]
        sampled_points = np.vstack(samples).tolist()
        yield pa.record_batch(
            {
                "draw": np.arange(salts.size),
                "speed": max_priorities.ravel(),
                "point": sampled_points,
            }
        )

    partition_samples_df = packed_df.mapInArrow(
        sample_partition, "draw bigint, speed double, point array<double>"
    ).filter("speed > 0")
    candidates_by_start = [[] for _ in starts]
    for sample_id, point in sorted(
        partition_samples_df.groupBy("draw").agg(max_by("point", "speed")).collect()
    ):
        candidates_by_start[sample_id // count].append(np.array(point))
    return candidates_by_start


def _sampling_priorities(
    points: np.ndarray, centres: np.ndarray, salted_hashes: np.ndarray
) -> np.ndarray:
    """Compute weight / exponential variate per sample and point. A higher 64-bit hash gives a higher priority."""
    squared_distances = [
        ((points - centre[:, None]) ** 2).sum(axis=0) for centre in centres
    ]
    return np.min(squared_distances or [1], axis=0) / -np.log(
        ((salted_hashes >> 12) + 0.5) / 2**52
    )


def _min_hash_thresholds(
    bounds: np.ndarray, centres: np.ndarray, priorities: np.ndarray
) -> np.ndarray:
    """For each priority, return a hash threshold below which no point in the bounding box ``bounds`` can reach it."""
    max_weight = min(
        (((bounds - centre) ** 2).max(axis=0).sum() for centre in centres), default=1
    )
    max_variates = np.divide(
        max_weight,
        priorities,
        out=np.full_like(priorities, np.inf),
        where=priorities > 0,
    )
    # The margin is far larger than any rounding error.
    return (np.exp(-max_variates - 1e-9) * 2.0**64).astype(np.uint64)


def _evaluate_candidates(
    packed_df: DataFrame,
    starts: list[np.ndarray],
    candidates_by_start: list[list[np.ndarray]],
) -> list[Clustering]:
    """Evaluate each candidate as its restart's next centre, reusing the distances to the existing centres."""

    def iter_membership_masks(points: np.ndarray) -> Iterator[np.ndarray]:
        for centres, candidates in zip(starts, candidates_by_start, strict=True):
            centre_distances, candidate_distances = np.split(
                _partial_squared_distances(points, np.vstack([centres, *candidates])),
                [len(centres)],
            )
            is_nearest = _nearest_centre_mask(centre_distances)
            for is_reassigned in candidate_distances < centre_distances.min(axis=0):
                yield np.vstack([is_nearest & ~is_reassigned, is_reassigned])

    trials = [
        np.vstack([centres, candidate])
        for centres, candidates in zip(starts, candidates_by_start, strict=True)
        for candidate in candidates
    ]
    return [step.grouping for step in _scan(packed_df, trials, iter_membership_masks)]


def _run_lloyd_step(packed_df: DataFrame, starts: list[np.ndarray]) -> list[_LloydStep]:
    """Run one Lloyd iteration for every restart."""
    return _scan(
        packed_df,
        starts,
        lambda points: (
            _nearest_centre_mask(_partial_squared_distances(points, centres))
            for centres in starts
        ),
    )


def _scan(
    packed_df: DataFrame,
    starts: list[np.ndarray],
    membership_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> list[_LloydStep]:
    """Aggregate cluster statistics in one pass. ``membership_fn`` maps points to one membership mask per restart."""
    if not starts:
        return []
    shape = (sum(map(len, starts)), len(Z_COLUMNS) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for points in _points(batch):
                # Each point contributes a count of 1, its squared norm and its coordinates to its cluster's sums.
                moments = np.vstack(
                    [np.ones(points.shape[1]), (points**2).sum(axis=0), points]
                ).T
                sums += np.vstack(
                    [mask.astype(float) @ moments for mask in membership_fn(points)]
                )
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = packed_df.select("points").mapInArrow(
        sum_partition, "slot bigint, value double"
    )
    totals = np.zeros(shape)
    for index, value in (
        partial_sums_df.groupBy("slot")
        .agg(*named_columns(value="sum(value)"))
        .collect()
    ):
        totals.flat[index] = value
    return list(
        map(
            _build_lloyd_step,
            starts,
            np.split(totals, np.cumsum([len(centres) for centres in starts])),
        )
    )


def _partial_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the squared distance between each centre and point, minus the point's squared norm."""
    distances = (-2 * centres) @ points
    distances += (centres**2).sum(axis=1)[:, None]
    return distances


def _nearest_centre_mask(distances: np.ndarray) -> np.ndarray:
    """Return a centre-by-point mask marking each point's nearest centre. Ties go to the lowest index."""
    is_nearest = distances == distances.min(axis=0)
    for index in range(1, len(distances)):
        is_nearest[index:] &= ~is_nearest[index - 1]
    return is_nearest


def _build_lloyd_step(centres: np.ndarray, sums: np.ndarray) -> _LloydStep:
    sizes = sums[:, :1]
    squared_norm_sums = sums[:, 1]
    coordinate_sums = sums[:, 2:]
    means = np.divide(coordinate_sums, sizes, out=centres.copy(), where=sizes > 0)
    inertia = float(squared_norm_sums.sum() - (sizes * means**2).sum())
    if inertia < _CANCELLATION_ERROR * squared_norm_sums.sum():
        inertia = 0.0
    improvement = (sizes * (means - centres) ** 2).sum()
    return _LloydStep(
        Clustering(centres, inertia),
        means,
        bool(sizes.all()),
        improvement / max(inertia, 1),
    )
