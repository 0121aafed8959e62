"""What the text classifiers share: a bounded sample of labelled texts, and linear models fitted to it in a task."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    row_number,
    xxhash64,
)

from riskmart.llm.storage import store
from riskmart.llm.texts import sizes_to_offsets
from riskmart.sources.workspace import create_small_df

MAX_CLASSES = 512
SPARSE_VECTOR = "array<struct<feature: int, value: float>>"
_MAX_ITERATIONS = 1000
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class SparseMatrix(NamedTuple):
    """The non-zero entries of a matrix with one row per text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def from_arrow(cls, vectors: pa.ChunkedArray) -> SparseMatrix:
        vectors = vectors.combine_chunks()
        rows = np.repeat(
            np.arange(len(vectors), dtype=np.int32), vectors.value_lengths().to_numpy()
        )
        features, values = (field.to_numpy() for field in vectors.flatten().flatten())
        return cls(rows, features, values, len(vectors))

    def to_arrow(self) -> pa.ListArray:
        """One ``SPARSE_VECTOR`` per row. The entries must be in row order."""
        fields = [self.features.astype(np.int32), self.values.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["feature", "value"])
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(self.rows, minlength=self.n_rows)), entries
        )

    def only(self, features: np.ndarray) -> SparseMatrix:
        """The matrix of just these sorted features, numbered from 0."""
        kept = np.isin(self.features, features, kind="table")
        return SparseMatrix(
            self.rows[kept],
            np.searchsorted(features, self.features[kept]),
            self.values[kept],
            self.n_rows,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.features], self.n_rows)


def stratified_sample(labelled: DataFrame, column: str, per_class: int) -> DataFrame:
    """At most ``per_class`` distinct values of a column for each string ``label``, numbered by ``draw`` from 1.

    The draw goes by a hash of the value, so it does not depend on partitions. The classes are counted first, so
    that hardly more than the sample is shuffled.
    """
    counts = (
        labelled.groupBy("label")
        .agg(approx_count_distinct(column))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"The labels have more than {MAX_CLASSES} classes")
    shares = [(label, 1.25 * per_class / max(count, 1)) for label, count in counts]
    lot = xxhash64(column)
    drawn = (
        labelled.join(
            broadcast(
                create_small_df(
                    labelled.sparkSession, shares, "label string, share double"
                )
            ),
            "label",
        )
        .filter(lot / 2.0**64 + 0.5 <= col("share"))
        .select("label", column)
        .distinct()
        .withColumn("draw", row_number().over(Window.partitionBy("label").orderBy(lot)))
    )
    return store(drawn.filter(col("draw") <= per_class))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The loss of logistic regression, and its slope."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The loss of a linear support vector machine, and its slope."""
    shortfall = np.maximum(1 - margins, 0)
    return shortfall**2, -2 * shortfall


def balanced_weights(positive: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Row weights under which both classes of the ``used`` rows weigh the same. Other rows weigh nothing."""
    class_sizes = np.maximum(np.bincount(positive[used], minlength=2), 1)
    return used * used.sum() / (2 * class_sizes[positive.astype(int)])


def fit_linear(
    matrix: SparseMatrix,
    n_features: int,
    dense: np.ndarray,
    positive: np.ndarray,
    costs: np.ndarray,
    loss: Loss,
) -> np.ndarray:
    """The weights, of the sparse features and then of the ``dense`` ones, that minimise ``costs`` times ``loss``
    plus half their own squared length.
    """
    signs = np.where(positive, 1.0, -1.0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses, slopes = loss(
            signs * (matrix.times(weights) + dense @ weights[n_features:])
        )
        pull = costs * slopes * signs
        sparse_gradient = np.bincount(
            matrix.features, matrix.values * pull[matrix.rows], n_features
        )
        return (
            costs @ losses + weights @ weights / 2,
            np.concatenate([sparse_gradient, pull @ dense]) + weights,
        )

    return _minimise(objective, np.zeros(n_features + dense.shape[1]))


def find_best_threshold(
    margins: np.ndarray, positive: np.ndarray, false_alarm_cost: float
) -> float:
    """The margin that minimises the share of positives below it plus ``false_alarm_cost`` times that of others above.

    It is 0 or lies halfway between two margins. Of equally good ones, the nearest to 0 wins; 0 if a class is absent.
    """
    wanted = np.sort(margins[positive])
    others = np.sort(margins[~positive])
    if not len(wanted) or not len(others):
        return 0.0
    distinct = np.unique(margins)
    cutoffs = np.append(0.0, (distinct[:-1] + distinct[1:]) / 2)
    missed = np.searchsorted(wanted, cutoffs) / len(wanted)
    false_alarms = 1 - np.searchsorted(others, cutoffs) / len(others)
    return cutoffs[
        np.lexsort((np.abs(cutoffs), missed + false_alarm_cost * false_alarms))[0]
    ]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Limited-memory BFGS with backtracking, for a strongly convex objective."""
    value, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        next_value, next_gradient = objective(point + step)
        while next_value > value + 1e-4 * (gradient @ step):
            step /= 2
            next_value, next_gradient = objective(point + step)
        if value - next_value <= _TOLERANCE * value:
            return point + step
        history.append((step, next_gradient - gradient))
        point = point + step
        value = next_value
        gradient = next_gradient
    raise RuntimeError(f"The fit did not converge in {_MAX_ITERATIONS} iterations")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, shares = gradient.copy(), []
    for step, change in reversed(history):
        shares.append(step @ direction / (step @ change))
        direction -= shares[-1] * change
    step, change = history[-1]
    direction *= step @ change / (change @ change)
    for step, change in history:
        direction += (shares.pop() - change @ direction / (step @ change)) * step
    return direction
