"""Adaptive windowing (ADWIN) change detection, vectorised over one segment of prediction outcomes.

Outcomes are bit-packed into 32-bit words. For each word, ``row_no`` is its last row, ``errors`` is the cumulative
error count through that row, and ``bits`` holds its outcomes, oldest in the least significant bit.
"""

import numpy as np
import pyarrow as pa

CHECK_INTERVAL = 32
_BUCKETS_PER_SIZE = 5
_MIN_SUBWINDOW_ROWS = 5
# Checks past a change point are wasted, so the batch size resets to the minimum after each change and then grows.
_FEWEST_CHECKS, _MOST_CHECKS = 16, 512
# Checks and error rates need every outcome within this lookback.
_DENSE_ROWS = 7 * CHECK_INTERVAL


def bucket_edges(widths: np.ndarray) -> np.ndarray:
    """Return the bucket edges for each window width as offsets from the oldest row. Entries below 1 are padding."""
    bucket_sizes = 1 << np.arange(int(widths.max()).bit_length())
    unmerged_buckets = _BUCKETS_PER_SIZE - 1
    buckets_created = (
        widths[:, None] + unmerged_buckets
    ) // bucket_sizes - unmerged_buckets
    edges = (buckets_created[:, :, None] - np.arange(_BUCKETS_PER_SIZE)) * bucket_sizes[
        :, None
    ]
    return edges.reshape(len(widths), -1)


def rows_to_remember(window_start: int, row_no: int) -> list[int]:
    """Return the end rows of the words up to ``row_no`` to retain for later checks (a few hundred at most)."""
    last_checked_row = row_no - row_no % CHECK_INTERVAL
    edges = bucket_edges(np.array([last_checked_row - window_start]))[0]
    recent_rows = last_checked_row - np.arange(0, _DENSE_ROWS, CHECK_INTERVAL)
    rows = np.concatenate(
        [[window_start], window_start + edges[edges > 0], recent_rows]
    )
    return np.unique(rows[(rows > 0) & (rows % CHECK_INTERVAL == 0)]).tolist()


class CumulativeErrors:
    """Cumulative error count lookup over bit-packed words, which must be sorted by ``row_no``."""

    def __init__(self, words: pa.Table):
        self.last_rows = words["row_no"].to_numpy()
        self._errors = words["errors"].to_numpy()
        self._bits = words["bits"].to_numpy()

    def through(self, rows: np.ndarray | int) -> np.ndarray:
        word_index = np.searchsorted(self.last_rows, rows)
        bit_offset = np.maximum(rows - self.last_rows[word_index] + CHECK_INTERVAL, 0)
        return np.where(
            rows > 0,
            self._errors[word_index]
            - np.bitwise_count(self._bits[word_index] >> bit_offset),
            0,
        )

    def rate(self, end_rows: np.ndarray, window_size: int) -> np.ndarray:
        """Return the error rate over up to ``window_size`` rows ending at each of ``end_rows``, or 0 if empty."""
        ends = np.maximum(end_rows, 0)
        starts = np.maximum(end_rows - window_size, 0)
        return (self.through(ends) - self.through(starts)) / np.maximum(
            ends - starts, 1
        )


def find_change_points(
    error_counts: CumulativeErrors, after_row: int, window_start: int, delta: float
) -> np.ndarray:
    """Return change points after ``after_row``. The window starts after ``window_start`` and resets at each one."""
    change_points, batch_size = [], _FEWEST_CHECKS
    pending_rows = error_counts.last_rows[error_counts.last_rows > after_row]
    while len(pending_rows):
        (change_indices,) = np.nonzero(
            _has_changed(error_counts, window_start, pending_rows[:batch_size], delta)
        )
        if len(change_indices):
            window_start = int(pending_rows[change_indices[0]])
            change_points.append(window_start)
            pending_rows = pending_rows[change_indices[0] + 1 :]
            batch_size = _FEWEST_CHECKS
        else:
            pending_rows = pending_rows[batch_size:]
            batch_size = min(2 * batch_size, _MOST_CHECKS)
    return np.array(change_points, dtype=np.int64)


def _has_changed(
    error_counts: CumulativeErrors,
    window_start: int,
    end_rows: np.ndarray,
    delta: float,
) -> np.ndarray:
    """Test each window for a bucket edge where the subwindow error rates differ by more than the ADWIN bound."""
    width = (end_rows - window_start)[:, None]
    edges = bucket_edges(width[:, 0])
    older_size = np.clip(edges, _MIN_SUBWINDOW_ROWS, width - _MIN_SUBWINDOW_ROWS)
    newer_size = width - older_size

    errors_at_start = error_counts.through(window_start)
    window_errors = error_counts.through(end_rows)[:, None] - errors_at_start
    older_errors = error_counts.through(window_start + older_size) - errors_at_start
    rate_diff = np.abs(
        older_errors / older_size - (window_errors - older_errors) / newer_size
    )

    mean = window_errors / width
    inverse_sizes = 1 / (older_size - _MIN_SUBWINDOW_ROWS + 1) + 1 / (
        newer_size - _MIN_SUBWINDOW_ROWS + 1
    )
    confidence_term = inverse_sizes * np.log(2 * np.log(width) / delta)
    bound = np.sqrt(2 * confidence_term * mean * (1 - mean)) + 2 * confidence_term / 3
    return ((rate_diff > bound) & (older_size == edges)).any(axis=1)
