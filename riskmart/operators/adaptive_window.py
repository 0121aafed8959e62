"""Exact, parallel change detection using adaptive windowing (ADWIN; Bifet and Gavaldà, 2007).

Each outcome is added to a window as a bucket of size 1. Whenever six buckets have the same size, the oldest two
are merged. Every 32 outcomes, the mean errors on either side of each bucket boundary are compared. A difference
that exceeds the confidence bound is a *change point* and resets the window.

The algorithm is sequential as described, but two properties allow it to run in parallel:

* Bucket boundaries depend only on the window width. Given cumulative error counts, the detector's entire state
  is therefore a single number: the row after which its window starts.
* A long sequence can then be split into segments that are scanned speculatively in parallel, each starting from
  the latest known change point before it. Segments scanned from the wrong start are rescanned until none remain.
  The first segment's start is correct, so by induction all segments converge. Two scans that agree on one change
  point agree on all later ones, so a segment is scanned once or twice when changes are absent or frequent. Rare,
  small changes need more sweeps (iterations), but each sweep finalises at least one segment.

Outcomes are bit-packed into 32-bit *words* before being sent to Python, and a task processes one segment at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pandas_udf

from riskmart.functions.changes import (
    CHECK_INTERVAL,
    CumulativeErrors,
    find_change_points,
    rows_to_remember,
)
from riskmart.functions.expressions import group_key, is_among, named_columns
from riskmart.operators.joins import (
    get_shuffle_partitions,
    force_repartition,
    union_by_name,
)
from riskmart.operators.rolling import BASELINE_ROWS, RECENT_ROWS
from riskmart.sources.workspace import materialize

# A segment is keyed by its sequence and the number of the last row before it.
_SEGMENT_KEYS = ["sequence", "begin"]
# State of a segment's latest scan: its window start and, if it found changes, its sweep number and last change point.
_LAST_SCAN_COLUMNS = ("scanned_from", "sweep", "last_change")
_WINDOW_STATS_SCHEMA = "window_rows bigint, window_error_rate double, error_rate_before double, error_rate_after double"


@dataclass(frozen=True)
class DriftDetector:
    """ADWIN drift detector.

    ``delta`` is the accepted false positive probability. Changes within the first ``burn_in`` rows are not events.

    The other two settings only affect performance. ``look_ahead`` is the number of segments scanned per sequence in
    each sweep. It defaults to enough to saturate the cluster; speculative scans beyond that would mostly be redone.
    """

    delta: float = 0.002
    burn_in: int = 100
    segment_rows: int = 1 << 21
    look_ahead: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.delta < 1:
            raise ValueError("delta must lie strictly between 0 and 1")
        if self.segment_rows < 1 or self.segment_rows % CHECK_INTERVAL:
            raise ValueError(
                f"segment_rows must be a positive multiple of {CHECK_INTERVAL}"
            )
        if self.look_ahead is not None and self.look_ahead < 1:
            raise ValueError("look_ahead must be at least 1")

    def events(
        self, outcomes: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = ()
    ) -> DataFrame:
        """Scan each full sequence and return the ``changes`` that occur after the burn-in period."""
        return self.changes(outcomes, within, keep).where("is_event").drop("is_event")

    def changes(
        self,
        outcomes: DataFrame,
        within: Sequence[str] = (),
        keep: Sequence[str] = (),
        *,
        after_row: int = 0,
        window_start: int = 0,
    ) -> DataFrame:
        """Return the rows of ``outcomes`` at which their group's error rate changed.

        The output has the ``within`` and ``keep`` columns, ``row_no``, ``is_event``, the width and mean error of the
        window that was reset, and the error rates before and after the change. To resume from a previous call, pass
        its last processed row as ``after_row`` and its last change point as ``window_start``. Of the rows already
        processed, ``outcomes`` then only needs the last 256 and those listed by ``rows_to_remember``.
        """
        packed = materialize(_pack_outcome_bits(outcomes, within, keep))
        begin = after_row - after_row % CHECK_INTERVAL
        if packed.where(f"row_no > {begin + self.segment_rows}").isEmpty():
            change_points = self._scan(
                packed.selectExpr(
                    "*", f"{begin}L AS begin", f"{window_start}L AS window_start"
                )
            )
        else:
            change_points = self._sweep(packed, begin, window_start)
        return change_points.selectExpr(
            *(f"sequence.{column}" for column in within),
            *keep,
            "row_no",
            f"row_no > {self.burn_in:d} AS is_event",
            "window_rows",
            "bround(window_error_rate, 4) AS window_error_rate",
            "bround(error_rate_before, 4) AS error_rate_before",
            "bround(error_rate_after, 4) AS error_rate_after",
        )

    def _sweep(
        self, packed: DataFrame, first_begin: int, first_window_start: int
    ) -> DataFrame:
        """Scan segments iteratively until each has been scanned from the correct window start.

        The packed words are partitioned on disk by ``home``, the last row before their segment. Each sweep reads only
        the partitions holding its pending segments and their lookback rows, and writes only its own results.
        """
        partition_key = expr(
            f"row_no - 1 - pmod(row_no - 1 - {first_begin}L, {self.segment_rows})"
        )
        packed = materialize(
            force_repartition(
                packed.withColumn("home", partition_key), "sequence", "home"
            ),
            by="home",
        )
        initial_state = named_columns(
            window_start=f"{first_window_start}L",
            **dict.fromkeys(_LAST_SCAN_COLUMNS, "bigint(NULL)"),
        )
        segments = (
            packed.where(f"home >= {first_begin}")
            .selectExpr("sequence", "home AS begin")
            .distinct()
        )
        segments = segments.select("*", *initial_state)
        results = []
        while True:
            segments = materialize(
                _mark_segments_to_scan(
                    segments, self.look_ahead or 2 * get_shuffle_partitions(packed)
                )
            )
            pending = segments.where("is_due").select(*_SEGMENT_KEYS, "window_start")
            if pending.isEmpty():
                return union_by_name(*results).join(
                    segments, [*_SEGMENT_KEYS, "sweep"], "left_semi"
                )
            segment_words = _join_packed_words(
                packed, pending.withColumn("home", col("begin"))
            )
            lookback_words = _join_packed_words(
                packed,
                materialize(
                    _explode_lookback_rows(pending).withColumn("home", partition_key)
                ),
                "row_no",
            )
            results.append(
                materialize(
                    self._scan(segment_words.unionByName(lookback_words)).withColumn(
                        "sweep", lit(len(results))
                    )
                )
            )
            segments = _update_segment_starts(segments, results[-1], first_window_start)

    def _scan(self, packed: DataFrame) -> DataFrame:
        """Scan each segment from its ``window_start`` and return the packed words at which a change is detected."""
        delta = self.delta

        def scan_segment(segment: pa.Table) -> pa.Table:
            segment = segment.sort_by("row_no")
            totals = CumulativeErrors(segment)
            begin, window_start = (
                segment[name][0].as_py() for name in ("begin", "window_start")
            )
            change_points = find_change_points(totals, begin, window_start, delta)
            widths = np.diff(change_points, prepend=window_start)
            window_stats = {
                "window_rows": widths,
                "window_error_rate": totals.rate(change_points, widths),
                "error_rate_before": totals.rate(
                    change_points - RECENT_ROWS, BASELINE_ROWS
                ),
                "error_rate_after": totals.rate(change_points, RECENT_ROWS),
            }
            change_rows = segment.take(np.searchsorted(totals.last_rows, change_points))
            return pa.table(
                dict(zip(change_rows.column_names, change_rows.columns)) | window_stats
            )

        schema = f"{packed.schema.toNullable().toDDL()}, {_WINDOW_STATS_SCHEMA}"
        return (
            force_repartition(packed, *_SEGMENT_KEYS)
            .groupBy(_SEGMENT_KEYS)
            .applyInArrow(scan_segment, schema)
        )


def _pack_outcome_bits(
    outcomes: DataFrame, within: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per complete check interval, with the interval's outcomes packed into ``bits``."""
    return (
        outcomes.groupBy(
            *within, *named_columns(word=f"(row_no - 1) div {CHECK_INTERVAL}")
        )
        .agg(
            *named_columns(
                row_no="max(row_no)",
                errors="max(errors)",
                bits=f"bit_or(shiftleft(bigint(is_error), int((row_no - 1) % {CHECK_INTERVAL})))",
                **{column: f"max_by({column}, row_no)" for column in keep},
            )
        )
        .where(f"row_no % {CHECK_INTERVAL} = 0")
        .selectExpr(
            f"{group_key(within)} AS sequence", "row_no", "errors", "bits", *keep
        )
    )


def _join_packed_words(
    packed: DataFrame, segments: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join packed words to ``segments``, reading only the ``home`` partitions they reference."""
    partitions = [
        partition for (partition,) in segments.select("home").distinct().collect()
    ]
    return (
        packed.where(is_among("home", partitions))
        .join(segments, ["sequence", "home", *extra_keys])
        .drop("home")
    )


def _explode_lookback_rows(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per earlier packed word that its checks need, identified by ``row_no``."""

    @pandas_udf("array<bigint>")
    def get_lookback_rows(window_starts: pd.Series, begins: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(rows_to_remember, window_starts, begins)), dtype=object
        )

    return segments.withColumn(
        "row_no", explode(get_lookback_rows("window_start", "begin"))
    )


def _mark_segments_to_scan(segments: DataFrame, look_ahead: int) -> DataFrame:
    """Flag as ``is_due`` each sequence's first ``look_ahead`` segments not yet scanned from their ``window_start``."""
    is_stale = "scanned_from IS DISTINCT FROM window_start"
    stale_rank = f"count_if({is_stale}) OVER (PARTITION BY sequence ORDER BY begin)"
    return segments.selectExpr(
        "*", f"{is_stale} AND {stale_rank} <= {look_ahead:d} AS is_due"
    )


def _update_segment_starts(
    segments: DataFrame, change_points: DataFrame, first_window_start: int
) -> DataFrame:
    """Record a sweep's results and set each segment's ``window_start`` to the last change point before it."""
    results = change_points.groupBy(_SEGMENT_KEYS).agg(
        *named_columns(new_sweep="max(sweep)", new_last_change="max(row_no)")
    )
    over_preceding = "OVER (PARTITION BY sequence ORDER BY begin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        segments.join(results, _SEGMENT_KEYS, "left")
        .withColumnRenamed("window_start", "new_scanned_from")
        .selectExpr(
            *_SEGMENT_KEYS,
            *(
                f"IF(is_due, new_{column}, {column}) AS {column}"
                for column in _LAST_SCAN_COLUMNS
            ),
        )
        .selectExpr(
            "*",
            f"coalesce(max(last_change) {over_preceding}, {first_window_start}L) AS window_start",
        )
    )
