"""Persist recent prediction outcomes and drift detector state across micro-batches.

Outcomes form a single global sequence, so keyed streaming state would route every row through one task.
Instead, each batch is numbered in parallel. The persisted state is only a few counters and fewer than a
thousand rows of running totals, committed with the batch's results.
"""

from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from riskmart.functions.changes import rows_to_remember
from riskmart.functions.expressions import is_among
from riskmart.operators.adaptive_window import DriftDetector
from riskmart.operators.joins import lookup
from riskmart.operators.ordering import order_by_id
from riskmart.operators.rolling import (
    ACCURACY,
    F1,
    RUNNING_TOTALS,
    ROLLING_ROWS,
    WINDOWED_TOTALS,
    filter_evaluated,
)
from riskmart.sources.warehouse import Load
from riskmart.sources.workspace import materialize

_TOTALS = {"total_processed": "1"} | RUNNING_TOTALS
_EVENT_COLUMNS = ("seq_no", "step_number")
_VERDICT_COLUMNS = (
    "is_fraud_actual",
    "is_fraud_pred",
    "fraud_probability",
    "model_version",
)


@dataclass(frozen=True)
class _RunningTotals:
    """Running totals as of the last batch. All except ``total_processed`` reset when the model changes."""

    model_token: str
    total_processed: int = 0
    row_no: int = 0
    errors: int = 0
    hits: int = 0
    positives: int = 0
    window_start: int = 0


class BatchOutcomes:
    """Prediction outcomes for one micro-batch, continuing from the state saved by previous batches.

    ``rows`` holds the batch's rows with running totals; ``row_no`` counts only evaluated rows.
    """

    def __init__(
        self,
        load: Load,
        stream: str,
        scored: DataFrame,
        model_token: str,
        detector: DriftDetector,
    ):
        self._load, self._detector = load, detector
        self._note = f"stream/{stream}/outcomes"
        self._memory = f"{stream}_outcome_memory"
        prev_state = _RunningTotals(
            **load.warehouse.note(self._note) or {"model_token": model_token}
        )
        if prev_state.model_token != model_token:
            prev_state = _RunningTotals(model_token, prev_state.total_processed)
        self._before = prev_state
        self._window_start = prev_state.window_start

        predictions = scored.select(*_EVENT_COLUMNS, *_VERDICT_COLUMNS)
        self.rows = materialize(
            order_by_id(predictions, "seq_no").running_totals(
                asdict(prev_state), **_TOTALS
            )
        )
        self._ledger = filter_evaluated(self.rows).select(
            *_EVENT_COLUMNS, "is_error", *RUNNING_TOTALS
        )
        if prev_state.row_no:
            state_df = load.warehouse.table(self._memory, self._ledger.schema)
            self._ledger = self._ledger.unionByName(state_df)

    def with_metrics(self, df: DataFrame) -> DataFrame:
        """Add rolling ``accuracy`` and ``f1`` over the last 500 evaluated rows to a subset of ``self.rows``."""
        lagged_df = self._ledger.selectExpr(
            f"row_no + {ROLLING_ROWS} AS row_no",
            *(f"{name} AS old_{name}" for name in WINDOWED_TOTALS),
        )
        joined_df = lookup(df, lagged_df, "row_no", "left", row_id="seq_no").fillna(
            0, lagged_df.columns[1:]
        )
        return joined_df.selectExpr(
            *df.columns, f"{ACCURACY} AS accuracy", f"{F1} AS f1"
        )

    @cached_property
    def drift_events(self) -> DataFrame | None:
        """The batch's rows that trigger a drift event, with error rates before and after, or None if there are none."""
        changes = materialize(
            self._detector.changes(
                self._ledger,
                keep=_EVENT_COLUMNS,
                after_row=self._before.row_no,
                window_start=self._window_start,
            )
        )
        last_change, has_events = changes.selectExpr(
            "max(row_no)", "bool_or(is_event)"
        ).first()
        self._window_start = last_change or self._window_start
        return changes.filter("is_event") if has_events else None

    def save(self) -> None:
        """Save the state needed by the next batch as part of the current load."""
        totals = self.rows.selectExpr(
            *(f"max({name}) AS {name}" for name in _TOTALS)
        ).first()
        new_state = replace(self._before, window_start=self._window_start)
        if totals.total_processed is not None:
            new_state = replace(new_state, **totals.asDict())
        if new_state.row_no > self._before.row_no:
            is_boundary = is_among(
                "row_no", rows_to_remember(new_state.window_start, new_state.row_no)
            )
            state_df = self._ledger.filter(
                f"row_no >= {new_state.row_no - ROLLING_ROWS} OR {is_boundary}"
            )
            self._load.replace(self._memory, state_df.hint("rebalance"))
        self._load.notes[self._note] = asdict(new_state)
