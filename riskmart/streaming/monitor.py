"""Live monitoring: validate and score a feed, then run configurable steps on each scored batch.

Each *step* takes a ``ScoredBatch`` and writes one output. Steps share intermediate results, and all
outputs of a batch are committed atomically.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from riskmart.domain import SIGNATURE_COLUMNS
from riskmart.jobs.loading import append_drift_events, append_transactions
from riskmart.jobs.runs import get_active_model
from riskmart.operators.adaptive_window import DriftDetector
from riskmart.operators.alerts import feed_items, build_alerts
from riskmart.operators.ordering import top_ranked
from riskmart.operators.rolling import MIN_EVALUATED_ROWS
from riskmart.operators.scenario import shift_fraud
from riskmart.operators.trees import score
from riskmart.operators.validation import to_valid_transactions, with_feed_names
from riskmart.sources.schemas import columns_of
from riskmart.sources.warehouse import Load, Warehouse
from riskmart.streaming.drift_rules import write_rule_changes
from riskmart.streaming.inbox import Inbox
from riskmart.streaming.outcomes import BatchOutcomes
from riskmart.streaming.runner import (
    MAX_LOAD_ROWS,
    WarehouseStream,
    plan_ordered_chunks,
)

METRICS_INTERVAL = 5
TICKER_LENGTH = 50


class ScoredBatch:
    """The valid transactions of one load, scored by the model that is active when the load starts.

    ``facts`` holds those transactions as appended to the warehouse, or None if the stream does not load facts.
    """

    def __init__(
        self,
        load: Load,
        stream: str,
        transactions: DataFrame,
        detector: DriftDetector,
        drill_from: int | None,
    ):
        self.load, self.stream = load, stream
        self._detector = detector
        self._drill_from = drill_from
        self._model = get_active_model(load.warehouse)
        self._outcomes: BatchOutcomes | None = None
        self.rows = score(transactions, self._model.tree)
        self.facts: DataFrame | None = None

    @property
    def outcomes(self) -> BatchOutcomes:
        if self._outcomes is None:
            self._outcomes = BatchOutcomes(
                self.load, self.stream, self.rows, self._model.token, self._detector
            )
        return self._outcomes

    def with_tx_id(self, df: DataFrame) -> DataFrame:
        """Add the fact table's ``tx_id`` to rows from this batch, or null if facts were not loaded."""
        if self.facts is None:
            return df.selectExpr("*", "bigint(NULL) AS tx_id")
        return df.join(self.facts.select("seq_no", "tx_id"), "seq_no")

    @cached_property
    def drift_events(self) -> DataFrame | None:
        """The batch's drift events, or None if there are none. The first access appends them to the load."""
        events = self.outcomes.drift_events
        if events is None:
            return None
        is_injected = (
            lit(False)
            if self._drill_from is None
            else col("step_number") >= self._drill_from
        )
        metadata_columns = {
            "model_version": lit(self._model.tree.version),
            "is_injected": is_injected,
        }
        return append_drift_events(self.load, events.withColumns(metadata_columns))

    def finish(self) -> None:
        if self._outcomes is not None:
            self._outcomes.save()


MonitorStep = Callable[[ScoredBatch], object]


def load_facts(batch: ScoredBatch) -> DataFrame:
    """Append every transaction to ``fact_transactions``, including late-arriving rows and duplicates."""
    if batch.facts is None:
        batch.facts = append_transactions(batch.load, batch.rows)
    return batch.facts


def log_drift(batch: ScoredBatch) -> DataFrame | None:
    """Append to ``fact_drift_events`` whenever the model's error rate changes."""
    return batch.drift_events


def explain_drift(batch: ScoredBatch) -> None:
    """Log drift and append the changed fraud rules to ``drift_rules`` and ``drift_rule_summaries``."""
    write_rule_changes(batch.load, batch.stream, batch.rows, batch.drift_events)


def publish_metrics(batch: ScoredBatch) -> None:
    """Append rolling accuracy and F1 to ``live_metrics`` for every fifth transaction."""
    sampled_df = batch.outcomes.rows.filter(f"total_processed % {METRICS_INTERVAL} = 0")
    metrics = batch.outcomes.with_metrics(sampled_df).selectExpr(
        "seq_no",
        "step_number AS step",
        "total_processed",
        "row_no AS judged_rows",
        "accuracy",
        "f1",
    )
    batch.load.append("live_metrics", mask_warmup_metrics(metrics))


def mask_warmup_metrics(df: DataFrame) -> DataFrame:
    """Set ``accuracy`` and ``f1`` to null until enough rows have been evaluated for them to be meaningful."""
    has_enough_rows = col("judged_rows") > MIN_EVALUATED_ROWS
    return df.withColumns(
        {name: when(has_enough_rows, col(name)) for name in ("accuracy", "f1")}
    )


def record_verdicts(batch: ScoredBatch) -> None:
    """Log drift and append each row's prediction, rolling accuracy and F1, and drift ID to ``live_verdicts``."""
    df = batch.with_tx_id(batch.outcomes.with_metrics(batch.outcomes.rows))
    if batch.drift_events is None:
        df = df.selectExpr("*", "bigint(NULL) AS drift_id")
    else:
        df = df.join(batch.drift_events.select("seq_no", "drift_id"), "seq_no", "left")
    predictions = df.withColumnRenamed("row_no", "judged_rows").select(
        columns_of("live_verdicts")
    )
    batch.load.append("live_verdicts", predictions)


def keep_ticker(batch: ScoredBatch) -> None:
    """Keep the latest 50 transactions in ``live_ticker``, with their predictions and labels."""
    df = batch.with_tx_id(with_feed_names(batch.rows)).selectExpr(
        "seq_no",
        "step",
        "tx_type",
        "amount",
        "name_orig",
        "name_dest",
        "is_fraud_pred AS prediction",
        "fraud_probability",
        "is_fraud",
        "tx_id",
    )
    if batch.load.warehouse.has_table("live_ticker"):
        df = df.unionByName(batch.load.warehouse.table("live_ticker", df.schema))
    latest_df = top_ranked(df, [desc("seq_no")], TICKER_LENGTH)
    batch.load.replace(
        "live_ticker", latest_df.select("seq_no", "rank_no", *df.columns[1:])
    )


def send_alerts(batch: ScoredBatch) -> None:
    """Load facts, log drift, and append the resulting alerts to ``live_alerts``."""
    facts_with_type = load_facts(batch).join(
        batch.rows.select("seq_no", "type_name"), "seq_no"
    )
    events = batch.drift_events or batch.load.table("fact_drift_events").limit(0)
    batch.load.append("live_alerts", build_alerts(feed_items(facts_with_type, events)))


MONITOR_STEPS: dict[str, MonitorStep] = {
    "facts": load_facts,
    "drift": log_drift,
    "rules": explain_drift,
    "metrics": publish_metrics,
    "verdicts": record_verdicts,
    "ticker": keep_ticker,
    "alerts": send_alerts,
}


def monitor(
    warehouse: Warehouse,
    inbox: Inbox,
    steps: Sequence[MonitorStep],
    *,
    name: str = "monitor",
    detector: DriftDetector | None = None,
    drill_from: int | None = None,
    max_rows: int = MAX_LOAD_ROWS,
) -> WarehouseStream:
    """Build a stream that runs ``steps`` on the feed in ``seq_no`` order, up to about ``max_rows`` valid rows per load.

    To test drift detection, set ``drill_from``: ``shift_fraud`` then injects synthetic drift from that time step
    onward, and drift events in that range are flagged as injected.
    """
    transactions = to_valid_transactions(inbox.stream())
    if drill_from is not None:
        transactions = shift_fraud(transactions, drill_from)
    transactions = transactions.select(
        "seq_no", "name_orig", "name_dest", *SIGNATURE_COLUMNS
    )

    def run_steps(batch_df: DataFrame, load: Load) -> None:
        batch = ScoredBatch(
            load, name, batch_df, detector or DriftDetector(), drill_from
        )
        if load_facts in steps or send_alerts in steps:
            # Load facts first because other steps reference their IDs.
            load_facts(batch)
        for step in steps:
            step(batch)
        batch.finish()

    return WarehouseStream(
        warehouse,
        name,
        transactions,
        plan_ordered_chunks(name, run_steps, "seq_no", max_rows),
    )
