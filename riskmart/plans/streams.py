"""Streaming queries, run to completion on a replay of stored rows. Most are stopped and resumed after every batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskmart.jobs.imports import import_uploads
from riskmart.jobs.runs import activate, get_earliest_run
from riskmart.jobs.training import train_once
from riskmart.operators.alerts import with_alert_kinds
from riskmart.operators.scenario import SHIFT_FROM_STEP
from riskmart.operators.star import with_account_names, with_type
from riskmart.plans.inputs import read_feed, branch_warehouse
from riskmart.sources.warehouse import Warehouse
from riskmart.streaming import monitor, stateful
from riskmart.streaming.alerting import follow_alerts
from riskmart.streaming.inbox import Inbox, split_in_half
from riskmart.streaming.runner import MAX_LOAD_ROWS, WarehouseStream
from riskmart.views import read_alert_feed, largest_ids

_EVENT_COLUMNS = (
    "seq_no",
    "detected_at_step",
    "drift_id",
    "pre_window_start",
    "pre_window_end",
    "post_window_start",
    "post_window_end",
    "error_rate_before",
    "error_rate_after",
    "model_version",
)


def _get_inbox(warehouse: Warehouse) -> Inbox:
    return Inbox(warehouse.spark, warehouse.folder / "inbox")


def _max_rows_per_load(backlog: DataFrame) -> int:
    """Return a per-load row limit that splits even a small backlog into several loads."""
    return min(backlog.count() // 3 + 1, MAX_LOAD_ROWS)


def _process_deliveries(stream: WarehouseStream, deliveries: Iterable) -> None:
    for _ in deliveries:
        stream.drain()


def _run_monitor_step(
    spark: SparkSession,
    data_dir: str,
    step: monitor.MonitorStep,
    drill_from: int | None = None,
) -> Warehouse:
    """Replay the full feed through one monitor step on a warehouse branch and return the branch."""
    warehouse = branch_warehouse(spark, data_dir)
    inbox = _get_inbox(warehouse)
    _process_deliveries(
        monitor.monitor(warehouse, inbox, [step], drill_from=drill_from),
        inbox.replay(read_feed(spark, data_dir)),
    )
    return warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and load the feed exactly once, and return the new facts joined to their dimensions."""
    warehouse = _run_monitor_step(spark, data_dir, monitor.load_facts)
    facts = with_type(
        warehouse.added("fact_transactions"),
        warehouse.table_or_empty("dim_transaction_type"),
    )
    return with_account_names(facts, warehouse.table_or_empty("dim_account")).select(
        "seq_no",
        "tx_id",
        "step_number",
        "type_name",
        "name_orig",
        "name_dest",
        "amount",
        "orig_balance_delta",
        "dest_balance_delta",
        "is_fraud_actual",
        "is_fraud_pred",
        "fraud_probability",
        "prediction_error",
        "model_version",
    )


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model's rolling accuracy and F1, published after every fifth transaction."""
    return _run_monitor_step(spark, data_dir, monitor.publish_metrics).table_or_empty(
        "live_metrics"
    )


def stream_latest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live ticker of the 50 latest transactions, with predicted and actual labels."""
    return (
        _run_monitor_step(spark, data_dir, monitor.keep_ticker)
        .table_or_empty("live_ticker")
        .drop("tx_id")
    )


def stream_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift events detected from the active model's prediction errors on the feed."""
    return (
        _run_monitor_step(spark, data_dir, monitor.log_drift)
        .added("fact_drift_events")
        .select(*_EVENT_COLUMNS)
    )


def stream_drift_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate fraud shifting to smaller transfers from step 350 onward and return the detected drift events."""
    warehouse = _run_monitor_step(
        spark, data_dir, monitor.log_drift, drill_from=SHIFT_FROM_STEP
    )
    return warehouse.added("fact_drift_events").select(*_EVENT_COLUMNS, "is_injected")


def stream_monitor_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fraud rule changes for each drift event, using only the rows available at detection time."""
    return (
        _run_monitor_step(spark, data_dir, monitor.explain_drift)
        .table_or_empty("drift_rule_summaries")
        .drop("drift_id")
    )


def stream_model_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score half the feed with the earliest tree, then activate the latest, resetting metrics and drift detection."""
    warehouse = branch_warehouse(spark, data_dir)
    inbox = _get_inbox(warehouse)
    stream = monitor.monitor(warehouse, inbox, [monitor.record_verdicts])
    first_half, second_half = split_in_half(read_feed(spark, data_dir))
    earliest_run = get_earliest_run(warehouse)

    activate(warehouse, earliest_run.run_id if earliest_run else None)
    _process_deliveries(stream, inbox.replay(first_half, "first-half", deliveries=2))
    activate(warehouse, None)
    _process_deliveries(stream, inbox.replay(second_half, "second-half", deliveries=2))
    return warehouse.table_or_empty("live_verdicts").selectExpr(
        "seq_no",
        "model_version",
        "is_fraud_pred AS prediction",
        "judged_rows",
        "accuracy",
        "drift_id IS NOT NULL AS drift_detected",
    )


def stream_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half the feed, retrain on the updated warehouse, and score the rest with the new tree."""
    warehouse = branch_warehouse(spark, data_dir)
    inbox = _get_inbox(warehouse)
    stream = monitor.monitor(warehouse, inbox, [monitor.load_facts])
    first_half, second_half = split_in_half(read_feed(spark, data_dir))

    _process_deliveries(stream, inbox.replay(first_half, "first-half", deliveries=2))
    report = train_once(warehouse, "after-first-half")
    _process_deliveries(stream, inbox.replay(second_half, "second-half", deliveries=2))

    is_new_model = (
        col("model_version").eqNullSafe(report["run_id"]) if report else lit(False)
    )
    train_rows = lit(report and report["split"]["train_rows"]).cast("bigint")
    return warehouse.added("fact_transactions").select(
        "seq_no",
        "is_fraud_actual",
        is_new_model.alias("is_new_model"),
        when(is_new_model, train_rows).alias("train_rows"),
        "is_fraud_pred",
        "fraud_probability",
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals by transaction type, including arbitrarily late data."""
    warehouse = branch_warehouse(spark, data_dir)
    inbox = _get_inbox(warehouse)
    _process_deliveries(
        stateful.daily_rollup(warehouse, inbox),
        inbox.replay(read_feed(spark, data_dir)),
    )
    return warehouse.table_or_empty("daily_totals")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first valid transaction for each signature."""
    warehouse = branch_warehouse(spark, data_dir)
    inbox = _get_inbox(warehouse)
    _process_deliveries(
        stateful.deduplicate(warehouse, inbox), inbox.replay(read_feed(spark, data_dir))
    )
    return warehouse.table_or_empty("unique_transactions")


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit review, confirmed-fraud and drift alerts exactly once for the stored facts and drift events."""
    warehouse = branch_warehouse(spark, data_dir)
    follow_alerts(
        warehouse, max_rows=_max_rows_per_load(read_alert_feed(warehouse)[0])
    ).drain()
    return warehouse.table_or_empty("alerts")


def stream_live_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all monitor steps on a backlog.

    Return each transaction's fact ID, prediction, metrics, drift event, rule changes and alerts.
    """
    warehouse = branch_warehouse(spark, data_dir)
    feed = read_feed(spark, data_dir)
    inbox = _get_inbox(warehouse)
    stream = monitor.monitor(
        warehouse,
        inbox,
        list(monitor.MONITOR_STEPS.values()),
        max_rows=_max_rows_per_load(feed),
    )
    _process_deliveries(stream, inbox.replay(feed, deliveries=1))

    predictions = monitor.mask_warmup_metrics(
        warehouse.table_or_empty("live_verdicts")
    ).drop("judged_rows")
    total_columns = ("total_emerged", "total_extinct", "total_shifted")
    rule_changes = warehouse.table_or_empty("drift_rule_summaries").select(
        "seq_no", *total_columns
    )
    return with_alert_kinds(
        predictions.join(rule_changes, "seq_no", "left"),
        warehouse.table_or_empty("live_alerts"),
    )


def import_during_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import uploads midway through a monitor run and return facts from both sources with drift flags and alerts."""
    warehouse = branch_warehouse(spark, data_dir)
    import_warehouse = Warehouse(spark, warehouse.folder)
    inbox = _get_inbox(warehouse)
    initial_ids = largest_ids(warehouse)
    steps = [
        step
        for step in monitor.MONITOR_STEPS.values()
        if step is not monitor.send_alerts
    ]
    stream = monitor.monitor(warehouse, inbox, steps)
    first_half, second_half = split_in_half(read_feed(spark, data_dir))

    query = stream.start("100 milliseconds")
    try:
        for _ in inbox.replay(first_half, "first-half", deliveries=1):
            query.processAllAvailable()
        import_warehouse.refresh()
        ids_before = largest_ids(import_warehouse)
        import_uploads(import_warehouse, import_warehouse.table("upload_lines"))
        ids_after = largest_ids(import_warehouse)
        for _ in inbox.replay(second_half, "second-half", deliveries=1):
            query.processAllAvailable()
    finally:
        stream.pause()
    follow_alerts(warehouse, after=initial_ids).drain()

    def tag_source(
        table: str, id_column: str, max_id_before: int, max_id_after: int
    ) -> DataFrame:
        kind_expr = f"IF({id_column} > {max_id_before}L AND {id_column} <= {max_id_after}L, 'upload', 'stream')"
        return warehouse.added(table).selectExpr(
            f"{kind_expr} AS source_kind", "seq_no AS source_id", "* EXCEPT (seq_no)"
        )

    join_keys = ["source_kind", "source_id"]
    window_columns = ("before_rows", "after_rows")
    events = tag_source(
        "fact_drift_events", "drift_id", ids_before.drift, ids_after.drift
    ).select(*join_keys, "drift_id")
    rule_summaries = warehouse.table_or_empty("drift_rule_summaries").select(
        "drift_id", *window_columns
    )
    facts = tag_source(
        "fact_transactions", "tx_id", ids_before.transaction, ids_after.transaction
    )
    facts = facts.join(
        events.join(rule_summaries, "drift_id", "left"), join_keys, "left"
    )
    facts_with_alerts = with_alert_kinds(facts, warehouse.table_or_empty("alerts"))
    return with_account_names(
        facts_with_alerts, warehouse.table_or_empty("dim_account")
    ).selectExpr(
        *join_keys,
        "tx_id",
        "step_number",
        "name_orig",
        "name_dest",
        "amount",
        "is_fraud_actual",
        "is_fraud_pred",
        "drift_id IS NOT NULL AS drift_detected",
        "alerts",
        *window_columns,
    )
