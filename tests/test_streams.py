"""Streaming results match row-by-row processing regardless of micro-batch boundaries, pauses or failures."""

import json
import os
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from riskmart.jobs.imports import append_batch, import_uploads
from riskmart.jobs.training import train_once
from riskmart.plans.catalog import expected_sql
from riskmart.plans.inputs import read_feed
from riskmart.sources.turns import job_is_running, lease
from riskmart.sources.warehouse import Warehouse
from riskmart.streaming import monitor, runner, stateful
from riskmart.streaming.alerting import follow_alerts
from riskmart.streaming.inbox import Inbox
from riskmart.streaming.runner import WarehouseStream
from tests.support.tables import (
    assert_tables_equal,
    read_rows,
    collect_sorted_rows,
    run_sql,
    transaction,
    read_valid_feed_rows,
    write_rows,
)

STORED_FACTS_SQL = (
    "SELECT * FROM fact_transactions LEFT JOIN dim_transaction_type USING (type_key)"
)


def read_feed_rows(data_dir: str) -> list[dict]:
    return sorted(read_rows(data_dir, "tx_feed"), key=lambda row: row["seq_no"])


def write_inbox_file(inbox: Inbox, name: object, rows: list[dict]) -> None:
    write_rows(Path(str(inbox.folder), f"{name}.parquet"), "tx_feed", rows)


def inject_failure_after_publish(stream: WarehouseStream, monkeypatch) -> None:
    """Fail between the warehouse commit and the checkpoint commit, so Spark replays a published batch."""
    original_publish = Warehouse._publish

    def publish_and_fail(*args) -> None:
        original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", publish_and_fail)
        stream.drain()


def assert_matches_sql(df, data_dir: str, query_name: str) -> None:
    assert_tables_equal(df.toArrow(), run_sql(data_dir, expected_sql()[query_name]))


def extract_drift_event_metrics(rows: list[dict]) -> list[tuple]:
    return [
        (
            row["seq_no"],
            row["detected_at_step"],
            row["error_rate_before"],
            row["error_rate_after"],
        )
        for row in rows
    ]


def test_train_once_is_idempotent(warehouse):
    initial_count = warehouse.table("mining_runs").count()

    assert (
        train_once(warehouse, "midway") == train_once(warehouse, "midway") is not None
    )
    assert warehouse.table("mining_runs").count() == initial_count + 1


@pytest.mark.parametrize(
    ("build", "table", "query"),
    [
        (stateful.daily_rollup, "daily_totals", "stream_daily_rollup"),
        (stateful.deduplicate, "unique_transactions", "stream_dedupe"),
    ],
)
def test_keyed_state_is_correct_after_batch_replay(
    spark, awkward_dir, tmp_path, monkeypatch, build, table, query
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox")

    write_inbox_file(inbox, 1, read_feed_rows(awkward_dir)[:250])
    inject_failure_after_publish(build(warehouse, inbox), monkeypatch)
    write_inbox_file(inbox, 2, read_feed_rows(awkward_dir)[250:])
    build(warehouse, inbox).drain()

    assert_matches_sql(warehouse.table(table), awkward_dir, query)


def get_expected_alert_kinds(row: dict, has_drift_event: bool) -> str:
    alert_flags = {
        "review": row["is_fraud_pred"] == 1,
        "confirmed": row["is_fraud_actual"] == 1,
        "drift": has_drift_event,
    }
    return ",".join(kind for kind, is_raised in alert_flags.items() if is_raised)


def test_alerts_are_emitted_exactly_once_for_committed_loads(
    warehouse, tiny_dir, monkeypatch
):
    inject_failure_after_publish(follow_alerts(warehouse, max_rows=100), monkeypatch)
    with warehouse.load() as load:
        for table in ("fact_transactions", "fact_drift_events"):
            load.append(table, warehouse.table(table))
    with pytest.raises(InterruptedError), warehouse.load() as aborted_load:
        uncommitted_df = warehouse.table("fact_transactions").selectExpr(
            f"tx_id + {10**15} AS tx_id", "* EXCEPT (tx_id)"
        )
        aborted_load.append("fact_transactions", uncommitted_df)
        raise InterruptedError

    follow_alerts(warehouse).drain()

    assert_matches_sql(warehouse.table("alerts"), tiny_dir, "stream_alerts")
    previous_alerts_df = warehouse.table("alerts")
    import_uploads(warehouse, warehouse.table("upload_lines"))
    follow_alerts(warehouse).drain()
    imported = collect_sorted_rows(
        warehouse.added("fact_transactions").filter("seq_no IS NOT NULL")
    )
    expected = [
        (kind, row["tx_id"])
        for row in imported
        for kind in get_expected_alert_kinds(row, False).split(",")
        if kind
    ]
    new_alerts = (
        warehouse.table("alerts")
        .exceptAll(previous_alerts_df)
        .filter("kind != 'drift'")
        .collect()
    )
    assert (
        sorted((row.kind, row.source_id) for row in new_alerts)
        == sorted(expected)
        != []
    )


def test_stream_waits_for_active_lease_and_ignores_expired_lease(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox")
    batch_started = Event()
    (tmp_path / "warehouse" / "_turns" / "dead job" / "1000").mkdir(parents=True)
    write_inbox_file(inbox, 1, [transaction(1)])

    with lease(warehouse):
        query = monitor.monitor(
            warehouse, inbox, [lambda batch: batch_started.set()]
        ).start(None)
        assert job_is_running(warehouse) and not batch_started.wait(4)

    assert query.awaitTermination(60) and batch_started.is_set()


def test_backlog_is_processed_in_bounded_loads_in_feed_order(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_LOADS_BETWEEN_MERGES", 3)
    warehouse = Warehouse(spark, tiny_dir).branch(tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox")
    feed_rows, loads = read_feed_rows(tiny_dir), []
    for start in range(0, len(feed_rows), 100):
        write_inbox_file(inbox, start, feed_rows[start : start + 100])
        file = tmp_path / "inbox" / f"{start}.parquet"
        os.utime(file, (file.stat().st_atime, file.stat().st_mtime - start))
    steps = [
        monitor.publish_metrics,
        lambda batch: loads.append(
            [row["seq_no"] for row in collect_sorted_rows(batch.rows)]
        ),
    ]

    inject_failure_after_publish(
        monitor.monitor(warehouse, inbox, steps, max_rows=200), monkeypatch
    )
    monitor.monitor(warehouse, inbox, steps, max_rows=200).drain()

    assert len(loads) == 4 and max(map(len, loads)) <= 200
    assert sum(loads, []) == [row["seq_no"] for row in read_valid_feed_rows(tiny_dir)]
    assert_matches_sql(
        warehouse.table("live_metrics"), tiny_dir, "stream_rolling_metrics"
    )
    assert len(warehouse.paths("live_metrics")) == 1


def test_byte_limit_splits_backlog_into_micro_batches(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox", max_bytes=1)
    for seq_no in (1, 2):
        write_inbox_file(inbox, seq_no, [transaction(seq_no)])

    stateful.daily_rollup(warehouse, inbox).drain()

    assert (
        warehouse.note("stream/daily_rollup/batches"),
        warehouse.table("daily_totals").first().tx_count,
    ) == (2, 2)


def test_paused_stream_resumes_from_checkpoint(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox")
    stream = monitor.monitor(
        warehouse, inbox, [monitor.keep_ticker, monitor.record_verdicts]
    )
    input_batches = [
        [transaction(1, amount=-1.0)],
        [transaction(2), transaction(3, is_fraud=None)],
    ]

    for batch_index, rows in enumerate(input_batches):
        write_inbox_file(inbox, batch_index, rows)
        assert not stream.is_running
        stream.start("100 milliseconds").processAllAvailable()
        stream.pause()

    ticker = collect_sorted_rows(warehouse.table("live_ticker"))
    assert [(row["seq_no"], row["rank_no"], row["prediction"]) for row in ticker] == [
        (2, 2, None),
        (3, 1, None),
    ]
    predictions_df = warehouse.table("live_verdicts").select(
        "seq_no", "is_fraud_pred", "judged_rows", "accuracy", "drift_id"
    )
    assert sorted(predictions_df.filter("model_version IS NULL").collect()) == [
        (n, None, 0, None, None) for n in (2, 3)
    ]


def test_pause_waits_for_running_batch(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    inbox = Inbox(spark, tmp_path / "inbox")
    batch_started = Event()
    stream = monitor.monitor(
        warehouse, inbox, [lambda batch: batch_started.set(), monitor.record_verdicts]
    )
    write_inbox_file(inbox, 1, [transaction(1)])

    stream.start()
    assert batch_started.wait(60)
    stream.pause()

    assert warehouse.table("live_verdicts").count() == 1
    stream.drain()
    assert warehouse.table("live_verdicts").count() == 1


def test_restarted_replay_delivers_remaining_rows_in_order(spark, tiny_dir, tmp_path):
    inbox = Inbox(spark, tmp_path)
    expected = [row["seq_no"] for row in read_feed_rows(tiny_dir)]

    def read_inbox_seq_nos() -> list[int]:
        return sorted(
            row.seq_no
            for row in spark.read.parquet(
                str(tmp_path), recursiveFileLookup=True
            ).collect()
        )

    next(inbox.replay(read_feed(spark, tiny_dir)))
    first_batch = read_inbox_seq_nos()
    list(inbox.replay(read_feed(spark, tiny_dir)))

    assert first_batch == expected[: len(first_batch)] and len(
        first_batch
    ) == pytest.approx(len(expected) / 3, abs=5)
    assert read_inbox_seq_nos() == expected
