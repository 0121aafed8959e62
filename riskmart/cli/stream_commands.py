"""Commands for running streaming queries. Interrupt a stream to pause it; rerun the command to resume."""

from argparse import Namespace
from signal import SIGINT, SIGTERM, signal
from threading import Event

from pyspark.sql import SparkSession

from riskmart.cli.common import add_command
from riskmart.sources.warehouse import Warehouse
from riskmart.streaming import monitor, stateful
from riskmart.streaming.alerting import follow_alerts
from riskmart.streaming.inbox import Inbox
from riskmart.streaming.runner import MAX_LOAD_ROWS, WarehouseStream


def register(subparsers) -> None:
    monitor_parser = add_command(subparsers, "monitor", _monitor, "inbox", "warehouse")
    monitor_parser.add_argument(
        "--steps",
        nargs="+",
        choices=monitor.MONITOR_STEPS,
        default=list(monitor.MONITOR_STEPS),
    )
    monitor_parser.add_argument(
        "--drill-from",
        type=int,
        metavar="STEP",
        help="shift the feed's fraud from this step on",
    )
    alerts_parser = add_command(subparsers, "raise-alerts", _raise_alerts, "warehouse")
    inbox_parsers = (
        monitor_parser,
        add_command(subparsers, "daily-totals", _daily_totals, "inbox", "warehouse"),
        add_command(subparsers, "dedupe", _dedupe, "inbox", "warehouse"),
    )
    for parser in inbox_parsers:
        parser.add_argument(
            "--max-bytes",
            type=int,
            help="per micro-batch; only if files are written in feed order",
        )
    for parser in (monitor_parser, alerts_parser):
        parser.add_argument(
            "--max-rows",
            type=int,
            default=MAX_LOAD_ROWS,
            help="per load; default: %(default)s",
        )
    for parser in (*inbox_parsers, alerts_parser):
        parser.add_argument(
            "--drain",
            action="store_true",
            help="stop when all that has arrived is processed",
        )
        parser.add_argument(
            "--interval", default="10 seconds", help="how often to look for new files"
        )


def _run_stream(stream: WarehouseStream, options: Namespace) -> None:
    # PySpark's default signal handler would cancel the running batch and fail the stream instead of pausing it.
    interrupted = Event()
    previous_handlers = {
        signum: signal(signum, lambda *_: interrupted.set())
        for signum in (SIGINT, SIGTERM)
    }
    try:
        query = stream.start(None if options.drain else options.interval)
        while not (query.awaitTermination(1) or interrupted.is_set()):
            continue
    finally:
        stream.pause()
        for signum, handler in previous_handlers.items():
            signal(signum, handler)


def _open_warehouse_and_inbox(
    spark: SparkSession, options: Namespace
) -> tuple[Warehouse, Inbox]:
    return Warehouse(spark, options.warehouse), Inbox(
        spark, options.inbox, options.max_bytes
    )


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Score and load a live feed, and monitor the model."""
    steps = [monitor.MONITOR_STEPS[name] for name in dict.fromkeys(options.steps)]
    stream = monitor.monitor(
        *_open_warehouse_and_inbox(spark, options),
        steps,
        drill_from=options.drill_from,
        max_rows=options.max_rows
    )
    _run_stream(stream, options)


def _daily_totals(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update daily totals by type from a live feed."""
    _run_stream(
        stateful.daily_rollup(*_open_warehouse_and_inbox(spark, options)), options
    )


def _dedupe(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate a live feed, keeping the first transaction per signature."""
    _run_stream(
        stateful.deduplicate(*_open_warehouse_and_inbox(spark, options)), options
    )


def _raise_alerts(spark: SparkSession, options: Namespace) -> None:
    """Emit each alert once as facts and drift events are committed by any job or stream."""
    _run_stream(
        follow_alerts(Warehouse(spark, options.warehouse), max_rows=options.max_rows),
        options,
    )
