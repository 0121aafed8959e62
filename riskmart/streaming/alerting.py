"""Generate alerts from the data that any job or stream commits to a warehouse.

The stream's source is the warehouse's commit log. Each commit triggers an incremental, in-place read of the facts
and drift events past the stream's cursors, so no data is copied and uncommitted or aborted loads are never read.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskmart.operators.alerts import Cursors, build_alerts
from riskmart.operators.ordering import split_by_id_range
from riskmart.sources.warehouse import Load, Warehouse
from riskmart.streaming.runner import MAX_LOAD_ROWS, WarehouseStream, LoadTask
from riskmart.views import read_alert_feed


def follow_alerts(
    warehouse: Warehouse,
    name: str = "alerts",
    after: Cursors | None = None,
    max_rows: int = MAX_LOAD_ROWS,
) -> WarehouseStream:
    """Build a stream that appends each alert once to ``alerts``. The first run starts past ``after``, if given."""

    def write_alerts(
        items: DataFrame, cursor_key: str, end_id: int, load: Load
    ) -> None:
        load.append("alerts", build_alerts(items).dropDuplicates(["alert_id"]))
        load.notes[cursor_key] = end_id

    def plan_loads(
        snapshot: Warehouse, commits: DataFrame, batch_id: int
    ) -> Iterator[LoadTask]:
        items, max_ids = read_alert_feed(snapshot, missing_ok=True)
        for feed, max_id in max_ids._asdict().items():
            cursor_key = f"stream/{name}/{feed}"
            cursor = snapshot.note(cursor_key, getattr(after, feed) if after else None)
            if cursor is None or cursor < max_id:
                pending_df = items.filter(col("feed_name") == feed)
                pending_df = (
                    pending_df
                    if cursor is None
                    else pending_df.filter(col("item_id") > cursor)
                )
                for chunk_df, end_id in split_by_id_range(
                    pending_df, "item_id", max_rows
                ):
                    yield partial(
                        write_alerts,
                        chunk_df,
                        cursor_key,
                        max_id if end_id is None else end_id,
                    )

    return WarehouseStream(warehouse, name, warehouse.commits(), plan_loads)
