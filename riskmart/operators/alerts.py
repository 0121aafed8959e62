"""Build alerts for flagged or confirmed transactions and drift events, as a table or a paginated feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from riskmart.operators.joins import union_by_name
from riskmart.operators.ordering import order_by_id

PAGE_SIZES = {"transaction": 200, "drift": 50}


class Cursors(NamedTuple):
    """A consumer's position in each feed: a ``tx_id`` and a ``drift_id``."""

    transaction: int
    drift: int


def feed_items(typed_facts: DataFrame, drift_events: DataFrame) -> DataFrame:
    """Union flagged or confirmed transactions with drift events. Accepts batch or streaming DataFrames."""
    return union_by_name(
        typed_facts.filter("is_fraud_pred = 1 OR is_fraud_actual = 1").selectExpr(
            "'transaction' AS feed_name",
            "tx_id AS item_id",
            "step_number AS step",
            "type_name",
            "is_fraud_pred",
            "is_fraud_actual",
        ),
        drift_events.selectExpr(
            "'drift' AS feed_name", "drift_id AS item_id", "detected_at_step AS step"
        ),
    )


def build_alerts(items: DataFrame) -> DataFrame:
    """Return one row per alert. A transaction that is both flagged and confirmed produces two alerts."""
    kinds = """array(
        IF(is_fraud_pred = 1, 'review', NULL),
        IF(is_fraud_actual = 1, 'confirmed', NULL),
        IF(feed_name = 'drift', 'drift', NULL))"""
    return (
        items.selectExpr("*", f"explode({kinds}) AS kind")
        .filter("kind IS NOT NULL")
        .selectExpr(
            "concat(kind, '-', item_id) AS alert_id",
            "kind",
            "item_id AS source_id",
            "step",
            "type_name",
        )
    )


def with_alert_kinds(df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add an ``alerts`` column with the comma-separated alert kinds for each row's ``tx_id`` and ``drift_id``."""
    drift_to_tx = df.selectExpr("drift_id AS source_id", "tx_id")
    tx_alerts = union_by_name(
        alerts.filter("kind != 'drift'").selectExpr("source_id AS tx_id", "kind"),
        alerts.filter("kind = 'drift'")
        .join(drift_to_tx, "source_id")
        .select("tx_id", "kind"),
    )
    kinds = "array_join(array_intersect(array('review', 'confirmed', 'drift'), collect_set(kind)), ',') AS alerts"
    kinds_by_tx = tx_alerts.groupBy("tx_id").agg(expr(kinds))
    return df.join(kinds_by_tx, "tx_id", "left").selectExpr(
        *df.columns, "coalesce(alerts, '') AS alerts"
    )


def _case_by_feed(values: dict[str, int]) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {value:d}L" for name, value in values.items())
    return f"CASE feed_name {cases} END"


def _filter_unread(items: DataFrame, cursors: Cursors) -> DataFrame:
    return items.filter(f"item_id > greatest({_case_by_feed(cursors._asdict())}, 0)")


def next_page(
    items: DataFrame, cursors: Cursors | None, max_ids: Cursors
) -> tuple[list, Cursors]:
    """Return the next page of each feed after ``cursors``, along with the updated cursors.

    ``max_ids`` holds the largest stored ids. A new consumer has no cursors and starts at ``max_ids`` to skip the
    backlog of old alerts. A partial page means the consumer has caught up, so that cursor also moves to ``max_ids``.
    """
    if cursors is None:
        return [], max_ids
    unread = _filter_unread(items, cursors)
    pages = {
        name: unread.filter(col("feed_name") == name).orderBy("item_id").take(page_size)
        for name, page_size in PAGE_SIZES.items()
    }
    full_page_cursors = {
        name: page[-1].item_id
        for name, page in pages.items()
        if len(page) == PAGE_SIZES[name]
    }
    return [item for page in pages.values() for item in page], max_ids._replace(
        **full_page_cursors
    )


def all_pages(items: DataFrame, cursors: Cursors, max_ids: Cursors) -> DataFrame:
    """Return all unread items with their page number and next cursor, as if draining both feeds with ``next_page``."""
    page_size = _case_by_feed(PAGE_SIZES)
    over_page = "OVER (PARTITION BY feed_name, page_no)"
    return (
        order_by_id(_filter_unread(items, cursors), "item_id", within=["feed_name"])
        .row_numbers("place")
        .selectExpr(
            "feed_name",
            "item_id",
            f"(place - 1) div {page_size} + 1 AS page_no",
            *items.columns[2:],
        )
        .selectExpr(
            "*",
            f"IF(count(*) {over_page} = {page_size}, max(item_id) {over_page}, {_case_by_feed(max_ids._asdict())}) AS next_cursor",
        )
    )
