"""Streams with Spark-managed keyed state: daily totals and deduplication by signature.

Neither uses a watermark, because rows can arrive any number of steps late or early and must still be processed.
"""

from pyspark.sql import DataFrame

from riskmart.domain import SIGNATURE_COLUMNS
from riskmart.functions.calendar import period_number
from riskmart.functions.expressions import named_columns
from riskmart.operators.measures import MEAN_AMOUNT, MEASURES, with_measures
from riskmart.operators.validation import to_valid_transactions, with_feed_names
from riskmart.sources.schemas import columns_of
from riskmart.sources.warehouse import Load, Warehouse
from riskmart.streaming.inbox import Inbox
from riskmart.streaming.runner import WarehouseStream, plan_per_batch


def daily_rollup(
    warehouse: Warehouse, inbox: Inbox, name: str = "daily_rollup"
) -> WarehouseStream:
    """Build a stream that maintains ``daily_totals``. Valid steps end at 100,000, so state stays under 21,000 rows."""
    totals = (
        with_measures(to_valid_transactions(inbox.stream()))
        .groupBy(
            *named_columns(
                day_number=period_number("step_number", "DAY"), tx_type="type_name"
            )
        )
        .agg(*named_columns(**MEASURES, avg_amount=MEAN_AMOUNT))
        .select(columns_of("daily_totals"))
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        load.replace("daily_totals", batch_df)

    return WarehouseStream(
        warehouse,
        name,
        totals,
        plan_per_batch(name, write_batch),
        output_mode="complete",
    )


def deduplicate(
    warehouse: Warehouse, inbox: Inbox, name: str = "deduplicate"
) -> WarehouseStream:
    """Build a stream that appends the first transaction for each signature to ``unique_transactions``.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so an aggregation selects the earliest.
    The batch timestamp, which is stable across replays, identifies signatures first seen in the current batch.
    """
    first_seen_df = (
        to_valid_transactions(inbox.stream())
        .selectExpr("*", "current_timestamp() AS batch_time")
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(
            *named_columns(
                first="min(struct(seq_no, name_orig, name_dest))",
                is_new="min(batch_time) = max(batch_time)",
            )
        )
    )

    def write_batch(batch_df: DataFrame, load: Load) -> None:
        new_transactions = with_feed_names(
            batch_df.filter("is_new").select(*SIGNATURE_COLUMNS, "first.*")
        )
        load.append(
            "unique_transactions",
            new_transactions.select(columns_of("unique_transactions")),
        )

    planner = plan_per_batch(name, write_batch)
    return WarehouseStream(
        warehouse, name, first_seen_df, planner, output_mode="update", large_state=True
    )
