"""The landing folder for streaming input, with support for replaying stored rows into it."""

import json
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators.ordering import order_by_id
from riskmart.sources.files import Location
from riskmart.sources.schemas import SCHEMAS


class Inbox:
    """A landing folder that is scanned recursively for Parquet files with the feed schema.

    Order-sensitive jobs sort the available rows by ``seq_no`` and process later files after them, so producers
    should deliver increasing ``seq_no`` ranges. If individual files are also written in that order, ``max_bytes``
    can be used to limit the input size per trigger.
    """

    def __init__(
        self, spark: SparkSession, folder: object, max_bytes: int | None = None
    ):
        self._spark = spark
        self._limits = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        self.folder = Location(spark, folder)

    def stream(self) -> DataFrame:
        self.folder.make_folder()
        reader = self._spark.readStream.schema(SCHEMAS["tx_feed"]).options(
            recursiveFileLookup=True, **self._limits
        )
        return reader.parquet(str(self.folder))

    def replay(
        self, df: DataFrame, name: str = "replay", deliveries: int = 3
    ) -> Iterator[int]:
        """Replay rows in order, in roughly equal chunks, yielding after each so that a stream can process it.

        The chunks are written once, in parallel and without a shuffle, to a hidden staging folder and then moved
        into the inbox one at a time. Rerunning a replay with the same name delivers only the remaining chunks.
        """
        plan_file = self.folder / f"_{name}.json"
        if not plan_file.exists():
            plan_file.publish_text(json.dumps(self._stage(df, deliveries)))
        plan = json.loads(plan_file.read_text())
        for index in range(plan["deliveries"]):
            staged_path = self.folder / plan["folder"] / f"delivery={index}"
            if staged_path.exists():
                staged_path.move_to(self.folder / f"{name}-{index:05d}")
            yield index

    def _stage(self, df: DataFrame, deliveries: int) -> dict:
        if deliveries < 1:
            raise ValueError("A replay has at least one delivery")
        percentiles = ", ".join(f"{i / deliveries}D" for i in range(1, deliveries + 1))
        upper_bounds = (
            df.selectExpr(
                f"percentile_approx(seq_no, array({percentiles}), 1000)"
            ).first()[0]
            or []
        )
        chunk_expr = " + ".join(
            ["0", *(f"int(seq_no > {bound}L)" for bound in upper_bounds[:-1])]
        )
        folder = f"_staged-{uuid4().hex}"
        df.selectExpr("*", f"{chunk_expr} AS delivery").write.partitionBy(
            "delivery"
        ).parquet(str(self.folder / folder))
        return {"folder": folder, "deliveries": deliveries}


def split_in_half(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed of n rows into the first ``n // 2`` by ``seq_no`` and the remainder."""
    numbered_df = order_by_id(feed.select("seq_no"), "seq_no").row_numbers("place")
    midpoint_rows = numbered_df.filter(f"place = {feed.count() // 2}").collect()
    in_first_half = (
        f"seq_no <= {midpoint_rows[0].seq_no}L" if midpoint_rows else "false"
    )
    return feed.filter(in_first_half), feed.filter(f"NOT {in_first_half}")
