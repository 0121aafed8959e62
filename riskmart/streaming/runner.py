"""Start, pause and resume streams that write to a warehouse concurrently with batch jobs."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskmart.operators.ordering import split_by_id_range
from riskmart.sources.schemas import SCHEMAS
from riskmart.sources.turns import job_is_running
from riskmart.sources.warehouse import WriteConflictError, Load, Warehouse
from riskmart.sources.workspace import materialize, scratch_scope

MAX_LOAD_ROWS = 20_000_000
_LOADS_BETWEEN_MERGES = 64
_SMALL_PART_BYTES = 64 * 2**20
_POLL_SECONDS = 0.25
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A task performs one load's writes, a planner maps a micro-batch and its ID to tasks, and a handler writes rows.
LoadTask = Callable[[Load], object]
LoadPlanner = Callable[[Warehouse, DataFrame, int], Iterator[LoadTask]]
BatchHandler = Callable[[DataFrame, Load], None]


class WarehouseStream:
    """A named streaming query that is checkpointed in the warehouse folder.

    ``planner`` splits each micro-batch into loads, which commit their progress with their rows. Recreating the
    stream with the same name, in any process, therefore resumes where it stopped. The stream waits for running
    batch jobs, retries loads on write conflicts, and periodically compacts the small files it writes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        rows: DataFrame,
        planner: LoadPlanner,
        *,
        output_mode: str = "append",
        large_state: bool = False,
    ):
        self.name = name
        self._owner = warehouse
        # Micro-batches run on a separate thread, so they need their own warehouse snapshot.
        self._warehouse = Warehouse(warehouse.spark, warehouse.folder)
        self._rows, self._plan = rows, planner
        self._output_mode = output_mode
        self._large_state = large_state
        self._query: StreamingQuery | None = None
        self._load_lock, self._pausing = Lock(), Event()
        self._unmerged: list[set[str]] = []

    @property
    def is_running(self) -> bool:
        return self._query is not None and self._query.isActive

    def start(self, interval: str | None = "10 seconds") -> StreamingQuery:
        """Start or resume the query in the background with a processing-time trigger of ``interval``.

        Without an interval, the query processes all available data and then stops.
        """
        if self.is_running:
            raise RuntimeError(f"Stream {self.name} is already running")
        writer = (
            self._rows.writeStream.foreachBatch(self._load_batch)
            .outputMode(self._output_mode)
            .option(
                "checkpointLocation",
                str(self._warehouse.folder / "_streams" / self.name),
            )
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        self._pausing.clear()
        with (
            _use_rocksdb_state_store(self._warehouse.spark)
            if self._large_state
            else nullcontext()
        ):
            self._query = writer.start()
        return self._query

    def pause(self) -> None:
        """Wait for any in-flight load to finish, then stop the query."""
        self._pausing.set()
        with self._load_lock:
            query = self._query
        if query is not None:
            query.stop()
        self._owner.refresh()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(None).awaitTermination()
        self._owner.refresh()

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._warehouse.spark):
            self._warehouse.refresh()
            for task in self._plan(self._warehouse, batch_df, batch_id):
                self._unmerged.append(
                    self._publish(task).tables.keys() & SCHEMAS.keys()
                )
                if len(self._unmerged) >= _LOADS_BETWEEN_MERGES:
                    self._publish(self._merge_small_parts)
                    self._unmerged.clear()

    def _publish(self, task: LoadTask) -> Load:
        while True:
            while job_is_running(self._warehouse) and not self._pausing.wait(
                _POLL_SECONDS
            ):
                continue
            try:
                with self._load_lock, scratch_scope(
                    self._warehouse.spark
                ), self._warehouse.load() as load:
                    if self._pausing.is_set():
                        # Raise so that Spark does not commit the batch and replays it on restart.
                        raise InterruptedError(f"Stream {self.name} is pausing")
                    task(load)
                    if job_is_running(self._warehouse):
                        raise WriteConflictError("A batch job began meanwhile")
                return load
            except WriteConflictError as conflict:
                logging.getLogger(__name__).info(
                    "Stream %s redoes a load: %s", self.name, conflict
                )

    def _merge_small_parts(self, load: Load) -> None:
        for table in set().union(*self._unmerged):
            load.merge_small_parts(table, _SMALL_PART_BYTES)


def plan_per_batch(name: str, handle: BatchHandler) -> LoadPlanner:
    """Return a planner with one load per micro-batch. Committed batches replayed after a restart are skipped by ID."""

    def plan_loads(
        warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> Iterator[LoadTask]:
        if batch_id >= _read_progress(warehouse, name)[0]:
            yield partial(_advance, name, handle, batch_df, batch_id + 1, None)
        else:
            # A replayed batch must still be evaluated for Spark to rebuild its state store.
            batch_df.write.format("noop").mode("append").save()

    return plan_loads


def plan_ordered_chunks(
    name: str, handle: BatchHandler, order_col: str, max_rows: int = MAX_LOAD_ROWS
) -> LoadPlanner:
    """Return a planner that splits each micro-batch by ``order_col`` into loads of up to about ``max_rows`` rows.

    Spark's per-trigger limits select files by modification time, which may not match row order, so the whole
    backlog is read at once and split on the column instead. A restart reprocesses at most one load.
    """

    def plan_loads(
        warehouse: Warehouse, df: DataFrame, batch_id: int
    ) -> Iterator[LoadTask]:
        completed_batches, offset = _read_progress(warehouse, name)
        if batch_id >= completed_batches:
            pending_df = materialize(
                df if offset is None else df.filter(df[order_col] > offset),
                warehouse.spark,
            )
            for chunk_df, end_id in split_by_id_range(pending_df, order_col, max_rows):
                yield partial(
                    _advance,
                    name,
                    handle,
                    chunk_df,
                    batch_id + (end_id is None),
                    end_id,
                )

    return plan_loads


def _read_progress(warehouse: Warehouse, name: str) -> tuple[int, int | None]:
    """Return the number of completed micro-batches and the committed offset within the next one, if any."""
    return warehouse.note(f"stream/{name}/batches") or 0, warehouse.note(
        f"stream/{name}/through"
    )


def _advance(
    name: str,
    handle: BatchHandler,
    rows: DataFrame,
    batches: int,
    through: int | None,
    load: Load,
) -> None:
    handle(rows, load)
    load.notes |= {f"stream/{name}/batches": batches, f"stream/{name}/through": through}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_CONF, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_CONF, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF)
