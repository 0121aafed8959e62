"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet instead of being cached, so they outlive any executor,
later steps read only the columns that they need, and the optimizer knows their true size.
"""

import logging
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmart.sources.files import Location, ScratchFolder

_scoped_scratch: ContextVar[ScratchFolder | None] = ContextVar(
    "scoped_scratch", default=None
)
_application_scratch: dict[tuple[str, str], ScratchFolder] = {}


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskmart-"))
        folder = sc.getCheckpointDir()
    return Location(spark, folder)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Log and return a unique job output path in the shared folder. It is not cleaned up automatically."""
    folder = str(shared_folder(spark) / f"{prefix}-{uuid4().hex}")
    logging.getLogger(__name__).info("Writing %s to %s", prefix, folder)
    return folder


def save(
    df: DataFrame,
    folder: object,
    read_session: SparkSession | None = None,
    by: str | None = None,
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder, optionally partitioned ``by`` a column, and read it back."""
    df.write.parquet(str(folder), partitionBy=by)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(str(folder))


def materialize(
    df: DataFrame, read_session: SparkSession | None = None, by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame to scratch storage and truncate its lineage.

    The result is valid until the enclosing ``scratch_scope`` exits or, without one, until the application ends.
    """
    return save(df, _scratch(df.sparkSession) / uuid4().hex, read_session, by)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running streams do not accumulate scratch files."""
    folder = ScratchFolder(shared_folder(spark))
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def _scratch(spark: SparkSession) -> ScratchFolder:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    parent = shared_folder(spark)
    key = (spark.sparkContext.applicationId, str(parent))
    if key not in _application_scratch:
        _application_scratch[key] = ScratchFolder(parent)
        _application_scratch[key].remove_on_exit()
    return _application_scratch[key]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so its size is known and reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    batch = pa.RecordBatch.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(pa.Table.from_batches([batch]), struct_type)
