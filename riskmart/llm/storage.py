"""Materialize intermediate tables of long-running jobs in shared storage and clean them up after use."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from riskmart.sources.workspace import materialize, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately, so a job's disk usage peaks at its largest step instead of
    accumulating across steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch scope that is cleaned up on exit, and yield a function that stores results in the outer scope."""
    outer_context = copy_context()
    with scratch_scope(spark):
        yield lambda df: outer_context.run(store, df)
