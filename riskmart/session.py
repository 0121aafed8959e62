"""SparkSession setup for the CLI and tests."""

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression takes longer than running most small plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or micro-batch runs more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolated sessions do not share the codegen cache, and every stream start creates a new session.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("riskmart").config(
        map=_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # The default of 200 shuffle partitions suits a cluster; in local mode, streams would mostly commit empty state.
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
