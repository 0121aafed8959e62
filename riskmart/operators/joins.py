"""Join helpers that handle skewed keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod, sequence, when

from riskmart.functions.expressions import is_among

# Tables up to this size are broadcast even if the session's threshold is lower or disabled:
# shuffling facts on five type keys is never the better plan.
_ALWAYS_BROADCAST_BYTES = 256 * 1024
# The optimizer's size estimates are based on compressed Parquet files.
_DECODED_SIZE_FACTOR = 4
# Maximum number of hot keys to salt; adaptive query execution (AQE) handles milder skew.
MAX_HOT_KEYS = 200


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated decoded size is small enough to broadcast."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= max(threshold // _DECODED_SIZE_FACTOR, _ALWAYS_BROADCAST_BYTES)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    row_id: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key. Supports inner, left, left_semi and left_anti.

    A small table is broadcast. A large one uses a shuffle join, with ``hot`` keys salted by ``row_id`` for batch
    input. If ``hot`` is not provided, detecting the hot keys costs an extra pass over ``rows``.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    if rows.isStreaming:
        return rows.join(table, key, how)
    return salted_join(rows, table, key, how, row_id=row_id, hot=hot)


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` values of ``key``, including all with a frequency above ``1 / MAX_HOT_KEYS``."""
    return (
        rows.stat.freqItems([key], 1 / MAX_HOT_KEYS)
        .toDF("found")
        .selectExpr(f"explode(found) AS {key}")
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    *,
    row_id: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting null and ``hot`` keys to distribute their rows across all partitions.

    Only the ``table`` rows for those keys are replicated. The salt is a hash of ``row_id``, so partitioning is
    deterministic across task retries.
    """
    hot_hashes = [
        key_hash
        for (key_hash,) in (hot or frequent_keys(rows, key))
        .selectExpr("hash(*)")
        .collect()
    ]
    is_hot = expr(f"{key} IS NULL OR {is_among(f'hash({key})', hot_hashes)}")
    # Salted keys are hash partitioned, so an even distribution needs many salt values per partition.
    num_salts = max(8 * get_shuffle_partitions(rows), 256)
    salted_rows = rows.withColumn(
        "_salt", when(is_hot, pmod(F.hash(row_id), lit(num_salts))).otherwise(0)
    )
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_rows.join(replicated_table.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def force_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates with different columns into one row. The inputs are computed in parallel."""
    unioned_df = union_by_name(*aggregates)
    return unioned_df.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned_df.columns)
    )
