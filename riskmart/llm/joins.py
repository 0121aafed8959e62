"""Joins for skewed data, where one key, such as a common line or a duplicate group, may have a large share of rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskmart.operators.joins import fits_broadcast, get_shuffle_partitions

# A key is heavy if it has more than 1/N of the rows, where N is this value, so there are fewer than N heavy keys.
_HEAVY_KEYS = 20_000


def skew_join_by_counts(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    spread_by: str,
) -> DataFrame:
    """Left-join ``rows`` to ``groups``, a materialised fixed-width table with each key's row count in ``size``.

    Heavy keys use a broadcast join and all other keys use a shuffle join. To avoid skew in the shuffle, rows with a
    heavy key are salted across all partitions, as are rows with a null key, which never match.
    """
    total_rows = groups.agg(F.sum(size)).first()[0] or 0
    payload = struct(*(column for column in groups.columns if column not in keys))
    broadcast_groups = groups.filter(col(size) > total_rows // _HEAVY_KEYS).select(
        *keys, payload.alias("_heavy")
    )
    # This salt is always 0. A literal would be optimized out of the join keys.
    shuffle_groups = groups.select(
        *keys, least(size, lit(0)).cast("long").alias("_salt"), payload.alias("_light")
    )
    needs_shuffle_join = reduce(
        and_, (col(key).isNotNull() for key in keys), col("_heavy").isNull()
    )
    return (
        rows.join(broadcast(broadcast_groups), list(keys), "left")
        .withColumn("_salt", when(needs_shuffle_join, 0).otherwise(xxhash64(spread_by)))
        .join(shuffle_groups.hint("merge"), [*keys, "_salt"], "left")
        .withColumn("_group", coalesce("_heavy", "_light"))
        .select(*rows.columns, "_group.*")
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``rows`` to a materialised table with one row per key, without knowing which keys are skewed.

    The table is broadcast if it passes the size check. Otherwise every key is salted, and each table row is
    replicated only for the salt values that occur with its key in ``rows``.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(rows)))
    )
    salted_table = salted_rows.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_rows.join(salted_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_annotations(docs: DataFrame, notes: DataFrame, **keys: Column) -> DataFrame:
    """Left-join each document to its annotation row in ``notes``, on ``doc_id`` and any additional computed ``keys``.

    The document's columns are nested in the ``doc`` struct to avoid name collisions with the annotation columns.
    A shuffle hash join with ``notes`` as the build side avoids sorting the texts.
    """
    nested_docs = docs.select(
        struct("*").alias("doc"),
        "doc_id",
        *(value.alias(name) for name, value in keys.items()),
    )
    return nested_docs.join(notes.hint("shuffle_hash"), ["doc_id", *keys], "left")
