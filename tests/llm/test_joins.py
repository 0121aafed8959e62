"""Tests that skew-aware joins distribute hot keys and null keys across partitions without losing rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from riskmart.llm.joins import skew_join_by_counts, broadcast_or_salted_join
from riskmart.llm.storage import store

NUM_ROWS = 90_000

parametrize_joins = pytest.mark.parametrize(
    "join",
    [
        lambda df, counts_df: skew_join_by_counts(
            df, counts_df, ["key"], size="n", spread_by="id"
        ),
        lambda df, counts_df: broadcast_or_salted_join(
            df, counts_df, ["key"], "left", spread_by="id"
        ),
    ],
    ids=["counted", "spread"],
)


@parametrize_joins
def test_distributes_hot_key_across_partitions_without_losing_rows(
    spark, as_if_large, join
):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id = 1 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE id END AS key"
    )
    counts_df = store(df.groupBy("key").agg(F.count("*").alias("n")))

    joined_df = store(join(df, counts_df).withColumn("task", spark_partition_id()))

    assert dict(joined_df.groupBy("n").count().collect()) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: 2 * NUM_ROWS // 3 - 1,
        None: 1,
    }
    assert (
        max(
            count
            for _, count in joined_df.filter("key = 0")
            .groupBy("task")
            .count()
            .collect()
        )
        < NUM_ROWS / 6
    )


@parametrize_joins
def test_distributes_null_keys_across_partitions(spark, as_if_large, join):
    df = spark.range(NUM_ROWS).selectExpr("id", "IF(id < 100, id, NULL) AS key")
    counts_df = store(
        df.filter("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("n"))
    )

    joined_df = store(join(df, counts_df).withColumn("task", spark_partition_id()))

    assert dict(joined_df.groupBy("n").count().collect()) == {
        1: 100,
        None: NUM_ROWS - 100,
    }
    assert (
        max(count for _, count in joined_df.groupBy("task").count().collect())
        < NUM_ROWS / 2
    )
