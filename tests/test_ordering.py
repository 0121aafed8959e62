"""Row numbers, running totals, medians and joins match their reference implementations."""

import random
from itertools import accumulate
from statistics import median

import pytest

from riskmart.operators.joins import fits_broadcast, salted_join
from riskmart.operators.medians import exact_medians
from riskmart.operators.ordering import order_by_id, order_by_value, with_lags
from riskmart.sources.workspace import create_small_df


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_running_totals_across_block_and_span_boundaries(spark, either_plan):
    rng = random.Random(1)
    boundary_ids = [
        boundary + offset
        for boundary in (0, 2**16, 2**40, -(2**40))
        for offset in range(-3, 4)
    ]
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *boundary_ids,
            *(rng.randrange(-(2**42), 2**42) for _ in range(300)),
        }
    )
    rows = [
        (row_id, rng.choice(["a", "", None]), rng.randrange(-3, 9)) for row_id in ids
    ]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "id bigint, team string, points int"
    )

    result = sorted(
        order_by_id(df, "id", ["team"])
        .running_totals({"total": 10}, place="1", total="points")
        .collect()
    )

    for team in ("a", "", None):
        points = [row[2] for row in rows if row[1] == team]
        assert [row.place for row in result if row.team == team] == list(
            range(1, len(points) + 1)
        )
        assert [row.total for row in result if row.team == team] == list(
            accumulate(points, initial=10)
        )[1:]


def test_order_by_value_ranks_rows_within_groups(spark, either_plan):
    rng = random.Random(2)
    rows = [(rng.choice("aaab"), rng.random()) for _ in range(500)]
    df = create_small_df(spark, rows, "team string, score double")

    ranked = (
        order_by_value(df, [df.score.desc()], ["team"]).row_numbers("place").collect()
    )

    assert len(ranked) == len(rows)
    assert all(
        row.place
        == sum(team == row.team and score >= row.score for team, score in rows)
        for row in ranked
    )


def test_lags_across_chunk_boundaries(spark):
    numbered_df = spark.range(1, 140_001).selectExpr("id AS row_no", "id * 3 AS total")

    result_df = with_lags(numbered_df, [], earlier=("total", 500))

    assert tuple(
        result_df.selectExpr(
            "count(*)", "bool_and(earlier = 3 * greatest(row_no - 500, 0))"
        ).first()
    ) == (
        140_000,
        True,
    )


def test_medians_are_exact(spark, either_plan):
    rng = random.Random(3)
    groups = {
        "single": [7.0],
        "pair": [1.0, 2.0],
        "two values": [0.0] * 3000 + [1e9] * 3000,
        "mostly tied": [5.0] * 900 + [rng.uniform(0, 9) for _ in range(100)],
        "large even": [rng.lognormvariate(9, 2) for _ in range(30_000)],
        None: [rng.random() for _ in range(10_001)],
    }
    rows = [
        (name, value, row_id)
        for name, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    df = create_small_df(spark, rows, "name string, amount double, id int")

    result = exact_medians(df, ["name"], "amount", row_id="id").collect()

    assert dict(result) == {name: median(values) for name, values in groups.items()}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS account"
    )
    accounts_df = spark.range(2000).selectExpr("id AS account", "-id AS balance")

    joined_df = salted_join(skewed_df, accounts_df, "account", how, row_id="id")

    assert (
        joined_df.orderBy("id").collect()
        == skewed_df.join(accounts_df, "account", how).orderBy("id").collect()
    )


def test_salted_join_balances_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(40_000).selectExpr("id", "IF(id % 2 = 0, 7, id) AS account")
    accounts_df = spark.range(40_000).selectExpr("id AS account")

    joined_df = salted_join(skewed_df, accounts_df, "account", "inner", row_id="id")

    partition_sizes = dict(
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(partition_sizes.values()) < 1.2 * 40_000 / 8


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))
