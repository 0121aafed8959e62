"""Physical plans keep the scan, join and pushdown properties needed to scale to a large warehouse."""

import re

import pytest

from riskmart.plans.catalog import named_queries

SINGLE_SCAN_REPORTS = [
    "rollup_time_levels",
    "drilldown_to_days",
    "cube_week_type",
    "cube_time_type_amount",
    "preset_reports",
    "olap_request_batch",
    "overview_snapshot",
    "activity_heatmap",
    "totals_reconciliation",
    "foreign_key_orphans",
    "dataset_profile",
    "association_rules",
    "drift_comparison",
    "drift_rule_diff",
    "saved_tree_backtest",
]


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(name: str) -> str:
        named_queries()[name](spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_fact_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if "Location:" in node and "fact_transactions" in node
    ]


@pytest.mark.parametrize("name", SINGLE_SCAN_REPORTS)
def test_reports_scan_fact_table_once_and_use_equi_joins(plan_of, name):
    plan = plan_of(name)

    assert len(find_fact_scans(plan)) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = find_fact_scans(plan_of("rollup_filtered"))

    assert (
        "GreaterThanOrEqual(step_number,350)" in scan
        and "EqualTo(is_fraud_actual,1)" in scan
    )
    assert (
        "struct<time_key:bigint,type_key:bigint,amount:double,is_fraud_actual:int,step_number:int>"
        in scan
    )


def test_rolling_metrics_avoid_single_partition_and_broadcast_on_large_tables(
    plan_of, as_if_large
):
    assert not re.search("SinglePartition|Broadcast", plan_of("rolling_accuracy_f1"))


@pytest.mark.parametrize(
    ("name", "predicates"),
    [
        (
            "drilldown_to_days",
            ["LessThanOrEqual(step_number,720)", "LessThanOrEqual(time_key,504)"],
        ),
        (
            "drilldown_to_hours",
            ["GreaterThanOrEqual(time_key,337)", "LessThanOrEqual(time_key,360)"],
        ),
        ("slice_by_type", ["EqualTo(type_key,3)"]),
        ("pivot_fraud_week_weekday", ["EqualTo(type_key,3)"]),
        ("dice_night_fraud", ["In(type_key, [2,3])"]),
        (
            "drift_comparison",
            ["GreaterThanOrEqual(step_number,", "LessThanOrEqual(step_number,"],
        ),
        (
            "strongest_type_change",
            ["GreaterThanOrEqual(step_number,", "LessThanOrEqual(step_number,"],
        ),
        (
            "drift_rule_diff",
            ["GreaterThanOrEqual(step_number,", "LessThanOrEqual(step_number,"],
        ),
    ],
)
def test_dimension_and_event_filters_are_pushed_down_to_fact_scan(
    plan_of, name, predicates
):
    (scan,) = find_fact_scans(plan_of(name))

    assert [predicate for predicate in predicates if predicate not in scan] == []


@pytest.mark.parametrize("name", ["slice_by_origin_account", "totals_reconciliation"])
def test_large_account_join_uses_one_fact_scan_and_one_shuffle_per_side(
    plan_of, as_if_large, monkeypatch, name
):
    for module in ("joins", "star"):
        monkeypatch.setattr(
            f"riskmart.operators.{module}.fits_broadcast",
            lambda df: "acc" not in df.columns[0],
        )
    monkeypatch.delattr("riskmart.operators.joins.frequent_keys")

    plan = plan_of(name)

    assert len(find_fact_scans(plan)) == 1 and "SortMergeJoin" in plan
    assert (
        len(re.findall(r"hashpartitioning\((\w*acc_key|_groupingexpression)", plan))
        == 2
    )
