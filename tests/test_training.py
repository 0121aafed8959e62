"""Decision trees are trained without temporal leakage, approximate an exhaustive search, and are saved in full."""

import json
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from riskmart.domain import InsufficientDataError
from riskmart.jobs import runs, training
from riskmart.operators.evaluation import precision_recall, run_metrics
from riskmart.operators.mining_rows import mark_sample
from riskmart.operators.training import TreeSettings
from riskmart.operators.trees import Leaf, Tree
from riskmart.plans import models
from riskmart.sources.warehouse import Warehouse
from tests.conftest import get_test_data_dir
from tests.support.tables import (
    TRANSACTION_TYPE_ROWS,
    query_expected_rows,
    make_fact_row,
    make_classification_run,
    write_tables,
)


def test_sibling_leaves_with_same_prediction_keep_distinct_scores(spark, tmp_path):
    frauds_per_ten_rows = {1.0: 0, 2.0: 1, 3.0: 9}
    rows = [
        (amount, step, int(step % 10 < n))
        for amount, n in frauds_per_ten_rows.items()
        for step in range(1, 41)
    ]
    facts = [
        make_fact_row(n, step, amount=amount, is_fraud_actual=label)
        for n, (amount, step, label) in enumerate(rows)
    ]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            fact_transactions=facts,
            dim_transaction_type=TRANSACTION_TYPE_ROWS,
        ),
    )

    leaves = training.train(
        warehouse, TreeSettings(criterion="entropy")
    ).fitted.tree.leaves()

    assert [leaf.score for leaf in leaves] == pytest.approx([0, 2 / 11, 18 / 19])


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    def train_with_test_label(test_label: int) -> dict:
        facts = [
            make_fact_row(
                n,
                n // 10 + 1,
                amount=float(n % 10),
                is_fraud_actual=int(n % 10 > 6) if n < 60 else test_label,
            )
            for n in range(80)
        ]
        data_dir = write_tables(
            tmp_path / str(test_label),
            fact_transactions=facts,
            dim_transaction_type=TRANSACTION_TYPE_ROWS,
        )
        return training.train(Warehouse(spark, data_dir)).report

    legit_report = train_with_test_label(0)
    fraud_report = train_with_test_label(1)

    assert (
        legit_report["tree"] == fraud_report["tree"]
        and legit_report["tree"]["threshold"] == 6.5
    )
    assert (legit_report["warnings"], legit_report["average_precision"]) == (
        ["few_frauds", "no_frauds"],
        None,
    )


def test_constant_features_produce_single_leaf(spark, tmp_path):
    facts = [
        make_fact_row(n, n + 1, is_fraud_actual=int(n % 5 == 0)) for n in range(60)
    ]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            fact_transactions=facts,
            dim_transaction_type=TRANSACTION_TYPE_ROWS,
        ),
    )

    assert training.train(warehouse).fitted.tree.root == Leaf(
        id=0, prediction=0, score=0.5
    )


@pytest.mark.parametrize(
    ("rows", "steps", "first_fraud"), [(39, 10, 0), (60, 3, 0), (60, 10, 55)]
)
def test_training_rejects_insufficient_data_and_saves_nothing(
    spark, tmp_path, rows, steps, first_fraud
):
    facts = [
        make_fact_row(
            n,
            n * steps // rows + 1,
            amount=float(n),
            is_fraud_actual=int(n >= first_fraud and n % 2),
        )
        for n in range(rows)
    ]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            fact_transactions=facts,
            dim_transaction_type=TRANSACTION_TYPE_ROWS,
        ),
    )

    with pytest.raises(InsufficientDataError):
        training.train(warehouse)

    assert (
        runs.get_latest_run(warehouse) is None and not (tmp_path / "_models").exists()
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"max_depth": 1},
        {"max_depth": 9},
        {"min_samples_leaf": 51},
        {"test_fraction": 0.5},
        {"criterion": "Gini"},
    ],
)
def test_invalid_tree_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        TreeSettings(**settings)


def test_restore_or_train_restores_only_readable_model_from_latest_run(
    warehouse, tmp_path
):
    model_dir = tmp_path / "models"
    first_result = training.restore_or_train(warehouse, str(model_dir))
    run_count = warehouse.table("mining_runs").count()
    assert first_result.action == "trained"
    assert training.restore_or_train(warehouse, str(model_dir)) == (
        "restored",
        first_result.tree,
    )
    assert warehouse.table("mining_runs").count() == run_count

    # Deliberately corrupt the saved model.
    (model_dir / f"{first_result.tree.version}.json").write_text('{"version": ')
    assert training.restore_or_train(warehouse, str(model_dir)).action == "trained"

    training.train(warehouse, model_folder=str(tmp_path / "elsewhere"))
    assert training.restore_or_train(warehouse, str(model_dir)).action == "trained"


def test_trained_and_restored_models_produce_same_scores(spark, awkward_dir):
    rows = models.model_restore_or_train(spark, awkward_dir).collect()

    assert len(rows) == len(query_expected_rows(awkward_dir, "batch_scoring"))
    assert {row[1:4] for row in rows} == {("trained", "restored", True)}
    assert all(
        row.first_score == row.second_score and row.predicted == (row.first_score > 0.5)
        for row in rows
    )


def test_new_run_is_latest_even_if_stored_runs_have_future_timestamps(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            mining_runs=[make_classification_run("z", 0.1, datetime(2999, 1, 1))],
        ),
    )
    runs.activate(warehouse, "z")

    with warehouse.load() as load:
        runs.log_run(
            load,
            "a",
            runs.CLASSIFICATION,
            json.loads(make_classification_run("a", 0.9)["report_json"]),
        )

    assert runs.get_active_tree(warehouse).version == "a"
    with pytest.raises(ValueError):
        runs.activate(warehouse, "unknown")


def test_backtest_handles_many_trees_and_full_tree_at_max_depth(spark, tmp_path):
    def build_balanced_tree(low: int, high: int):
        mid = (low + high) // 2
        return (
            float(low % 2)
            if low == high
            else (
                "amount",
                mid,
                build_balanced_tree(low, mid),
                build_balanced_tree(mid + 1, high),
            )
        )

    stump_runs = [
        make_classification_run(f"above {threshold}", ("amount", threshold, 0.0, 1.0))
        for threshold in range(20)
    ]
    facts = [
        make_fact_row(n, amount=float(n), is_fraud_actual=n % 2) for n in range(256)
    ]
    saved_runs = [
        make_classification_run("full", build_balanced_tree(0, 255)),
        *stump_runs,
    ]
    data_dir = write_tables(
        tmp_path,
        fact_transactions=facts,
        dim_transaction_type=TRANSACTION_TYPE_ROWS,
        mining_runs=saved_runs,
    )

    tp_fp_by_run = {
        row.run_id: (row.tp, row.fp)
        for row in models.saved_tree_backtest(spark, data_dir).collect()
    }

    assert tp_fp_by_run.pop("full") == (128, 0)
    assert {run_id: sum(counts) for run_id, counts in tp_fp_by_run.items()} == {
        f"above {n}": 255 - n for n in range(20)
    }


# Synthetic reports, each invalid in a different way.
@pytest.mark.parametrize(
    "report",
    [
        None,
        "",
        "[]",
        '{"tree": null}',
        '{"tree": {"id": 0, "leaf": true, "prediction": 2, "score": 0.5}}',
        '{"tree": {"id": 0, "leaf": true, "prediction": 1, "score": "high"}}',
        make_classification_run("x", ("step", 1.0, 0.1, 0.9))["report_json"],
        make_classification_run("x", ("amount", float("nan"), 0.1, 0.9))["report_json"],
    ],
)
def test_from_report_returns_none_for_invalid_reports(report):
    assert Tree.from_report("x", report) is None


def test_sample_preserves_distribution_of_mining_rows(spark):
    rows = models.mining_sample(spark, get_test_data_dir("sf0.1")).selectExpr(
        "*", "(step_number - 1) div 168 AS week"
    )
    rows = rows.toArrow().to_pandas()

    assert rows.in_sample.sum() == 20_000 < len(rows) / 5
    for column in ("type_name", "is_fraud_actual", "week"):
        sampled, overall = (
            pdf[column].value_counts(normalize=True)
            for pdf in (rows[rows.in_sample], rows)
        )
        assert sampled.sub(overall, fill_value=0).abs().max() < 0.02


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000).toDF("tx_id")

    samples = [
        {row.tx_id for row in mark_sample(input_df, 5000).where("in_sample").collect()}
        for input_df in (df, df.repartition(3))
    ]

    assert samples[0] == samples[1] and len(samples[0]) == 5000
    assert all(
        abs(size - 1000) < 100
        for size in Counter(tx_id // 10_000 for tx_id in samples[0]).values()
    )
