"""Queries for the fraud decision tree: data preparation, training, scoring and evaluation."""

from contextlib import suppress
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from riskmart.domain import InsufficientDataError
from riskmart.functions.impurity import IMPURITIES
from riskmart.jobs import training
from riskmart.jobs.model_card import build_model_card
from riskmart.jobs.retraining import merge_and_retrain
from riskmart.jobs.runs import MiningInput, get_active_tree, iter_saved_trees
from riskmart.operators import evaluation, scenario, tree_audit
from riskmart.operators.mining_rows import IS_LABELLED, encode, mark_sample
from riskmart.operators.rolling import IS_ERROR
from riskmart.operators.splitting import TimeSplit, split_by_time
from riskmart.operators.thresholds import find_best_thresholds
from riskmart.operators.training import TreeSettings, fit_tree
from riskmart.operators.trees import score
from riskmart.operators.validation import with_feed_names
from riskmart.plans.inputs import read_feed, read_valid_feed, branch_warehouse
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import materialize, new_folder, create_small_df
from riskmart.views import read_mining_rows

_SAMPLE_ROWS = 20_000


def _load_time_split(spark: SparkSession, data_dir: str) -> TimeSplit:
    return split_by_time(MiningInput.of(Warehouse(spark, data_dir)).rows)


def _load_labelled_rows(warehouse: Warehouse) -> DataFrame:
    return read_mining_rows(warehouse).filter(IS_LABELLED)


def mining_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts usable for mining, deduplicated by signature, with occurrence counts."""
    return read_mining_rows(Warehouse(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight model features for each mining row."""
    return encode(mining_frame(spark, data_dir))


def mining_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mining rows, flagging a reproducible random sample of 20,000."""
    mining_df = mining_frame(spark, data_dir).select(
        "tx_id", "step_number", "type_name", "is_fraud_actual"
    )
    return mark_sample(materialize(mining_df), _SAMPLE_ROWS)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows chronologically into train and test sets, with balanced class weights."""
    split_df = _load_time_split(spark, data_dir).rows()
    return split_df.select(
        "tx_id", "step_number", "is_fraud_actual", "cutoff_step", "side", "class_weight"
    )


def best_first_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's best split threshold under the Gini and entropy criteria."""
    return find_best_thresholds(_load_time_split(spark, data_dir))


def tree_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the default tree, and return its test predictions (empty if data is insufficient)."""
    warehouse = branch_warehouse(spark, data_dir)
    try:
        evaluations = training.train(warehouse).evaluations
    except InsufficientDataError:
        evaluations = warehouse.table_or_empty("fact_model_evaluations").limit(0)
    return evaluations.select("tx_id", "actual", "score", "predicted")


def trained_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an entropy tree of max depth 6 and return its nodes for auditing (empty if data is insufficient)."""
    settings = TreeSettings(max_depth=6, criterion="entropy")
    rows = []
    with suppress(InsufficientDataError):
        rows = fit_tree(_load_time_split(spark, data_dir), settings).node_rows(
            settings.criterion
        )
    return create_small_df(
        spark,
        rows,
        "node_id int, node_depth int, feature string, threshold double, left_id int, right_id int, "
        "samples bigint, fraud_rows bigint, impurity double, prediction int",
    )


def tree_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both criteria at max depths 2, 4 and 8 on one train/test split (empty if data is insufficient)."""
    split = _load_time_split(spark, data_dir)
    split_counts = (
        split.train.counts.rows,
        split.test.counts.rows,
        split.test.counts.fraud,
    )
    rows = []
    with suppress(InsufficientDataError):
        for criterion, depth in product(IMPURITIES, (2, 4, 8)):
            fitted = fit_tree(split, TreeSettings(max_depth=depth, criterion=criterion))
            rows.append(
                (
                    criterion,
                    depth,
                    *split_counts,
                    len(fitted.tree.leaves()),
                    *fitted.confusion(fitted.test),
                )
            )
    return create_small_df(
        spark,
        rows,
        "criterion string, max_depth int, train_rows bigint, test_rows bigint, test_fraud bigint, "
        "leaves int, tn bigint, fp bigint, fn bigint, tp bigint",
    ).selectExpr("*", f"{evaluation.SCORES['f1']} AS f1")


def model_restore_or_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``restore_or_train`` twice on an initially empty model directory and score the feed with each result."""
    warehouse = branch_warehouse(spark, data_dir)
    model_dir = new_folder(spark, "models")
    first, second = (
        training.restore_or_train(Warehouse(spark, warehouse.folder), model_dir)
        for _ in range(2)
    )
    first_score, second_score = (
        result.tree.score() if result.tree else "NULL" for result in (first, second)
    )
    same_version = (
        first.tree.version == second.tree.version
        if first.tree and second.tree
        else "NULL"
    )
    return (
        read_valid_feed(spark, data_dir)
        .selectExpr(
            "seq_no",
            f"'{first.action}' AS first_action",
            f"'{second.action}' AS second_action",
            f"boolean({same_version}) AS same_version",
            f"double({first_score}) AS first_score",
            f"double({second_score}) AS second_score",
        )
        .selectExpr("*", "int(first_score > 0.5) AS predicted")
    )


def import_then_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, retrain, and compare the old and new trees on one test set (empty if data is insufficient)."""
    rows = []
    with suppress(InsufficientDataError):
        rows.append(
            merge_and_retrain(
                branch_warehouse(spark, data_dir), read_feed(spark, data_dir), "tx_feed"
            )
        )
    return create_small_df(
        spark,
        rows,
        "loaded_rows bigint, cutoff_step int, train_rows bigint, test_rows bigint, test_fraud bigint, "
        "old_tp bigint, old_fp bigint, new_tp bigint, new_fp bigint",
    )


def active_model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model's version, holdout metrics and train/test split, before and after retraining."""
    warehouse = branch_warehouse(spark, data_dir)
    stored_card = build_model_card(warehouse).selectExpr("'stored' AS stage", "*")
    with suppress(InsufficientDataError):
        training.train(warehouse)
    return stored_card.union(
        build_model_card(warehouse).selectExpr("'retrained' AS stage", "*")
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid feed transactions with the active tree without loading them into the warehouse."""
    return score(
        read_valid_feed(spark, data_dir), get_active_tree(Warehouse(spark, data_dir))
    ).selectExpr(
        "seq_no",
        "model_version",
        "leaf_id",
        "is_fraud_pred AS prediction",
        "fraud_probability",
        f"{IS_ERROR} AS is_error",
    )


def saved_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of every saved tree, with counts of the current labelled mining rows that reach each."""
    warehouse = Warehouse(spark, data_dir)
    return tree_audit.audit_trees(
        tree_audit.node_table,
        _load_labelled_rows(warehouse),
        iter_saved_trees(warehouse),
    )


def saved_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active tree's feature importances on the current labelled data."""
    warehouse = Warehouse(spark, data_dir)
    return tree_audit.feature_importance(
        _load_labelled_rows(warehouse), get_active_tree(warehouse)
    )


def saved_tree_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every saved tree on the full labelled history, by week."""
    warehouse = Warehouse(spark, data_dir)
    return tree_audit.audit_trees(
        tree_audit.backtest, _load_labelled_rows(warehouse), iter_saved_trees(warehouse)
    )


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's confusion matrix, metrics, all-negative baseline and warnings."""
    return evaluation.run_metrics(
        Warehouse(spark, data_dir).table("fact_model_evaluations")
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training run's precision-recall curve and average precision."""
    return evaluation.precision_recall(
        Warehouse(spark, data_dir).table("fact_model_evaluations")
    )


def fraud_shift_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate concept drift in the feed by shifting fraud to smaller transfers from step 350 onward."""
    return with_feed_names(
        scenario.shift_fraud(read_valid_feed(spark, data_dir))
    ).select(
        "seq_no",
        "step",
        "is_injected",
        "tx_type",
        "amount",
        "old_balance_orig",
        "new_balance_orig",
        "is_fraud",
    )


def shift_scenario_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by week, the fraud that the active tree newly misses or detects under the simulated drift."""
    return scenario.shift_impact(
        read_valid_feed(spark, data_dir), get_active_tree(Warehouse(spark, data_dir))
    )
