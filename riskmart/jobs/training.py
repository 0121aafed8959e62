"""Train, save and restore the decision tree used for fraud detection."""

import json
from dataclasses import asdict
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskmart.domain import InsufficientDataError
from riskmart.jobs.runs import (
    CLASSIFICATION,
    MiningInput,
    log_run,
    new_run_id,
    get_latest_run,
)
from riskmart.operators.evaluation import SCORES, with_metrics
from riskmart.operators.splitting import SplitSubset, TimeSplit, split_by_time
from riskmart.operators.training import (
    ConfusionMatrix,
    FittedTree,
    TreeSettings,
    fit_tree,
)
from riskmart.operators.trees import Tree
from riskmart.sources.files import Location
from riskmart.sources.warehouse import Load, Warehouse
from riskmart.sources.workspace import create_small_df


class TrainingRun(NamedTuple):
    fitted: FittedTree
    split: TimeSplit
    evaluations: DataFrame
    report: dict


class ModelStartupResult(NamedTuple):
    """The action taken at startup ('restored', 'trained' or 'none') and the resulting tree."""

    action: str
    tree: Tree | None


def train(
    warehouse: Warehouse,
    settings: TreeSettings | None = None,
    model_folder: str | None = None,
) -> TrainingRun:
    """Train and evaluate on a chronological split, then save the model, test predictions and report together.

    The new tree becomes the active model; existing facts are not rescored. Raises ``InsufficientDataError``
    without saving anything if the warehouse has too little data to train a model.
    """
    with warehouse.load() as load:
        return _train(load, settings or TreeSettings(), model_folder)


def train_once(
    warehouse: Warehouse, idempotency_key: str, settings: TreeSettings | None = None
) -> dict | None:
    """Train at most once per ``idempotency_key`` and return the run's report.

    Returns None if there was insufficient data; that attempt is not retried for the same key.
    """
    note_key = f"training/{idempotency_key}"
    with warehouse.load() as load:
        if warehouse.note(note_key) is None:
            try:
                load.notes[note_key] = {
                    "run_id": _train(load, settings or TreeSettings(), None).report[
                        "run_id"
                    ]
                }
            except InsufficientDataError:
                load.notes[note_key] = {"run_id": None}
    run = (
        warehouse.table_or_empty("mining_runs")
        .filter(col("run_id") == warehouse.note(note_key)["run_id"])
        .first()
    )
    return json.loads(run.report_json) if run else None


def restore_or_train(
    warehouse: Warehouse, model_folder: str | None = None
) -> ModelStartupResult:
    """Restore the saved model if it is readable and belongs to the latest run; otherwise train a new one."""
    warehouse.refresh()
    latest_run = get_latest_run(warehouse)
    if latest_run and (
        tree := _read_model(
            _model_path(warehouse, model_folder, latest_run.run_id), latest_run.run_id
        )
    ):
        return ModelStartupResult("restored", tree)
    try:
        return ModelStartupResult(
            "trained", train(warehouse, model_folder=model_folder).fitted.tree
        )
    except InsufficientDataError:
        return ModelStartupResult("none", None)


def _train(load: Load, settings: TreeSettings, model_folder: str | None) -> TrainingRun:
    warehouse = load.warehouse
    mining_input = MiningInput.of(warehouse)
    split = split_by_time(mining_input.rows, settings.test_fraction)
    fitted = fit_tree(split, settings, new_run_id("cart"))
    tree = fitted.tree

    test_predictions = split.test_rows().selectExpr(
        f"'{tree.version}' AS run_id",
        "tx_id",
        "is_fraud_actual AS actual",
        f"{tree.prediction()} AS predicted",
        f"{tree.score()} AS score",
    )
    evaluations = load.append("fact_model_evaluations", test_predictions)
    model = {"version": tree.version, "tree": tree.saved_form()}
    _model_path(warehouse, model_folder, tree.version).publish_text(json.dumps(model))
    results = {"settings": asdict(settings), "quality": mining_input.quality()}
    results |= _describe_model(fitted, split, settings.criterion) | _evaluate_model(
        warehouse.spark, fitted, split
    )
    return TrainingRun(
        fitted, split, evaluations, log_run(load, tree.version, CLASSIFICATION, results)
    )


def _model_path(
    warehouse: Warehouse, model_folder: str | None, version: str
) -> Location:
    folder = (
        Location(warehouse.spark, model_folder)
        if model_folder
        else warehouse.folder / "_models"
    )
    return folder / f"{quote(version, safe='')}.json"


def _read_model(path: Location, version: str) -> Tree | None:
    try:
        text = path.read_text()
        return (
            Tree.from_report(version, text)
            if json.loads(text)["version"] == version
            else None
        )
    except (Py4JJavaError, ValueError, TypeError, KeyError):
        return None


def _describe_model(fitted: FittedTree, split: TimeSplit, criterion: str) -> dict:
    def describe_subset(name: str, subset: SplitSubset) -> dict:
        stats = {
            "rows": subset.counts.rows,
            "fraud": subset.counts.fraud,
            "start": subset.first_step,
            "end": subset.last_step,
        }
        return {f"{name}_{stat}": value for stat, value in stats.items()}

    def describe_node(node_id: int) -> dict:
        return {
            "samples": fitted.train.counts[node_id].rows,
            "impurity": fitted.train.impurity(node_id, criterion),
        }

    return {
        "split": {"cutoff_step": split.cutoff_step}
        | describe_subset("train", split.train)
        | describe_subset("test", split.test),
        "tree": fitted.tree.saved_form(describe_node),
        "tree_text": fitted.tree.outline(),
        "importances": {
            feature: importance
            for feature, _, _, importance in fitted.train.importances(criterion)
        },
    }


def _evaluate_model(spark: SparkSession, fitted: FittedTree, split: TimeSplit) -> dict:
    matrices = {
        "train": fitted.confusion(fitted.train),
        "test": fitted.confusion(fitted.test),
        "never_flag": ConfusionMatrix(
            tn=split.test.counts.honest, fp=0, fn=split.test.counts.fraud, tp=0
        ),
    }
    confusion_df = create_small_df(
        spark,
        [(name, *matrix) for name, matrix in matrices.items()],
        "name string, tn bigint, fp bigint, fn bigint, tp bigint",
    )
    metrics = {row["name"]: row for row in with_metrics(confusion_df).collect()}
    curve = fitted.test_curve()
    recalls = [0.0] + [point["recall"] for point in curve]
    average_precision = sum(
        point["precision"] * (point["recall"] - prev_recall)
        for point, prev_recall in zip(curve, recalls)
    )
    return {
        "metrics": {
            name: {
                key: row[key] for key in (*ConfusionMatrix._fields, "accuracy", *SCORES)
            }
            for name, row in metrics.items()
        },
        "precision_recall": curve,
        "average_precision": average_precision if curve else None,
        "warnings": [
            warning for warning in metrics["test"].warnings.split(",") if warning
        ],
    }
