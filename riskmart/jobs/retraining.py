"""Merge new data into the warehouse, retrain, and compare the new tree with the previous one."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from riskmart.jobs.imports import merge_extract
from riskmart.jobs.runs import get_active_tree
from riskmart.jobs.training import train
from riskmart.operators.evaluation import confusion_counts
from riskmart.operators.training import TreeSettings
from riskmart.operators.trees import score
from riskmart.sources.warehouse import Warehouse


class RetrainingResult(NamedTuple):
    """True and false positive counts for the old and new trees on the new tree's test set."""

    loaded_rows: int
    cutoff_step: int
    train_rows: int
    test_rows: int
    test_fraud: int
    old_tp: int
    old_fp: int
    new_tp: int
    new_fp: int


def merge_and_retrain(
    warehouse: Warehouse,
    feed: DataFrame,
    source_name: str,
    settings: TreeSettings | None = None,
) -> RetrainingResult:
    """Merge an extract, then retrain on both existing and new facts.

    The merge is committed before training begins. If the job stops in between, or training raises
    ``InsufficientDataError``, it is safe to rerun: deduplication by signature skips rows already loaded.
    """
    _, merge_result = merge_extract(warehouse, feed, source_name)
    old_tree = get_active_tree(warehouse)
    fitted, split, _, _ = train(warehouse, settings)

    count_exprs = confusion_counts("is_fraud_actual", "is_fraud_pred")
    old_tp, old_fp = (
        score(split.test_rows(), old_tree)
        .selectExpr(count_exprs["tp"], count_exprs["fp"])
        .first()
    )
    new_matrix = fitted.confusion(fitted.test)
    split_counts = (
        split.train.counts.rows,
        split.test.counts.rows,
        split.test.counts.fraud,
    )
    return RetrainingResult(
        merge_result.loaded_rows,
        split.cutoff_step,
        *split_counts,
        old_tp,
        old_fp,
        new_matrix.tp,
        new_matrix.fp
    )
