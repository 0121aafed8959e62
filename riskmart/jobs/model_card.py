"""Model card for the active model, as shown in the overview."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskmart.jobs.runs import get_active_run
from riskmart.operators.evaluation import SCORES, precision_recall, run_metrics
from riskmart.operators.joins import combine_aggregates
from riskmart.operators.training import ConfusionMatrix
from riskmart.operators.trees import Tree
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import create_small_df

# Integer fields under "split" in a run report, mapped to their bit widths.
_SPLIT_FIELD_BITS = {
    "cutoff_step": 32,
    "train_rows": 64,
    "test_rows": 64,
    "train_fraud": 64,
    "test_fraud": 64,
    "train_start": 32,
    "train_end": 32,
    "test_start": 32,
    "test_end": 32,
}
_METRICS = (*ConfusionMatrix._fields, "accuracy", *SCORES)


def build_model_card(warehouse: Warehouse) -> DataFrame:
    """Return one row with the active tree's version, metrics on its saved test set, and train/test split details.

    Does not train or score. Values the run did not save are null; with no active tree, all values are null.
    """
    run = get_active_run(warehouse)
    tree = run and Tree.from_report(run.run_id, run.report_json)
    version, split = (
        (tree.version, json.loads(run.report_json).get("split"))
        if tree
        else (None, None)
    )

    def get_split_field(name: str, bits: int) -> int | None:
        value = split.get(name) if isinstance(split, dict) else None
        return value if type(value) is int and value.bit_length() < bits else None

    split_schema = ", ".join(
        f"{name} {'int' if bits == 32 else 'bigint'}"
        for name, bits in _SPLIT_FIELD_BITS.items()
    )
    row = (version, *(get_split_field(*entry) for entry in _SPLIT_FIELD_BITS.items()))
    evaluations = warehouse.table_or_empty("fact_model_evaluations").filter(
        col("run_id") == version
    )
    return combine_aggregates(
        create_small_df(
            warehouse.spark, [row], f"model_version string, {split_schema}"
        ),
        run_metrics(evaluations).select(*_METRICS),
        precision_recall(evaluations).select("average_precision"),
    ).select("model_version", *_METRICS, "average_precision", *_SPLIT_FIELD_BITS)
