"""Track training and mining runs, and select the active model for scoring new transactions."""

import json
from collections.abc import Callable, Iterator
from datetime import timedelta
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from riskmart.operators.mining_rows import build_mining_rows
from riskmart.operators.quality import mining_quality
from riskmart.operators.trees import Tree
from riskmart.sources.schemas import SCHEMAS
from riskmart.sources.warehouse import Load, Warehouse
from riskmart.sources.workspace import materialize, create_small_df
from riskmart.views import typed_facts

CLASSIFICATION = "classification"
_ACTIVATION_KEY = "model/activation"


class ActiveModel(NamedTuple):
    """The tree currently used for scoring, if any. ``token`` changes on every activation, even of the same tree."""

    tree: Tree | None
    token: str


class MiningInput(NamedTuple):
    """Typed facts from one warehouse snapshot, with their mining rows materialized for reuse."""

    typed_facts: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        facts = typed_facts(warehouse)
        rows = build_mining_rows(facts).drop("copies")
        return cls(facts, materialize(prepare(rows) if prepare else rows))

    def quality(self) -> dict:
        return mining_quality(self.typed_facts, self.rows).first().asDict()


def new_run_id(algorithm: str) -> str:
    return f"{algorithm}-{uuid4().hex[:10]}"


def _read_runs(warehouse: Warehouse, kind: str) -> DataFrame:
    return warehouse.table_or_empty("mining_runs").filter(col("kind") == kind)


def get_latest_run(warehouse: Warehouse, kind: str = CLASSIFICATION) -> Row | None:
    return (
        _read_runs(warehouse, kind)
        .orderBy(["created_at", "run_id"], ascending=False)
        .first()
    )


def get_earliest_run(warehouse: Warehouse, kind: str = CLASSIFICATION) -> Row | None:
    return _read_runs(warehouse, kind).orderBy("created_at", "run_id").first()


def iter_saved_trees(warehouse: Warehouse) -> Iterator[Tree]:
    """Iterate over the readable trees of all classification runs, fetching the run log one partition at a time."""
    reports = (
        _read_runs(warehouse, CLASSIFICATION)
        .select("run_id", "report_json")
        .toLocalIterator()
    )
    return (tree for report in reports if (tree := Tree.from_report(*report)))


def get_active_run(warehouse: Warehouse) -> Row | None:
    """Return the latest classification run, unless ``activate`` has since pinned another."""
    run_id = (warehouse.note(_ACTIVATION_KEY) or {}).get("run_id")
    if run_id is None:
        return get_latest_run(warehouse)
    return _read_runs(warehouse, CLASSIFICATION).filter(col("run_id") == run_id).first()


def get_active_model(warehouse: Warehouse) -> ActiveModel:
    token = (warehouse.note(_ACTIVATION_KEY) or {}).get("token", "")
    run = get_active_run(warehouse)
    if run is None:
        return ActiveModel(None, token)
    return ActiveModel(
        Tree.from_report(run.run_id, run.report_json), token + run.run_id
    )


def get_active_tree(warehouse: Warehouse) -> Tree | None:
    return get_active_model(warehouse).tree


def activate(warehouse: Warehouse, run_id: str | None) -> None:
    """Pin an earlier run's tree as the active model until the next training run. None reverts to the latest.

    Running streams pick up the change in their next micro-batch. Existing facts are not rescored.
    """
    with warehouse.load() as load:
        if (
            run_id is not None
            and _read_runs(warehouse, CLASSIFICATION)
            .filter(col("run_id") == run_id)
            .isEmpty()
        ):
            raise ValueError(f"There is no classification run {run_id}")
        load.notes[_ACTIVATION_KEY] = {"run_id": run_id, "token": uuid4().hex}


def log_run(load: Load, run_id: str, kind: str, results: dict) -> dict:
    """Log a run and return its report. The run is timestamped as the latest of its kind, even under clock skew."""
    latest = get_latest_run(load.warehouse, kind)
    created_at = (
        max(load.started_at, latest.created_at + timedelta(microseconds=1))
        if latest
        else load.started_at
    )
    report = {
        "run_id": run_id,
        "kind": kind,
        "created_at": created_at.isoformat(),
    } | results
    row = (run_id, kind, created_at, json.dumps(report))
    load.append(
        "mining_runs",
        create_small_df(load.warehouse.spark, [row], SCHEMAS["mining_runs"]),
    )
    if kind == CLASSIFICATION:
        load.notes[_ACTIVATION_KEY] = None
    return report
