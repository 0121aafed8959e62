"""Loads commit atomically, and startup initializes missing warehouse tables and dimension rows."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskmart.domain import TYPE_NAMES
from riskmart.jobs.imports import append_batch
from riskmart.jobs.startup import compact, start_up
from riskmart.plans.health import warehouse_catalog
from riskmart.plans.inputs import read_feed
from riskmart.sources.schemas import WAREHOUSE_TABLES
from riskmart.sources.warehouse import WriteConflictError, Warehouse
from riskmart.sources.workspace import materialize, scratch_scope, shared_folder


def count(warehouse: Warehouse, table: str) -> int:
    """Return the table's row count as seen by a newly opened reader."""
    return Warehouse(warehouse.spark, warehouse.folder).table(table).count()


def test_interrupted_load_is_rolled_back(warehouse):
    initial_count = count(warehouse, "ingestion_runs")

    with pytest.raises(InterruptedError), warehouse.load() as load:
        load.append("ingestion_runs", warehouse.table("ingestion_runs"))
        load.notes["half done"] = True
        raise InterruptedError

    assert count(warehouse, "ingestion_runs") == initial_count
    assert warehouse.note("half done") is None


def test_reader_snapshots_and_branch_source_are_isolated_from_writes(
    spark, warehouse, tiny_dir
):
    initial_count = count(warehouse, "mining_runs")
    reader = Warehouse(spark, warehouse.folder)

    with warehouse.load() as load:
        load.append("mining_runs", warehouse.table("mining_runs"))

    assert reader.table("mining_runs").count() == initial_count
    reader.refresh()
    assert reader.table("mining_runs").count() == 2 * initial_count
    assert count(Warehouse(spark, tiny_dir), "mining_runs") == initial_count
    assert (
        count(Warehouse(spark, tiny_dir).branch(warehouse.folder), "mining_runs")
        == 2 * initial_count
    )


def test_concurrent_loads_succeed_only_on_different_tables(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.folder)
    mining_runs_df = warehouse.table("mining_runs")
    ingestion_runs_df = warehouse.table("ingestion_runs")

    with warehouse.load() as load:
        load.append("mining_runs", mining_runs_df)
        with concurrent_writer.load() as concurrent_load:
            concurrent_load.append("ingestion_runs", ingestion_runs_df)
    with pytest.raises(WriteConflictError), warehouse.load() as load:
        load.append("mining_runs", mining_runs_df)
        with concurrent_writer.load() as concurrent_load:
            concurrent_load.append("mining_runs", mining_runs_df)

    assert count(warehouse, "ingestion_runs") == 2 * ingestion_runs_df.count()
    assert count(warehouse, "mining_runs") == 3 * mining_runs_df.count()


def test_missing_warehouse_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path / "nowhere").table("fact_transactions")


def test_startup_initializes_empty_warehouse(spark, tmp_path):
    summary = {
        row.table_name: row.rows_after
        for row in start_up(Warehouse(spark, tmp_path)).collect()
    }

    assert summary == dict.fromkeys(WAREHOUSE_TABLES, 0) | {
        "dim_time": 744,
        "dim_transaction_type": 5,
    }
    catalog = warehouse_catalog(spark, str(tmp_path)).orderBy("column_no").collect()
    for table, schema in WAREHOUSE_TABLES.items():
        assert (
            ", ".join(
                f"{row.column_name} {row.data_type}"
                for row in catalog
                if row.table_name == table
            )
            == schema
        )
    last_row = Warehouse(spark, tmp_path).table("dim_time").filter("step = 744").first()
    assert (
        last_row.day_number,
        last_row.hour_of_day,
        last_row.period_of_day,
        last_row.is_night,
    ) == (31, 23, "Evening", True)


def test_startup_preserves_existing_keys_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir).branch(tmp_path)
    existing_types = set(warehouse.table("dim_transaction_type").collect())

    start_up(warehouse)
    rerun_summary = start_up(warehouse).collect()

    types = warehouse.table("dim_transaction_type").collect()
    assert existing_types < set(types) and {row.type_name for row in types} > set(
        TYPE_NAMES
    )
    assert len({row.type_key for row in types}) == len(types)
    assert {(row.rows_inserted, row.rows_corrected) for row in rerun_summary} == {
        (0, 0)
    }


def test_compaction_preserves_rows_and_lineage(spark, warehouse, tiny_dir):
    appended_rows = sorted(
        row
        for name in "ab"
        for row in append_batch(warehouse, read_feed(spark, tiny_dir), name).collect()
    )
    rows_before = sorted(
        warehouse.table("fact_transactions").select("tx_id", "step_number").collect()
    )

    assert compact(warehouse, small_bytes=1) == {}
    assert compact(warehouse) == {"fact_transactions": 2}

    assert len(warehouse.paths("fact_transactions")) == 2
    assert (
        sorted(
            warehouse.table("fact_transactions")
            .select("tx_id", "step_number")
            .collect()
        )
        == rows_before
    )
    assert sorted(warehouse.added("fact_transactions").collect()) == appended_rows


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
