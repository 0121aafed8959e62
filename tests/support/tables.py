"""Build small tables, query them with DuckDB, and compare results."""

import json
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskmart.domain import STANDARD_TYPES
from riskmart.plans.catalog import expected_sql
from riskmart.sources.schemas import INPUT_TABLES, WAREHOUSE_TABLES

TABLES = WAREHOUSE_TABLES | INPUT_TABLES
TRANSACTION_TYPE_ROWS = [tx_type._asdict() for tx_type in STANDARD_TYPES]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing columns are null."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, TABLES[table].split(", "))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all tables to ``folder`` and return its path. Tables not given in ``rows`` are empty."""
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def query_expected_rows(folder: str, query_name: str) -> list[dict]:
    """Run a named query's reference SQL and return the rows sorted by the first column."""
    return run_sql(
        folder, f"SELECT * FROM ({expected_sql()[query_name]}) ORDER BY 1"
    ).to_pylist()


def collect_sorted_rows(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, sorted by the first column."""
    table = df.toArrow()
    return table.sort_by(table.column_names[0]).to_pylist()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can differ.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def transaction(seq_no: int, **values) -> dict:
    """Build a valid feed row, applying ``values`` as column overrides."""
    return {
        "seq_no": seq_no,
        "step": 42,
        "tx_type": "TRANSFER",
        "amount": 100.0,
        "name_orig": "C1",
        "old_balance_orig": 100.0,
        "new_balance_orig": 0.0,
        "name_dest": "M1",
        "old_balance_dest": 0.0,
        "new_balance_dest": 100.0,
        "is_fraud": 0,
    } | values


def make_fact_row(tx_id: int, step: int | None = 42, **values) -> dict:
    """Build a fact row whose signature matches the default ``transaction`` row, applying ``values`` as overrides."""
    return {
        "tx_id": tx_id,
        "time_key": step,
        "step_number": step,
        "type_key": 2,
        "amount": 100.0,
        "orig_balance_delta": -100.0,
        "dest_balance_delta": 100.0,
        "is_fraud_actual": 0,
    } | values


def make_classification_run(
    run_id: str, tree_spec, created_at: datetime = datetime(2025, 1, 1)
) -> dict:
    """Build a classification run row. ``tree_spec`` is a leaf score or ``(feature, threshold, left, right)``."""
    node_ids = count()

    def build_node(node_spec) -> dict:
        if not isinstance(node_spec, tuple):
            return {
                "id": next(node_ids),
                "leaf": True,
                "prediction": int(node_spec > 0.5),
                "score": node_spec,
            }
        feature, threshold, left, right = node_spec
        split_node = {
            "id": next(node_ids),
            "leaf": False,
            "feature": feature,
            "threshold": threshold,
        }
        return split_node | {"left": build_node(left), "right": build_node(right)}

    report_json = json.dumps({"tree": build_node(tree_spec)})
    return {
        "run_id": run_id,
        "kind": "classification",
        "created_at": created_at,
        "report_json": report_json,
    }


def read_classification_runs(folder: str) -> list[dict]:
    """Return the classification runs, oldest first."""
    runs = (
        run
        for run in read_rows(folder, "mining_runs")
        if run["kind"] == "classification"
    )
    return sorted(runs, key=lambda run: (run["created_at"], run["run_id"]))


def read_active_tree(folder: str) -> dict:
    return json.loads(read_classification_runs(folder)[-1]["report_json"])["tree"]


def read_valid_feed_rows(folder: str) -> list[dict]:
    """Return the valid feed rows in arrival order (by ``seq_no``)."""
    rows_by_seq_no = {row["seq_no"]: row for row in read_rows(folder, "tx_feed")}
    return [
        rows_by_seq_no[result["seq_no"]]
        for result in query_expected_rows(folder, "feed_validation")
        if result["is_valid"]
    ]
