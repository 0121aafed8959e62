"""End-to-end tests for the CLI commands."""

import json

import pytest

from riskmart.cli import main
from riskmart.plans.inputs import read_feed
from riskmart.sources.extracts import write_extract
from riskmart.sources.warehouse import Warehouse
from tests.support.awkward import CSV_UPLOADS
from tests.support.tables import transaction, read_valid_feed_rows, write_rows


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args: object, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return invoke_cli


def test_load_train_and_monitor_end_to_end(spark, run, tiny_dir, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    valid_count = len(read_valid_feed_rows(tiny_dir))
    write_extract(read_feed(spark, tiny_dir), str(tmp_path / "extract"))
    (tmp_path / "upload.csv").write_text("\n".join(CSV_UPLOADS["plain.csv"]))
    write_rows(
        tmp_path / "inbox" / "1.parquet", "tx_feed", [transaction(1, is_fraud=1)]
    )

    assert (
        json.loads(run("bulk-load", tmp_path / "extract", warehouse_dir))["loaded_rows"]
        == valid_count
    )
    merge_result = json.loads(run("merge", tmp_path / "extract", warehouse_dir))
    assert (merge_result["loaded_rows"], merge_result["already_present"]) == (
        0,
        valid_count,
    )
    run_id = json.loads(
        run("train", warehouse_dir, "--max-depth", 3, "--criterion", "entropy")
    )["run_id"]
    assert json.loads(run("restore", warehouse_dir)) == {
        "action": "restored",
        "model_version": run_id,
    }
    assert json.loads(run("model-card", warehouse_dir))["model_version"] == run_id
    assert "loaded" in run("import-csv", tmp_path / "upload.csv", warehouse_dir)
    cursors = json.loads(run("alerts", warehouse_dir))["cursors"]
    run("monitor", tmp_path / "inbox", warehouse_dir, "--steps", "facts", "--drain")

    (item,) = json.loads(run("alerts", warehouse_dir, "--after", *cursors.values()))[
        "items"
    ]
    assert (item["item_id"], item["is_fraud_actual"]) == (valid_count + 4, 1)
    assert (
        Warehouse(spark, warehouse_dir)
        .table("fact_transactions")
        .filter(f"model_version = '{run_id}'")
        .count()
        == 4
    )
    assert run("table", warehouse_dir, "rejected_lines").count("malformed") == 4
    run("raise-alerts", warehouse_dir, "--drain")
    assert (
        Warehouse(spark, warehouse_dir)
        .table("alerts")
        .filter(f"alert_id = 'confirmed-{valid_count + 4}'")
        .count()
        == 1
    )


def test_large_export_is_not_truncated(run, tiny_dir, tmp_path):
    run("recent", tiny_dir, "--limit", 500, "--export", tmp_path / "list")

    (csv_file,) = (tmp_path / "list").glob("*.csv")
    assert len(csv_file.read_text().splitlines()) == 1 + 500


def test_bulk_load_supports_upload_layout(run, tmp_path):
    for name in ("plain.csv", "lacking.csv"):
        (tmp_path / name).write_text("\n".join(CSV_UPLOADS[name]))

    stderr = run(
        "bulk-load",
        tmp_path / "lacking.csv",
        tmp_path / "warehouse",
        "--layout",
        "upload",
        status=1,
    )
    totals = run(
        "bulk-load",
        tmp_path / "plain.csv",
        tmp_path / "warehouse",
        "--layout",
        "upload",
    )

    assert "lacks the required columns type," in stderr
    assert json.loads(totals) == {"loaded_rows": 3, "rejected_rows": 11}


@pytest.mark.parametrize(
    ("command", "heading"),
    [
        ("rollup {} --by MONTH --no-night --types DEBIT CASH_IN", "month_number"),
        ("drilldown {} DAY 3 --to-step 60", "hour_of_day"),
        ("slice {} --dimension risk_tier --value HIGH --by WEEK", "week_number"),
        ("dice {} --fraud-only", "TRANSFER"),
        ("pivot {} --columns period_of_day --measure fraud_count", "afternoon"),
        ("period {} last 2 WEEK", "is_partial"),
        ("compare-drift {} 1 --window 50", "before_confirmed"),
        ("explain-drift {} 1 --min-confidence 0.2", "post_lift"),
        ("recent {} --limit 3 --flagged-only", "→"),
        ("search {} debit", "DEBIT"),
        ("query quality_checks {}", "duplicate_tx_id"),
        ("queries", "stream_ingest"),
    ],
)
def test_reports_are_printed(run, tiny_dir, command, heading):
    assert heading in run(*(arg.format(tiny_dir) for arg in command.split()))


@pytest.mark.parametrize(
    "command",
    [
        "train {} --max-depth 9",
        "cluster {} -k 1",
        "rules {} --min-lift 0.5",
        "period {} last 31 DAY",
        "rollup {}",
    ],
)
def test_errors_print_message_and_exit_nonzero(run, tmp_path, command):
    assert run(*(arg.format(tmp_path) for arg in command.split()), status=1).startswith(
        "riskmart: "
    )
