"""Dashboard, health and drift queries match hand-calculated results on small datasets."""

from collections import Counter
from datetime import datetime

import pytest

from riskmart.plans.catalog import named_queries
from tests.support.tables import (
    TRANSACTION_TYPE_ROWS,
    make_fact_row,
    transaction,
    make_classification_run,
    write_tables,
)

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)
PAYMENT, TRANSFER, UNKNOWN_TYPE = 1, 2, 9


def make_scored_fact_row(
    tx_id: int,
    step: int | None,
    type_key: int,
    amount: float | None,
    label,
    prediction,
    **overrides,
) -> dict:
    scoring_fields = {
        "is_fraud_actual": label,
        "is_fraud_pred": prediction,
        "model_version": "v1",
    }
    foreign_keys = {"type_key": type_key, "orig_acc_key": 1, "dest_acc_key": 1}
    return (
        make_fact_row(
            tx_id,
            step,
            amount=amount,
            ingested_at=MONDAY,
            **foreign_keys,
            **scoring_fields,
        )
        | overrides
    )


@pytest.fixture(scope="module")
def six_facts(tmp_path_factory):
    facts = [
        make_scored_fact_row(1, 1, TRANSFER, 100.0, 1, 1),
        make_scored_fact_row(2, 1, TRANSFER, 100.0, 1, 0, orig_acc_key=77),
        make_scored_fact_row(3, 200, PAYMENT, 40.0, 0, 1, orig_balance_delta=40.01),
        make_scored_fact_row(4, 200, UNKNOWN_TYPE, 8.0, None, 1),
        make_scored_fact_row(5, 999, PAYMENT, -3.0, 0, 0, ingested_at=TUESDAY),
        make_scored_fact_row(
            7770, None, TRANSFER, None, 1, None, model_version=None, dest_acc_key=None
        ),
    ]
    time_rows = [
        {
            "time_key": 1,
            "step": 1,
            "day_number": 1,
            "week_number": 1,
            "period_of_day": "Night",
        },
        {
            "time_key": 200,
            "step": 200,
            "day_number": 9,
            "week_number": None,
            "period_of_day": "Morning",
        },
    ]
    evaluations = [(1, 1), (1, 1), (1, 1), (0, 1), (1, 0), (1, 0)]
    return write_tables(
        tmp_path_factory.mktemp("six_facts"),
        fact_transactions=facts,
        dim_time=time_rows,
        dim_transaction_type=TRANSACTION_TYPE_ROWS,
        dim_account=[{"acc_key": 1, "account_id": "C12345"}],
        fact_drift_events=[
            {"drift_id": 1, "detected_at_step": 101},
            {"drift_id": 2, "detected_at_step": 102},
        ],
        fact_model_evaluations=[
            {"run_id": "v1", "actual": label, "predicted": prediction}
            for label, prediction in evaluations
        ],
        mining_runs=[
            make_classification_run("v0", 0.1, MONDAY),
            make_classification_run("v1", 0.1, MONDAY) | {"report_json": "{}"},
        ],
        ingestion_runs=[
            {"batch_id": batch_id, "created_at": MONDAY} for batch_id in "aB"
        ],
        tx_feed=[transaction(1, step=0, is_fraud=1), transaction(2, step=7)],
    )


EXPECTED_RESULTS = {
    "overview_summary": [(6, 245.0, 3, 3, 1, 2, 1, 999, TUESDAY, 1 / 2, 1 / 3)],
    "overview_snapshot": [
        ("total", "all", 6, 245.0, 3, 3),
        ("type", "TRANSFER", 3, 200.0, 3, 1),
        ("type", "PAYMENT", 2, 37.0, 0, 1),
        ("week", "1", 2, 200.0, 2, 1),
        ("week", None, 2, 48.0, 0, 2),
        ("day", "1", 2, 200.0, 2, 1),
        ("day", "9", 2, 48.0, 0, 2),
        ("version", "v1", 5, 245.0, 2, 3),
        ("version", "Not scored", 1, 0.0, 1, 0),
    ],
    "kpi_line": [(6, 50.0, 2, "v1", 0.0, 0.0)],
    "model_version_scorecard": [
        ("v1", 5, 3, 2, 2, 1, 1 / 2, 1 / 2, 3 / 4, 3 / 5),
        ("Not scored", 1, 0, 0, 1, 0, None, 0.0, None, None),
    ],
    "transaction_search": [("777", 7770, "TRANSFER", None, None, None)],
    "alert_feed_pages": [
        ("transaction", 1, 1, 1, "TRANSFER", 1, 1, 7770),
        ("transaction", 2, 1, 1, "TRANSFER", 0, 1, 7770),
        ("transaction", 3, 1, 200, "PAYMENT", 1, 0, 7770),
        ("transaction", 7770, 1, None, "TRANSFER", None, 1, 7770),
        ("drift", 1, 1, 101, None, None, None, 2),
        ("drift", 2, 1, 102, None, None, None, 2),
    ],
    "quality_checks": [
        ("null_required", 1, "FAIL"),
        ("orphan_time_key", 2, "FAIL"),
        ("negative_amount", 1, "FAIL"),
        ("duplicate_tx_id", 0, "PASS"),
        ("balance_anomaly", 1, "WARNING"),
    ],
    "foreign_key_orphans": [
        (2, "orig_acc_key", 77, "orphan"),
        (4, "type_key", UNKNOWN_TYPE, "orphan"),
        (5, "time_key", 999, "orphan"),
        (7770, "time_key", None, "null"),
        (7770, "dest_acc_key", None, "null"),
    ],
    "totals_reconciliation": [
        ("facts", 6, 245.0, 3, 0, True),
        ("typed", 5, 237.0, 3, 1, False),
        ("timed", 4, 248.0, 2, 2, False),
        ("star", 3, 240.0, 2, 3, False),
        ("star_with_origin", 2, 140.0, 1, 4, False),
    ],
    "dataset_profile": [(2, 1, 0, 7, 6, 3, 1, 1, 999, 5, 2, 1, 2)],
    "type_volume": [("TRANSFER", 3, 200.0, 3, 1), ("PAYMENT", 2, 37.0, 0, 1)],
    "recent_imports": [
        ("a", 1, None, MONDAY, None, None, None),
        ("B", 2, None, MONDAY, None, None, None),
    ],
    "mining_run_status": [
        ("v1", "classification", MONDAY, 1, True, True, "{}"),
        ("v0", "classification", MONDAY, 2, True, False, None),
    ],
    "drift_comparison": [
        (1, "TRANSFER", 101, 2, 0, 2, 0, 1, 0),
        (1, "PAYMENT", 101, 0, 1, 0, 0, 0, 1),
        (2, "PAYMENT", 102, 0, 1, 0, 0, 0, 1),
    ],
    "strongest_type_change": [
        (1, 1.0, 0.0, "no_evidence", None, None, None),
        (2, None, 0.0, "one_sided", None, None, None),
    ],
}


def run_named_query(spark, name: str, data_dir: str) -> Counter:
    return Counter(map(tuple, named_queries()[name](spark, data_dir).collect()))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_queries_match_hand_calculated_results(spark, six_facts, name):
    assert run_named_query(spark, name, six_facts) == Counter(EXPECTED_RESULTS[name])


def test_heatmap_has_twenty_cells_normalized_by_max_count(spark, six_facts):
    cells = run_named_query(spark, "activity_heatmap", six_facts)

    assert len(cells) == 20
    assert {cell for cell in cells if any(cell[2:])} == {
        ("TRANSFER", "Night", 2, 1.0),
        ("PAYMENT", "Morning", 1, 0.5),
    }


def test_recent_transactions_fill_missing_values_with_defaults(spark, six_facts):
    rows = {
        row[:2]: row[2:8]
        for row in run_named_query(spark, "recent_transactions", six_facts)
    }

    assert sorted(tx_id for name, tx_id in rows if name == "flagged") == [1, 3, 4]
    assert rows["all", 2] == (1, "TRANSFER", 100.0, "C77", "C12345", "C→M")
    assert rows["all", 7770] == (1, "TRANSFER", 0.0, "C12345", "M1000", "C123→M100")


def test_strongest_type_change_and_live_metrics_with_ten_rows_per_type_and_window(
    spark, tmp_path
):
    frauds_per_ten_rows = {
        (49, PAYMENT): 1,
        (50, PAYMENT): 3,
        (49, TRANSFER): 6,
        (50, TRANSFER): 1,
    }
    rows = [
        (*key, 5.0, int(n < fraud_count), int(n < 2))
        for key, fraud_count in frauds_per_ten_rows.items()
        for n in range(10)
    ]
    data_dir = write_tables(
        tmp_path,
        fact_transactions=[
            make_scored_fact_row(tx_id, *row) for tx_id, row in enumerate(rows)
        ],
        dim_transaction_type=TRANSACTION_TYPE_ROWS,
        fact_drift_events=[{"drift_id": 1, "detected_at_step": 50}],
        mining_runs=[make_classification_run("v1", 0.1)],
    )

    assert list(run_named_query(spark, "strongest_type_change", data_dir)) == [
        (1, 7 / 20, 4 / 20, "named", "TRANSFER", 0.6, 0.1)
    ]
    # 8 predicted and 11 actual frauds share 6 true positives, giving 7 misclassified rows out of 40.
    assert list(run_named_query(spark, "kpi_line", data_dir)) == [
        (40, 27.5, 1, "v1", 0.825, 0.6316)
    ]


def test_rule_totals_are_parsed_only_from_single_valid_json_object(spark, tmp_path):
    # Synthetic payloads, most of them deliberately invalid.
    valid_json = '{"summary":{"total_emerged":3}}'
    expected_totals = {
        f" {valid_json}\n": 3,
        '{"note":1,"note":2,"summary":{"total_extinct":"x","total_emerged":3}}': 3,
        f"{valid_json},{{}}": None,
        f"{valid_json}] junk": None,
        f'{valid_json},"x"] junk': None,
        f"{valid_json} {valid_json}": None,
        f"[{valid_json}]": None,
        valid_json[:-1]: None,
        valid_json.replace('"', "'"): None,
        valid_json.replace("3", "3.5"): None,
        valid_json.replace("3", '"3"'): None,
    }
    events = [
        {"drift_id": drift_id, "rules_json": payload}
        for drift_id, payload in enumerate(expected_totals)
    ]

    rows = sorted(
        run_named_query(
            spark, "drift_event_list", write_tables(tmp_path, fact_drift_events=events)
        )
    )

    assert (
        dict(zip(expected_totals, (row[-3] for row in rows), strict=True))
        == expected_totals
    )
