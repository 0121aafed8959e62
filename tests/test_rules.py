"""Association rule thresholds and ranks use exact fractions, and mining runs are persisted."""

import json
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.domain import InsufficientDataError
from riskmart.functions.ratios import fraction_sort_key
from riskmart.jobs.association import mine_rules
from riskmart.jobs.runs import get_latest_run
from riskmart.operators.rules import RuleSettings, find_changed_rules
from riskmart.operators.step_windows import explode_event_buckets
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import create_small_df
from tests.support.tables import TRANSACTION_TYPE_ROWS, make_fact_row, write_tables

COUNTS = st.integers(1, 10**26)


@settings(database=None)
@given(COUNTS, COUNTS, st.integers(0, 2), st.integers(0, 2))
def test_fraction_sort_key_is_exact_beyond_double_precision(
    numer, denom, numer_delta, denom_delta
):
    first = Fraction(numer, denom)
    second = Fraction(numer + numer_delta, denom + denom_delta)

    assert (fraction_sort_key(first) < fraction_sort_key(second)) == (first < second)
    assert (fraction_sort_key(first) == fraction_sort_key(second)) == (first == second)


@pytest.mark.parametrize(("extra_fraud", "statuses"), [(0, []), (1, ["shifted"])])
def test_rule_shift_threshold_is_exact_at_boundary(spark, extra_fraud, statuses):
    # Confidence moves from 0.7 to exactly 0.8, a difference that exceeds 0.1 in double precision. Lift stays at 2.
    scale = 10**11
    fraud_counts = {False: 7 * scale, True: 8 * scale + extra_fraud}
    rows = [
        (1, is_after, tx_type, "LOW", "MORNING", "DECREASE", label, row_count)
        for is_after, fraud_count in fraud_counts.items()
        for tx_type, label, row_count in [
            ("DEBIT", "FRAUD", fraud_count),
            ("DEBIT", "LEGIT", 10 * scale - fraud_count),
            ("PAYMENT", None, 10 * scale),
        ]
    ]
    counts_df = create_small_df(
        spark,
        rows,
        "event int, is_after boolean, tx_type string, amount_bin string, time_period string, "
        "drain_type string, fraud_item string, row_count bigint",
    )

    changed_rules = (
        find_changed_rules(counts_df, "event")
        .filter("rule_id = 'type=DEBIT -> isFraud=FRAUD'")
        .collect()
    )

    assert [row.status for row in changed_rules] == statuses


@pytest.mark.parametrize("window", [10, 200])
def test_event_buckets_cover_each_window_without_gaps_or_overlap(spark, window):
    steps = [-3, 0, 1, 15, 16, 17, 208, 2**31 - 1]
    buckets = explode_event_buckets(
        create_small_df(spark, [(step,) for step in steps], "detected_at_step int"),
        window,
    ).collect()

    for step in steps:
        for is_after, expected in {
            False: range(max(step - window, 0), step),
            True: range(step, step + window),
        }.items():
            window_buckets = [
                bucket for bucket in buckets if bucket[:2] == (step, is_after)
            ]
            assert sorted(
                bucket.slot_start + n
                for bucket in window_buckets
                for n in range(bucket.slot_steps)
            ) == list(expected)


def test_mining_run_is_saved_with_or_without_matching_rules(warehouse):
    rules_df, report = mine_rules(warehouse)
    assert [rule["rule_id"] for rule in report["rules"]] == [
        row.rule_id for row in rules_df.orderBy("rank_no").collect()
    ]
    assert len(report["rules"]) == 30 < report["matching_rules"]

    _, report = mine_rules(warehouse, RuleSettings(min_support=0.5, min_lift=20))
    assert (report["rules"], report["matching_rules"]) == ([], 0)
    assert json.loads(get_latest_run(warehouse, "association").report_json) == report


def test_duplicates_do_not_count_toward_minimum_row_count(spark, tmp_path):
    facts = [make_fact_row(n, n % 19 + 1) for n in range(100)]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            fact_transactions=facts,
            dim_transaction_type=TRANSACTION_TYPE_ROWS,
        ),
    )

    with pytest.raises(InsufficientDataError):
        mine_rules(warehouse)

    assert get_latest_run(warehouse, "association") is None


@pytest.mark.parametrize(
    "values", [{"min_support": 0}, {"min_confidence": 1.1}, {"min_lift": float("nan")}]
)
def test_invalid_rule_settings_are_rejected(values):
    with pytest.raises(ValueError):
        RuleSettings(**values)
