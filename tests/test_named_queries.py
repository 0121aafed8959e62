"""Tests that each named query with reference SQL matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskmart.plans.catalog import expected_sql, named_queries
from tests.support.tables import assert_tables_equal, run_sql

QUERIES = named_queries()
EXPECTED_SQL = expected_sql()


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, tiny_dir, awkward_dir, empty_dir, name):
    folders = (tiny_dir, awkward_dir, empty_dir)

    # Spark scheduling overhead dominates small queries, so query the three datasets concurrently.
    with ThreadPoolExecutor() as pool:
        actual_tables = pool.map(
            lambda folder: QUERIES[name](spark, folder).toArrow(), folders
        )
        expected_tables = [run_sql(folder, EXPECTED_SQL[name]) for folder in folders]

    for actual, expected in zip(actual_tables, expected_tables, strict=True):
        assert_tables_equal(actual, expected)


@pytest.mark.parametrize(
    "name",
    sorted(QUERIES.keys() - EXPECTED_SQL - {"active_model_card", "merge_receipt"}),
)
def test_queries_without_reference_sql_return_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_model_card_and_merge_receipt_return_defaults_for_empty_input(spark, empty_dir):
    model_cards, merge_receipts = (
        QUERIES[name](spark, empty_dir).collect()
        for name in ("active_model_card", "merge_receipt")
    )

    assert model_cards == [(stage, *[None] * 19) for stage in ("stored", "retrained")]
    assert merge_receipts == [
        (merge_no, 0, 0, 0, 0, 0, 0, None, 0) for merge_no in (1, 2)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "scored_fact_append",
        "csv_rejected_rows",
        "foreign_key_orphans",
        "totals_reconciliation",
        "recent_transactions",
        "olap_request_batch",
        "rolling_accuracy_f1",
        "precision_recall_curve",
        "best_first_splits",
        "cluster_profile",
    ],
)
def test_large_table_plans_match_reference_sql(spark, awkward_dir, as_if_large, name):
    assert_tables_equal(
        QUERIES[name](spark, awkward_dir).toArrow(),
        run_sql(awkward_dir, EXPECTED_SQL[name]),
    )


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
