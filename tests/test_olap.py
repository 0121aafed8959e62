"""Tests that OLAP operations reconcile with each other, reject invalid requests and avoid unnecessary scans."""

import pytest

from riskmart.jobs.imports import append_batch
from riskmart.jobs.startup import build_summary
from riskmart.operators import alerts, olap, requests
from riskmart.operators.olap import Filters
from riskmart.operators.reports import StepCoverage, PeriodReport
from riskmart.plans.inputs import read_feed
from riskmart.sources.warehouse import Warehouse
from riskmart.views import read_alert_feed, read_star
from tests.support.tables import assert_tables_equal


@pytest.fixture(scope="module")
def rows(spark, tiny_dir):
    return read_star(Warehouse(spark, tiny_dir))


def total(report_df) -> int:
    return sum(row.tx_count for row in report_df.collect())


@pytest.mark.parametrize(("level", "parent"), [("MONTH", 2), ("WEEK", 1), ("DAY", 30)])
def test_drilldown_total_matches_parent_rollup(rows, level, parent):
    filters = Filters(is_night=False)

    parent_counts = {
        row[0]: row.tx_count for row in olap.rollup(rows, level, filters).collect()
    }

    assert total(olap.drilldown(rows, level, parent, filters)) == parent_counts[parent]


def test_pivot_total_matches_dice_total(rows):
    filters = Filters(types=("PAYMENT", "DEBIT"), step_start=100, step_end=900)

    pivot_rows = olap.pivot(
        rows, "month_number", "type_name", "tx_count", filters
    ).collect()

    assert (
        sum(sum(row[1:]) for row in pivot_rows)
        == total(olap.dice(rows, "WEEK", filters))
        > 0
    )


def test_summary_matches_facts_and_is_bypassed_when_stale(spark, awkward_dir, tmp_path):
    base_warehouse, summary_warehouse = (
        Warehouse(spark, awkward_dir).branch(tmp_path / name)
        for name in ("plain", "summarised")
    )
    build_summary(summary_warehouse)
    for warehouse in (base_warehouse, summary_warehouse):
        append_batch(warehouse, read_feed(spark, awkward_dir), "batch")

    def scans_fact_table() -> bool:
        return "fact_transactions" in str(
            read_star(Warehouse(spark, summary_warehouse.folder)).rows().inputFiles()
        )

    assert not scans_fact_table()
    for build_report in (
        olap.rollup_all_levels,
        lambda source: requests.execute_requests(
            base_warehouse.table("olap_requests"), source.rows()
        ),
    ):
        assert_tables_equal(
            build_report(read_star(summary_warehouse)).toArrow(),
            build_report(read_star(base_warehouse)).toArrow(),
        )

    with summary_warehouse.load() as load:
        load.append(
            "fact_transactions", spark.range(2**63 - 2, 2**63 - 1).toDF("tx_id")
        )
    assert scans_fact_table()


@pytest.mark.parametrize(
    "request_",
    [
        lambda rows: Filters(types=()),
        lambda rows: Filters(types=("transfer",)),
        lambda rows: Filters(step_start=-1),
        lambda rows: Filters(step_end=0),
        lambda rows: Filters(step_start=9, step_end=8),
        lambda rows: olap.rollup(rows, "YEAR"),
        lambda rows: olap.drilldown(rows, "HOUR", 1),
        lambda rows: olap.slice_by(rows, "colour", "red", "DAY"),
        lambda rows: olap.pivot(rows, "day_number", "week_number", "tx_count"),
        lambda rows: olap.pivot(
            rows, "day_number", "type_name", "tx_count", Filters(step_start=0)
        ),
        lambda rows: PeriodReport("last", 0, "DAY"),
        lambda rows: PeriodReport("first", 31, "DAY"),
    ],
)
def test_rejects_invalid_requests(rows, request_):
    with pytest.raises(ValueError):
        request_(rows)


@pytest.mark.parametrize(
    ("report", "steps"),
    [
        (PeriodReport("last", 7, "DAY"), (232, 399, False)),
        (PeriodReport("first", 1, "MONTH"), (1, 720, True)),
        (PeriodReport("last", 1, "MONTH"), (1, 399, True)),
        (PeriodReport("first", 2, "WEEK"), (1, 336, False)),
    ],
)
def test_period_step_range_resolves_against_warehouse_coverage(report, steps):
    assert report.step_range(StepCoverage(1, 399)) == steps


def test_cursor_pagination_matches_batch_pagination(spark, tiny_dir):
    items, max_cursors = read_alert_feed(Warehouse(spark, tiny_dir))
    cursors = alerts.Cursors(0, 3)
    batch_rows = alerts.all_pages(items, cursors, max_cursors).collect()

    for page_no in range(1, max(row.page_no for row in batch_rows) + 1):
        page, cursors = alerts.next_page(items, cursors, max_cursors)
        expected = [row for row in batch_rows if row.page_no == page_no]
        assert sorted(item[:2] for item in page) == sorted(row[:2] for row in expected)
        assert all(
            row.next_cursor == getattr(cursors, row.feed_name) for row in expected
        )

    assert page_no > 1
    assert (
        alerts.next_page(items, cursors, max_cursors)
        == alerts.next_page(items, None, max_cursors)
        == ([], max_cursors)
    )
