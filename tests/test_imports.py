"""Tests that batch imports load the expected rows, preserve referential integrity and are idempotent."""

from collections import Counter

import pytest

from riskmart.jobs import imports
from riskmart.operators import uploads
from riskmart.operators.quality import find_orphan_keys
from riskmart.operators.star import with_account_names
from riskmart.operators.validation import to_valid_transactions
from riskmart.plans.inputs import read_feed
from riskmart.plans.loads import merge_receipt
from riskmart.sources.exports import export_csv, export_each
from riskmart.sources.extracts import read_extract, read_lines, write_extract
from riskmart.sources.schemas import SCHEMAS, WAREHOUSE_TABLES, columns_of
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import create_small_df
from riskmart.views import read_current_summary
from tests.support.tables import (
    TRANSACTION_TYPE_ROWS,
    assert_tables_equal,
    query_expected_rows,
    collect_sorted_rows,
    transaction,
    write_tables,
)


def count_table_rows(warehouse: Warehouse) -> Counter:
    return Counter({name: warehouse.table(name).count() for name in WAREHOUSE_TABLES})


def assert_no_new_orphan_facts(warehouse: Warehouse) -> None:
    dimensions = map(
        warehouse.table, ("dim_time", "dim_transaction_type", "dim_account")
    )
    assert (
        find_orphan_keys(warehouse.added("fact_transactions"), *dimensions).collect()
        == []
    )


def test_file_with_only_negative_zero_balance_is_not_skipped(spark, tmp_path):
    folder = write_tables(tmp_path, tx_feed=[transaction(1, new_balance_orig=-0.0)])

    assert to_valid_transactions(read_feed(spark, folder)).count() == 1


def test_upload_lines_are_parsed_or_rejected_with_all_reasons(spark, awkward_dir):
    lines_df = Warehouse(spark, awkward_dir).table("upload_lines")
    parsed_df = uploads.parse_lines(lines_df, uploads.read_headers(lines_df))

    assert [
        tuple(row.values())[2:]
        for row in collect_sorted_rows(uploads.typed_rows(parsed_df))
    ] == [
        (2, "DEBIT", 1.0, "C_MANUAL", "M_MANUAL", 1.0, 0.0, 0.0, 1.0, None),
        (1, "PAYMENT", 10.0, "C1", "M1", 10.0, 0.0, 0.0, 10.0, 0),
        (5, "TRANSFER", 100.0, ' C,"1" ', "M1", 0.5, 5.0, 0.0, 0.0, 1),
        (750, "TRANSFER", 100.0, "C1", "M1", 200.0, 100.0, 0.0, 100.0, None),
    ]
    required_columns = (
        "step,type,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest"
    )
    assert [
        row["reasons"] for row in collect_sorted_rows(uploads.rejected_rows(parsed_df))
    ] == [
        "amount",
        "isFraud",
        f"{required_columns},nameOrig,nameDest,isFraud",
        *["malformed"] * 4,
        "amount,isFraud",
        *[f"{required_columns},nameOrig,nameDest"] * 2,
        f"{required_columns},isFraud",
    ]


def test_rejects_entire_file_when_required_columns_are_missing(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir).branch(tmp_path)

    summary_df = imports.import_uploads(
        warehouse, Warehouse(spark, awkward_dir).table("upload_lines")
    )

    balance_columns = "oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest"
    assert sorted(map(tuple, summary_df.drop("skipped_as_repeat").collect())) == [
        ("bare.csv", "loaded", "", 1, 1, 0, 0, 0),
        ("blank.csv", "refused", f"step,type,amount,{balance_columns}", *[None] * 5),
        ("header-only.csv", "loaded", "", 0, 0, 0, 0, 0),
        ("lacking.csv", "refused", f"type,{balance_columns}", *[None] * 5),
        ("plain.csv", "loaded", "", 14, 3, 11, 0, 0),
    ]
    unlabelled_row = (
        warehouse.added("fact_transactions").filter("step_number = 750").first()
    )
    assert (
        unlabelled_row.is_fraud_actual,
        unlabelled_row.prediction_error,
        unlabelled_row.is_fraud_pred,
    ) == (None, None, 0)
    assert_no_new_orphan_facts(warehouse)


def test_merge_extract_is_idempotent(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir).branch(tmp_path)
    extract_df = read_feed(spark, awkward_dir)
    counts_before = count_table_rows(warehouse)

    outcomes_df, first_merge = imports.merge_extract(warehouse, extract_df, "extract")
    _, second_merge = imports.merge_extract(warehouse, extract_df, "extract")

    loaded_seq_nos = [
        row["seq_no"]
        for row in collect_sorted_rows(outcomes_df)
        if row["outcome"] == "loaded"
    ]
    assert [
        row["seq_no"]
        for row in collect_sorted_rows(warehouse.added("fact_transactions"))
    ] == loaded_seq_nos
    assert (first_merge.loaded_rows, second_merge.loaded_rows) == (
        len(loaded_seq_nos),
        0,
    )
    assert (count_table_rows(warehouse) - counts_before)["ingestion_runs"] == 1
    assert_no_new_orphan_facts(warehouse)


def test_file_with_reordered_lines_is_not_a_duplicate_upload(spark, warehouse):
    header = (
        "step,type,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest"
    )
    lines = ["1,DEBIT,1,1,0,0,1", "2,DEBIT,2,2,0,0,2"]

    def is_skipped(first_line_id: int, data_lines: list[str]) -> bool:
        rows = [
            (line_id, "day.csv", line)
            for line_id, line in enumerate([header, *data_lines], first_line_id)
        ]
        upload_df = create_small_df(spark, rows, SCHEMAS["upload_lines"])
        return imports.import_uploads(warehouse, upload_df).first().skipped_as_repeat

    assert [
        is_skipped(1, lines),
        is_skipped(1, lines[::-1]),
        is_skipped(2**40, lines),
    ] == [False, False, True]
    assert warehouse.added("fact_transactions").count() == 4


def test_append_is_idempotent_per_batch_id_and_reuses_existing_accounts(
    spark, warehouse, tiny_dir
):
    first_batch_rows = collect_sorted_rows(
        imports.append_batch(warehouse, read_feed(spark, tiny_dir), "monday")
    )
    counts_after_first = count_table_rows(warehouse)

    imports.append_batch(warehouse, read_feed(spark, tiny_dir), "tuesday")

    assert (
        collect_sorted_rows(
            imports.append_batch(warehouse, read_feed(spark, tiny_dir), "monday")
        )
        == first_batch_rows
    )
    assert count_table_rows(warehouse) - counts_after_first == {
        "fact_transactions": len(first_batch_rows)
    }


def test_duplicate_account_id_does_not_duplicate_facts(spark, tmp_path):
    accounts = [{"acc_key": key, "account_id": "C1"} for key in (9, 4)]
    folder = write_tables(
        tmp_path,
        dim_account=accounts,
        dim_transaction_type=TRANSACTION_TYPE_ROWS,
        tx_feed=[transaction(1)],
    )

    facts = imports.append_batch(
        Warehouse(spark, folder), read_feed(spark, folder), "batch"
    ).collect()

    assert [(row.tx_id, row.orig_acc_key, row.dest_acc_key) for row in facts] == [
        (1, 4, 10)
    ]


def test_bulk_load_assigns_surrogate_keys_in_first_seen_order(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    extract_df = read_feed(spark, awkward_dir)
    valid_rows = query_expected_rows(awkward_dir, "stream_ingest")

    totals = imports.bulk_load(warehouse, extract_df)

    assert (
        imports.bulk_load(warehouse, extract_df)
        == totals
        == (len(valid_rows), extract_df.count() - len(valid_rows))
    )
    account_names = [
        row[column] for row in valid_rows for column in ("name_orig", "name_dest")
    ]
    accounts = [
        (row["acc_key"], row["account_id"])
        for row in collect_sorted_rows(warehouse.table("dim_account"))
    ]
    assert accounts == list(enumerate(dict.fromkeys(account_names), start=1))
    facts_df = with_account_names(
        warehouse.table("fact_transactions"), warehouse.table("dim_account")
    )
    assert sorted(
        facts_df.select("tx_id", "name_orig", "name_dest", "is_fraud_pred").collect()
    ) == [
        (tx_id, row["name_orig"], row["name_dest"], None)
        for tx_id, row in enumerate(valid_rows, start=1)
    ]
    assert count_table_rows(warehouse)["dim_time"] == 2400
    assert read_current_summary(warehouse).groupBy().sum("tx_count").first()[0] == len(
        valid_rows
    )


def test_bulk_load_rejects_warehouse_with_existing_facts(spark, warehouse, tiny_dir):
    with pytest.raises(ValueError, match="already holds facts"):
        imports.bulk_load(warehouse, read_feed(spark, tiny_dir))


def test_extract_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    feed_df = read_feed(spark, awkward_dir).replace(
        {"M1": "carriage\r\nreturn\r", "c1": "\\N \\"}
    )

    write_extract(feed_df, str(tmp_path / "extract"))

    assert_tables_equal(
        read_extract(spark, str(tmp_path / "extract"), multiline=True).toArrow(),
        feed_df.toArrow(),
    )


def test_malformed_extract_lines_have_null_step(spark, tmp_path):
    # Synthetic lines: a valid row, a non-numeric label, a truncated row and a missing sequence number.
    lines = [
        '1,5,DEBIT,1,"",1,0,M1,0,1,,0',
        "2,5,DEBIT,1,C1,1,0,M1,0,1,yes,0",
        "3,5,DEBIT",
        ",5,DEBIT,1,C,1,0,M,0,1,0,0",
    ]
    (tmp_path / "extract.csv").write_text(
        "\r\n".join([",".join(columns_of("tx_feed")), *lines])
    )

    rows = read_extract(spark, str(tmp_path / "extract.csv")).collect()

    assert {row.seq_no: row.step for row in rows} == {
        1: 5,
        2: None,
        3: None,
        None: None,
    }
    assert (rows[0].name_orig, rows[0].is_fraud) == ("", None)


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path):
    files = {"a.csv": [f"a{i}" for i in range(3000)], "b b.csv": ["", "only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert [row["line_id"] for row in rows] == list(range(1, 3003))
    assert [row["line_text"] for row in rows] == files["a.csv"] + files["b b.csv"]


def test_exports_are_ordered_and_fully_quoted(spark, tmp_path):
    rows = [("x", 2, ' say "hi" ', 0.1), ("x", 1, "a,b", None)]
    report_df = create_small_df(
        spark, rows, "name string, day int, text string, sum double"
    )

    export_csv(report_df.drop("name"), str(tmp_path / "one"), ["day"])
    export_each(report_df, str(tmp_path / "each"), "name", ["day"])

    for folder in ("one", "each/name=x"):
        (csv_file,) = (tmp_path / folder).glob("*.csv")
        assert csv_file.read_text().splitlines() == [
            '"day","text","sum"',
            '"1","a,b",""',
            '"2"," say ""hi"" ","0.1"',
        ]
