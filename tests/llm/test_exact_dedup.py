"""Tests that tree-merge deduplication finds the same duplicates as grouping by text."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import desc, lit

from riskmart.llm import exact_dedup
from riskmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
)


def expected_duplicate_groups(rows, select_id) -> Counter:
    ids = {
        text: [doc_id for doc_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    return Counter(
        (doc_id, select_id(ids[text]), len(ids[text]), doc_id == select_id(ids[text]))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("keep", "best", "fan_in"), [("smallest", min, 2), ("largest", max, 3)]
)
def test_multi_round_merge_handles_hot_key_and_many_small_groups(
    spark, keep, best, fan_in
):
    rows = [(n - 150, "hot" if n % 3 == 0 else f"text {n % 140}") for n in range(300)]

    groups_df = find_exact_duplicates(
        create_documents_df(spark, rows).repartition(11), keep, fan_in
    )

    assert collect_multiset(groups_df.drop("text_sha256")) == expected_duplicate_groups(
        rows, best
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_sha256", lambda text: lit("00"))
    rows = list(enumerate(["ab", "ba", "ab", "AB", "ab "]))

    assert collect_multiset(
        find_exact_duplicates(create_documents_df(spark, rows)).drop("text_sha256")
    ) == expected_duplicate_groups(rows, min)


def test_keeps_one_row_per_text_for_edge_cases(odd_docs):
    rows = find_exact_duplicates(odd_docs, "largest").collect()

    digests = {sha256((text or "").encode()).hexdigest() for _, text in EDGE_CASE_ROWS}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert Counter(row.text_sha256 for row in rows if row.kept) == Counter(digests)
    assert {row[1:3] for row in rows if row.doc_id in (1, 2, 4, 5, None)} == {
        (2, 3),
        (5, 4),
    }


def test_dropping_duplicates_preserves_all_columns(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs.filter("doc_id IS NOT NULL"))

    assert deduplicated_df.columns == odd_docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        1,
        3,
        4,
        6,
        6,
        7,
        2**63 - 1,
    ]
    assert deduplicated_df.orderBy(desc("doc_id")).first().text == LONG_TEXT


def test_handles_empty_input_and_rejects_invalid_arguments(odd_docs):
    assert find_exact_duplicates(odd_docs.limit(0)).collect() == []
    for invalid_kwargs in ({"keep": "first"}, {"fan_in": 1}):
        with pytest.raises(ValueError):
            find_exact_duplicates(odd_docs, **invalid_kwargs)
