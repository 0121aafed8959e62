"""Tests that winnowing removes the same lines as a brute-force comparison of all runs of consecutive lines."""

import random

import pytest

from riskmart.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
)


def brute_force_line_dedup(
    rows, min_lines: int, min_chars: int
) -> dict[int, list[str]]:
    """Return each document's non-blank lines after deduplication, checking every run of every length."""
    seen_runs, lines_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = [
            line for line in text.split("\n") if line.strip()
        ], set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    duplicate_indices.update(range(start, end))
                seen_runs.add(run)
        lines_by_doc[doc_id] = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
    return lines_by_doc


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 50), (5, 1000), (1, 50)])
def test_matches_brute_force_on_random_documents(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [generate_text(n, rng.choice([1, 1, 2, 5, 12])) for n in range(25)] + [
        "",
        " ",
    ]
    passages = [rng.choices(line_pool, k=rng.randint(1, 8)) for _ in range(40)]
    rows = [
        (doc_id, "\n".join(sum(rng.choices(passages, k=3), [])))
        for doc_id in range(-10, 30)
    ]

    cleaned_rows = remove_repeated_runs(
        create_documents_df(spark, rows), min_lines, min_chars
    ).collect()

    lines_by_doc = {
        row.doc_id: [line for line in row.text.split("\n") if line.strip()]
        for row in cleaned_rows
    }
    assert lines_by_doc == brute_force_line_dedup(rows, min_lines, min_chars)
    assert any(row.removed_lines for row in cleaned_rows)


def test_match_spans_short_and_blank_lines_and_records_source_document(spark):
    passage = generate_text("passage", 60)
    rows = [
        (1, f"Menu\n{passage}\n\nBack\nEnd"),
        (2, f"Own\n\nMenu\n{passage}\n\nBack\nMine\nEnd"),
        (3, "x\n" * 5000),
    ]

    first, second, third = (
        remove_repeated_runs(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )

    assert (first.text, first.removed_runs) == (rows[0][1], [])
    assert (second.text, second.removed_lines, second.removed_runs) == (
        "Own\n\nMine\nEnd",
        4,
        [(2, 5, 1)],
    )
    assert (third.text, third.removed_runs) == ("x\n", [(1, 4999, 3)])


def test_edge_case_rows_only_lose_lines_duplicated_from_a_lower_doc_id(spark, odd_docs):
    lower_id_df = create_documents_df(spark, [(0, LONG_TEXT.partition("\n")[2])])

    cleaned_df = remove_repeated_runs(
        odd_docs.unionByName(lower_id_df, allowMissingColumns=True)
    ).filter("NOT doc_id <=> 0")

    changed_texts = {5: "", 2**63 - 1: LONG_TEXT.partition("\n")[0]}
    expected = [
        (doc_id, changed_texts.get(doc_id, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_multiset(cleaned_df, "doc_id", "text") == collect_multiset(
        create_documents_df(spark, expected)
    )
    assert cleaned_df.columns == [*odd_docs.columns, "removed_runs"]


def test_handles_empty_input_and_rejects_invalid_min_lines(odd_docs):
    assert remove_repeated_runs(odd_docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_runs(odd_docs, min_lines=0)
