"""Tests that bucket boundaries minimise padding and that batches include every token within the token budget."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskmart.llm.packing import optimal_boundaries, pack, build_padded_batches
from riskmart.sources.workspace import create_small_df
from tests.llm.corpus import collect_multiset, with_conflicting_columns

TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens long"


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(edge for edge in boundaries if edge >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    boundaries = optimal_boundaries(histogram, n_buckets)

    candidates = (
        subset for size in range(n_buckets) for subset in combinations(histogram, size)
    )
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*c, max(histogram)]) for c in candidates
    )


def test_batches_are_full_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    token_counts = {
        doc_id: 17 if doc_id % 3 == 0 else rng.randint(1, 150) for doc_id in range(600)
    }
    docs_df = create_small_df(spark, token_counts.items(), TOKEN_COUNTS_SCHEMA)

    rows, repartitioned_rows = (
        pack(df, 64, 4, token_budget=256).collect()
        for df in (docs_df, docs_df.repartition(5))
    )

    assert sorted(rows) == sorted(repartitioned_rows)
    chunks = [
        (doc_id, start, min(n - start, 64))
        for doc_id, n in token_counts.items()
        for start in range(0, n, 64)
    ]
    assert sorted(row[:3] for row in rows) == chunks
    boundaries = optimal_boundaries(Counter(row.n_tokens for row in rows), 4)
    assert all(
        row.padded_length == min(edge for edge in boundaries if edge >= row.n_tokens)
        for row in rows
    )
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(slots) == list(range(min(len(slots), 256 // length)))
        for (_, length), slots in batches.items()
    )
    assert (
        sum(len(slots) < 256 // length for (_, length), slots in batches.items()) <= 4
    )


def test_preserves_all_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (4, 5), (4, 5), (None, 5), (5, 10**6)]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, n long")
    ).drop("n_tokens")

    packed_df = pack(docs_df.withColumnRenamed("n", "n_tokens"))

    assert collect_multiset(
        packed_df.filter("batch_id IS NULL"), "doc_id", "n_tokens"
    ) == Counter([(1, 0), (2, 0), (3, 0)])
    token_counts_df = (
        packed_df.filter("batch_id IS NOT NULL").groupBy("doc_id").sum("n_tokens")
    )
    assert dict(token_counts_df.collect()) == {4: 10, None: 5, 5: 10**6}


def test_handles_empty_input_and_rejects_budget_below_max_length(spark):
    assert pack(create_small_df(spark, [], TOKEN_COUNTS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        pack(
            create_small_df(spark, [], TOKEN_COUNTS_SCHEMA),
            max_length=100,
            token_budget=99,
        )


def test_padded_batches_contain_every_token_once_and_in_order(spark):
    rows = (
        [(n, list(range(1, 3 * n))) for n in range(12)]
        + [(5, [7] * 9)] * 2
        + [(None, [8, 9]), (99, None)]
    )
    docs_df = create_small_df(
        spark, rows, "doc_id long, piece_ids array<int>"
    ).selectExpr("*", "'extra' AS sequence_id")

    batches = build_padded_batches(
        docs_df, pad_id=-1, max_length=8, n_buckets=2, token_budget=24
    ).collect()

    sequences = [
        (batch.padded_length, sequence)
        for batch in batches
        for sequence in batch.sequences
    ]
    actual = [
        (s.doc_id, s.token_start, s.piece_ids[: s.n_tokens]) for _, s in sequences
    ]
    expected = [
        (doc_id, start, ids[start : start + 8])
        for doc_id, ids in rows
        for start in range(0, len(ids or ()), 8)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        s.piece_ids[s.n_tokens :] == [-1] * (length - s.n_tokens)
        for length, s in sequences
    )
    assert all(batch.padded_length * len(batch.sequences) <= 24 for batch in batches)
    assert all(
        s.slot == slot for batch in batches for slot, s in enumerate(batch.sequences)
    )
    assert build_padded_batches(docs_df.limit(0)).collect() == []
