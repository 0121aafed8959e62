"""Tests that the filtered, tree-based Jaccard join finds the same pairs as a brute-force comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskmart.llm import count_tree, joins
from riskmart.llm.components import connected_components
from riskmart.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from riskmart.llm.shingles import shingle_sets
from riskmart.sources.workspace import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_text,
)


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def links(
    sets: dict[int, frozenset], threshold_pct: int = 75
) -> list[tuple[int, int, int]]:
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    return [
        (a, b, overlap)
        for a, b, overlap in pairs
        if overlap and 100 * overlap >= threshold_pct * len(sets[a] | sets[b])
    ]


def expected_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


@pytest.fixture
def deep_trees(monkeypatch):
    """Lower the limits so a few dozen sets need a multi-level tree and only some join keys are treated as skewed."""
    monkeypatch.setattr(count_tree, "LEAF_SIZE", 4)
    monkeypatch.setattr(count_tree, "FAN_OUT", 4)
    monkeypatch.setattr(joins, "_HEAVY_KEYS", 100)


@given(
    st.lists(
        st.text("abAÉé \t\n\x0b\x0c\r\x1c\xa0\0", max_size=40), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_hashing_shingles_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes) for hashes in shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    unhashed = [shingles(text, width) for text in texts]

    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_components_match_brute_force_for_clusters_chains_and_borderline_pairs(
    spark, deep_trees, as_if_large
):
    rng = random.Random(0)
    chain_words = generate_text("chain", 160).split()
    passage = generate_text("passage", 45)
    texts = [
        apply_random_edits(generate_text("crowd", 70), rng, rng.randint(1, 3))
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 7)]
    texts += [f"{passage} {generate_text(n, n % 16)}" for n in range(40)]
    texts += [generate_text("copy", 30), generate_text("copy", 30).upper()] * 20 + [
        generate_text(("alone", n), n) for n in range(30)
    ]
    rng.shuffle(texts)
    sets = dict(enumerate(map(shingles, texts)))

    groups_df = find_near_duplicate_groups(create_documents_df(spark, enumerate(texts)))

    expected = expected_connected_components(sets, links(sets))
    assert collect_multiset(groups_df) == Counter(
        (doc_id, len(sets[doc_id]), expected[doc_id]) for doc_id in sets
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark, deep_trees):
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 9))) for _ in range(120)
    ]
    sets = dict(enumerate(shingles(text, width=1) for text in texts))
    class_ids = {
        doc_id: min(other_id for other_id in sets if sets[other_id] == sets[doc_id])
        for doc_id in sets
    }

    members_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, enumerate(texts)), percent=60, width=1
    )

    assert dict(members_df.select("doc_id", "class_id").collect()) == class_ids
    assert collect_multiset(pairs_df.drop("similarity")) == Counter(
        links({class_id: sets[class_id] for class_id in class_ids.values()}, 60)
    )
    assert pairs_df.filter("similarity = 0.6").count() > 0


def test_returns_a_result_for_every_edge_case_row(spark, odd_docs):
    near_duplicates = [
        (0, LONG_TEXT[: len(LONG_TEXT) * 4 // 5]),
        (9, generate_text("the other", 31)),
    ]
    docs_df = odd_docs.unionByName(
        create_documents_df(spark, near_duplicates), allowMissingColumns=True
    )

    groups_df = find_near_duplicate_groups(docs_df)

    component_ids = {5: 4, 9: 6, 2**63 - 1: 0}
    assert collect_multiset(groups_df) == Counter(
        (n, len(shingles(text)), component_ids.get(n, n))
        for n, text in EDGE_CASE_ROWS + near_duplicates
    )


def test_handles_empty_input_and_rejects_invalid_threshold(odd_docs):
    assert drop_near_duplicates(odd_docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicate_groups(odd_docs, percent=0)


def test_long_path_and_star_graph_each_form_one_component(spark):
    edges = [
        *pairwise(range(100)),
        *((500, leaf) for leaf in range(200, 400)),
        (-1, -2),
    ]

    labels = dict(
        connected_components(
            create_small_df(spark, edges, "left_id long, right_id long")
        ).collect()
    )

    expected = expected_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == 3
