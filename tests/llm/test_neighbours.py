"""Tests that the nearest-neighbour index meets its recall target against brute force and returns exact scores."""

import numpy as np
import pytest

from riskmart.llm import neighbours
from riskmart.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from riskmart.llm.neighbours import VectorIndex, nearest_neighbours
from riskmart.sources.workspace import create_small_df
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(results, points: np.ndarray, k: int) -> float:
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert [row.score for row in results] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in results], 1e-12
    )
    assert sorted(row[:2] for row in results) == [
        (n, rank + 1) for n in range(0, len(points), 5) for rank in range(k)
    ]
    return np.mean(
        [row.score >= np.sort(scores[row.query_id])[-k] - 1e-9 for row in results]
    )


def test_hadamard_transform_is_orthogonal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))

    assert matrix @ matrix.T == pytest.approx(np.eye(16))
    assert np.abs(matrix) == pytest.approx(0.25)


def test_probing_starts_at_query_bucket_and_visits_each_bucket_once():
    tables = CrossPolytopeTables.draw(dimension=4, n_tables=3, min_buckets=200, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 4))

    probes = tables.probes(vectors, tables.n_buckets)

    assert tables.axes == [4, 4, 2]
    assert (probes[..., :1] == tables.probes(7 * vectors, 1)).all()
    assert (probes[..., :9] == tables.probes(vectors, 9)).all()
    assert (np.sort(probes.reshape(5, -1)) == np.arange(3 * 256)).all()


def test_maintains_recall_with_varying_norms_and_a_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_VECTORS", 100)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 40)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))
    points[::3] = points[0] + rng.normal(0, 1e-3, (500, 12))
    vectors_df = create_small_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)

    assert (
        recall_at_k(
            nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 5 = 0"), k=10
            ).collect(),
            points,
            10,
        )
        > 0.93
    )


def test_prunes_duplicate_vectors_from_candidates_without_changing_results(
    spark, as_if_large
):
    points = np.random.default_rng(3).normal(size=(600, 4))
    points[::3] = [50.0, 0.0, 0.0, 0.0]
    vectors_df = create_small_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, n_tables=1)
    duplicate_ids = range(0, 600, 3)

    neighbours_df = index.search(vectors_df.filter("vec_id % 3 = 0"), k=4, probes=1)

    assert (index.vectors.count(), index.contenders(4).count()) == (600, 405)
    assert sorted(neighbours_df.collect()) == [
        (query_id, rank, vec_id, 2500.0)
        for query_id in duplicate_ids
        for rank, vec_id in enumerate(
            [other_id for other_id in duplicate_ids if other_id != query_id][:4],
            start=1,
        )
    ]


def test_clustered_vectors_need_few_probes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BUCKET_SIZE", 8)
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(50, 32)), 20, axis=0) + rng.normal(
        0, 0.2, (1000, 32)
    )
    vectors_df = create_small_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 5 = 0")

    n_probes = index.probes_for(queries_df, k=5, recall=0.96, sample_size=50)

    assert index.tables.n_buckets >= 125 and n_probes <= 4
    assert recall_at_k(index.search(queries_df, 5, n_probes).collect(), points, 5) > 0.9


def test_ignores_invalid_vectors_and_finds_all_valid_ones(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-3.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, [*rows, *enumerate(invalid, start=10)], VECTORS_SCHEMA)
    )

    neighbours_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT BETWEEN 1 AND 3"), k=20, probes=1
    )

    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -3.0),
    ]


def test_handles_empty_input(spark):
    empty_df = create_small_df(spark, [], VECTORS_SCHEMA)

    assert nearest_neighbours(empty_df, empty_df, k=3).collect() == []
