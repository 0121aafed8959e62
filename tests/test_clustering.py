"""Tests that clusters, silhouettes, medians and the PCA projection match single-machine reference results."""

import json
import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from riskmart.domain import InsufficientDataError
from riskmart.jobs.clustering import RUN_FIT_PARAMS, cluster_transactions
from riskmart.jobs.runs import get_latest_run
from riskmart.operators import kmeans, projection, silhouette
from riskmart.operators.clusters import members
from riskmart.operators.scaling import Z_COLUMNS, ScaledRows, damp, standardise
from riskmart.operators.silhouette import compute_silhouettes
from riskmart.plans import clusters
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import create_small_df
from riskmart.views import read_mining_rows, typed_facts
from tests.support.tables import (
    TRANSACTION_TYPE_ROWS,
    make_fact_row,
    collect_sorted_rows,
    write_tables,
)


def extract_column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def group_rows_by(spark, data_dir: str, *keys: str) -> dict[tuple, list[dict]]:
    warehouse = Warehouse(spark, data_dir)
    groups = defaultdict(list)
    for row in collect_sorted_rows(
        members(warehouse.table("fact_cluster_assignments"), typed_facts(warehouse))
    ):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_kmeans_raises_on_non_convergence(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(kmeans, "_MAX_STEPS", 1)

    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.fit_best_clusterings(
            standardise(damp(read_mining_rows(Warehouse(spark, tiny_dir)))),
            {2: RUN_FIT_PARAMS},
        )


def make_scaled_rows(spark, points: np.ndarray) -> ScaledRows:
    schema = ", ".join(["tx_id bigint", *(f"{name} double" for name in Z_COLUMNS)])
    return ScaledRows(
        create_small_df(
            spark, [(tx_id, *point) for tx_id, point in enumerate(points)], schema
        ),
        len(points),
    )


def test_fit_scans_input_once_and_cleans_up_checkpoint(spark):
    points = np.random.default_rng(1).normal(size=(203, len(Z_COLUMNS)))
    scaled_df = make_scaled_rows(spark, points).rows.coalesce(2)
    rows_read = spark.sparkContext.accumulator(0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*"))

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    clusterings = kmeans.fit_best_clusterings(
        ScaledRows(
            scaled_df.mapInArrow(count_rows_read, scaled_df.schema), len(points)
        ),
        {1: RUN_FIT_PARAMS},
    )

    assert clusterings[1].inertia == pytest.approx(
        ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert rows_read.value == len(points)
    assert set(checkpoint_dir.rglob("*")) == files_before


def test_pruning_does_not_change_sampled_candidates(spark, monkeypatch):
    points = np.random.default_rng(2).standard_t(3, size=(2003, len(Z_COLUMNS)))
    packed_vectors = kmeans._pack_vectors(
        make_scaled_rows(spark, points).rows.coalesce(1)
    )
    centroid_sets = [points[:0], points[:1], points[1:5]]

    without_pruning = kmeans._sample_candidates(
        packed_vectors, centroid_sets, 8, np.random.default_rng(3)
    )
    monkeypatch.setattr(kmeans, "_POINTS_AT_ONCE", 7)
    with_pruning = kmeans._sample_candidates(
        packed_vectors, centroid_sets, 8, np.random.default_rng(3)
    )

    assert np.shape(without_pruning) == (3, 8, len(Z_COLUMNS)) and np.array_equal(
        with_pruning, without_pruning
    )


def make_warehouse_with_amounts(spark, folder, amounts: list[float]) -> Warehouse:
    facts = [make_fact_row(i, i + 1, amount=amount) for i, amount in enumerate(amounts)]
    return Warehouse(
        spark,
        write_tables(
            folder, fact_transactions=facts, dim_transaction_type=TRANSACTION_TYPE_ROWS
        ),
    )


def test_near_duplicate_vectors_leave_no_empty_clusters(spark, tmp_path):
    warehouse = make_warehouse_with_amounts(spark, tmp_path, [100.0, 100.01, 1e9] * 10)

    cluster_ids = extract_column(
        collect_sorted_rows(cluster_transactions(warehouse).members), "cluster_no"
    ).tolist()

    assert sorted(cluster_ids[:3]) == [0, 1, 2] and cluster_ids == cluster_ids[:3] * 10


@pytest.mark.parametrize("amounts", [[1.0, 2.0] * 15, [float(n) for n in range(19)]])
def test_clustering_rejects_too_few_rows_or_distinct_vectors(spark, tmp_path, amounts):
    warehouse = make_warehouse_with_amounts(spark, tmp_path, amounts)

    with pytest.raises(InsufficientDataError):
        cluster_transactions(warehouse)
    with pytest.raises(ValueError):
        cluster_transactions(warehouse, k=7)

    assert get_latest_run(warehouse, "clustering") is None


def test_approximate_medians_are_within_rank_error(spark, small_dir):
    groups = group_rows_by(spark, small_dir, "run_id", "cluster_no")

    results = clusters.cluster_median_approx(spark, small_dir).collect()

    assert len(results) == len(groups)
    for row in results:
        amounts = sorted(extract_column(groups[row.run_id, row.cluster_no], "amount"))
        assert (row.member_rows, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        median_range = amounts[
            max(math.floor(0.495 * len(amounts)) - 1, 0) : math.ceil(
                0.505 * len(amounts)
            )
        ]
        assert median_range[0] <= row.median_amount <= median_range[-1]


@pytest.mark.parametrize(
    ("amounts", "plotted"), [([1.0, 2.0, 3.0, 3.0], [True] * 4), ([1.0, 2.0, 2.0], [])]
)
def test_pca_plots_all_rows_of_small_input_if_they_span_a_plane(
    spark, tmp_path, amounts, plotted
):
    make_warehouse_with_amounts(spark, tmp_path, amounts)

    assert [
        row.is_plotted
        for row in clusters.pca_projection(spark, str(tmp_path)).collect()
    ] == plotted


@pytest.mark.parametrize("widest_gap", [2, 40_000, 2**50])
def test_plot_sample_is_evenly_spaced_regardless_of_id_gaps(spark, widest_gap):
    ids = (
        np.random.default_rng(5).integers(1, widest_gap, size=9001).cumsum()
        - 1000 * widest_gap
    ).tolist()

    sampled_rows = projection.sample_plot_ids(
        create_small_df(spark, zip(ids), "tx_id bigint")
    ).collect()

    assert sorted(row.tx_id for row in sampled_rows) == [
        ids[i * 9000 // 799] for i in range(800)
    ]
