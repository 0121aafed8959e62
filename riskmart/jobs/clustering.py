"""Cluster transactions by behaviour with k-means and log the results as a run."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskmart.domain import InsufficientDataError, require_between
from riskmart.jobs.runs import MiningInput, log_run, new_run_id
from riskmart.operators import clusters, kmeans
from riskmart.operators.projection import sample_plot_ids, project
from riskmart.operators.scaling import ScaledRows, damp, standardise
from riskmart.operators.silhouette import compute_silhouettes
from riskmart.sources.schemas import columns_of
from riskmart.sources.warehouse import Warehouse

MIN_ROWS = 20
MIN_ROWS_PER_CLUSTER = 5
# Saved clusters must fully converge; the elbow curve only needs the inertia to converge.
RUN_FIT_PARAMS = kmeans.KMeansSettings(starts=10, tolerance=1e-6)
ELBOW_FIT_PARAMS = dict.fromkeys(
    range(2, 7), kmeans.KMeansSettings(starts=5, tolerance=1e-3)
)


class ClusteringRun(NamedTuple):
    """Clustering result. ``members`` has each input row's ``tx_id``, ``cluster_no`` and centroid ``distance``."""

    members: DataFrame
    report: dict


def compute_elbow_curve(scaled: ScaledRows) -> dict[int, float]:
    """Return the inertia for each k from 2 to 6, or an empty dict if there are too few rows."""
    models = (
        kmeans.fit_best_clusterings(scaled, ELBOW_FIT_PARAMS)
        if scaled.count >= MIN_ROWS
        else {}
    )
    return {k: model.inertia for k, model in sorted(models.items())}


def cluster_transactions(warehouse: Warehouse, k: int = 3) -> ClusteringRun:
    """Cluster the full mining input, ignoring labels, and commit the assignments and a report together.

    Raises ``InsufficientDataError`` without saving anything if there are too few rows or fewer than ``k``
    distinct feature vectors.
    """
    require_between("k", k, min(ELBOW_FIT_PARAMS), max(ELBOW_FIT_PARAMS))
    with warehouse.load() as load:
        mining_input = MiningInput.of(warehouse, damp)
        scaled = standardise(mining_input.rows)
        if scaled.count < (required_rows := max(MIN_ROWS, k * MIN_ROWS_PER_CLUSTER)):
            raise InsufficientDataError(
                f"Forming {k} clusters needs {required_rows} mining rows"
            )
        models = kmeans.fit_best_clusterings(
            scaled, ELBOW_FIT_PARAMS | {k: RUN_FIT_PARAMS}
        )
        if k not in models:
            raise InsufficientDataError(
                f"The mining rows have fewer than {k} distinct feature vectors"
            )

        run_id = new_run_id("kmeans")
        assignments_df = kmeans.assign_clusters(scaled.rows, models[k]).withColumn(
            "run_id", lit(run_id)
        )
        load.append(
            "fact_cluster_assignments",
            assignments_df.select(columns_of("fact_cluster_assignments")),
        )
        results = {
            "settings": {"k": k},
            "quality": mining_input.quality(),
            "rows": scaled.count,
            "elbow": [
                {"k": num_clusters, "inertia": model.inertia}
                for num_clusters, model in sorted(models.items())
            ],
        }
        report = log_run(
            load, run_id, "clustering", results | _summarise_clusters(assignments_df)
        )
    return ClusteringRun(
        kmeans.with_distance(assignments_df).select("tx_id", "cluster_no", "distance"),
        report,
    )


def _summarise_clusters(assignments_df: DataFrame) -> dict:
    """Collect cluster profiles, the silhouette score and PCA plot points (a few rows plus at most 800 points)."""
    plot_columns = ("tx_id", "pc1", "pc2", "cluster_no", "amount", "type_name")
    plot_df = project(assignments_df).join(
        sample_plot_ids(assignments_df), "tx_id", "left_semi"
    )
    points = sorted(plot_df.select(*plot_columns, "explained_variance").collect())
    return {
        "silhouette": compute_silhouettes(assignments_df).first().silhouette,
        "profiles": [
            row.asDict()
            for row in sorted(
                clusters.profiles(assignments_df).drop("run_id").collect()
            )
        ],
        "explained_variance": points[0].explained_variance,
        "points": [dict(zip(plot_columns, point)) for point in points],
    }
