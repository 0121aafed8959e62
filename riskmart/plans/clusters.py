"""Transaction clustering queries."""

from pyspark.sql import DataFrame, SparkSession

from riskmart.domain import InsufficientDataError
from riskmart.jobs import clustering
from riskmart.operators import clusters
from riskmart.operators.projection import mark_plotted, project
from riskmart.operators.scaling import (
    LOG_FEATURES,
    Z_COLUMNS,
    ScaledRows,
    damp,
    standardise,
)
from riskmart.operators.silhouette import compute_silhouettes
from riskmart.plans.inputs import branch_warehouse
from riskmart.sources.warehouse import Warehouse
from riskmart.sources.workspace import materialize, create_small_df
from riskmart.views import read_mining_rows, typed_facts


def _load_scaled_rows(spark: SparkSession, data_dir: str) -> ScaledRows:
    return standardise(
        materialize(
            damp(read_mining_rows(Warehouse(spark, data_dir))).select(
                "tx_id", *LOG_FEATURES
            )
        )
    )


def _load_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return clusters.members(
        warehouse.table("fact_cluster_assignments"), typed_facts(warehouse)
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight standardised features of each mining row, with long-tailed monetary values log-transformed."""
    return _load_scaled_rows(spark, data_dir).rows.select("tx_id", *Z_COLUMNS)


def clustering_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save three clusters, and return each row's cluster and distance; empty if there is insufficient data."""
    try:
        return clustering.cluster_transactions(
            branch_warehouse(spark, data_dir)
        ).members
    except InsufficientDataError:
        return create_small_df(
            spark, [], "tx_id bigint, cluster_no int, distance double"
        )


def cluster_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elbow curve of the mining rows: the inertia for k = 2 to 6."""
    scaled = _load_scaled_rows(spark, data_dir)
    rows = [
        (k, scaled.count, inertia)
        for k, inertia in clustering.compute_elbow_curve(scaled).items()
    ]
    return create_small_df(spark, rows, "k int, row_count bigint, inertia double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project mining rows onto the first two principal components; empty with fewer than three distinct vectors."""
    scaled = _load_scaled_rows(spark, data_dir)
    has_enough_vectors = scaled.has_distinct_vectors(3)
    points = mark_plotted(
        project(scaled.rows if has_enough_vectors else scaled.rows.limit(0))
    )
    return points.select("tx_id", "pc1", "pc2", "explained_variance", "is_plotted")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score of each saved clustering run."""
    log_features = damp(_load_cluster_members(spark, data_dir)).select(
        "run_id", "cluster_no", "tx_id", *LOG_FEATURES
    )
    return compute_silhouettes(materialize(log_features))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved cluster's size, exact median amount, type distribution and confirmed fraud."""
    return clusters.profiles(
        materialize(_load_cluster_members(spark, data_dir).drop("dest_balance_delta"))
    )


def cluster_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each saved cluster's median amount in a single pass, with a rank error of at most 0.2%."""
    return clusters.amount_sketches(_load_cluster_members(spark, data_dir))
