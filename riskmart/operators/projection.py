"""Two-dimensional PCA projection of the scaled rows."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from riskmart.functions.expressions import (
    double,
    is_among,
    named_columns,
    total,
    weighted_sum,
)
from riskmart.operators.ordering import order_by_id
from riskmart.operators.scaling import Z_COLUMNS
from riskmart.sources.workspace import materialize

MAX_PLOTTED_POINTS = 800
_ID_BUCKET_BITS = 16


def principal_components(scaled_df: DataFrame) -> tuple[np.ndarray, float]:
    """Return the first two components and their explained variance ratio, from one aggregation of the 36 covariances.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    covariance_exprs = (
        f"coalesce(avg({a} * {b}), 0)"
        for a, b in combinations_with_replacement(Z_COLUMNS, 2)
    )
    covariance = np.zeros((len(Z_COLUMNS),) * 2)
    covariance[np.triu_indices_from(covariance)] = scaled_df.selectExpr(
        f"array({', '.join(covariance_exprs)})"
    ).first()[0]
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    components = eigenvectors.T[::-1][:2]
    dominant_loadings = components[[0, 1], np.abs(components).round(12).argmax(axis=1)]
    variance_ratio = (
        eigenvalues[-2:].sum() / eigenvalues.sum() if eigenvalues.any() else 0.0
    )
    return components * np.sign(dominant_loadings)[:, None], float(variance_ratio)


def project(scaled_df: DataFrame) -> DataFrame:
    """Add each row's coordinates ``pc1`` and ``pc2``, and the components' combined ``explained_variance`` ratio."""
    components, variance_ratio = principal_components(scaled_df)
    pc1, pc2 = (weighted_sum(Z_COLUMNS, component) for component in components)
    return scaled_df.select(
        "*", *named_columns(pc1=pc1, pc2=pc2, explained_variance=double(variance_ratio))
    )


def sample_plot_ids(df: DataFrame) -> DataFrame:
    """Return the ``tx_id`` of at most 800 rows, evenly spaced from the first to the last.

    Rows are counted per id bucket, and only the buckets that contain a sampled row are sorted.
    """
    ids_df = df.selectExpr(
        "tx_id", f"shiftright(bigint(tx_id), {_ID_BUCKET_BITS}) AS stretch"
    )
    bucket_sizes_df = materialize(
        ids_df.groupBy("stretch").agg(*named_columns(size="count(*)"))
    )
    last_index = max(bucket_sizes_df.selectExpr(total("size")).first()[0] - 1, 1)
    num_intervals = MAX_PLOTTED_POINTS - 1
    sample_indices = {
        point * last_index // num_intervals for point in range(MAX_PLOTTED_POINTS)
    }
    next_point_expr = (
        f"(first_place * {num_intervals} + {last_index - 1}) div {last_index}"
    )
    sampled_buckets_df = (
        order_by_id(bucket_sizes_df, "stretch")
        .running_totals(reached="size")
        .selectExpr("stretch", "reached - size AS first_place", "reached")
        .filter(f"({next_point_expr}) * {last_index} div {num_intervals} < reached")
    )
    sampled_df = (
        ids_df.join(broadcast(sampled_buckets_df), "stretch")
        .selectExpr(
            "tx_id",
            "first_place + row_number() OVER (PARTITION BY stretch ORDER BY tx_id) - 1 AS place",
        )
        .filter(is_among("place", sample_indices))
    )
    return broadcast(sampled_df.select("tx_id"))


def mark_plotted(df: DataFrame) -> DataFrame:
    """Add ``is_plotted``, true for the rows sampled for plotting. Only the ids are shuffled to select them."""
    plotted_ids_df = sample_plot_ids(df).withColumn("is_plotted", lit(True))
    return df.join(plotted_ids_df, "tx_id", "left").fillna({"is_plotted": False})
