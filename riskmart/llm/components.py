"""Connected components by iterative graph contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration labels every node with the lowest-hash node among itself and its neighbours. Nodes with the same label
are merged, and fully contracted components are removed. Long chains shrink by a constant factor per iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from riskmart.llm.joins import broadcast_or_salted_join
from riskmart.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a ``label`` identifying a representative node of its component.

    ``edges`` must be materialized and have ``left_id`` and ``right_id`` columns.
    """
    label_maps = []
    while not label_maps or not edges.isEmpty():
        label_maps.append(store(_label_by_min_neighbour(edges)))
        edges = _relabel_nodes(edges, "left_id", label_maps[-1], spread_by="right_id")
        edges = _relabel_nodes(edges, "right_id", label_maps[-1], spread_by="left_id")
        endpoints = least("left_id", "right_id").alias("left_id"), greatest(
            "left_id", "right_id"
        ).alias("right_id")
        edges = store(edges.filter("left_id != right_id").select(*endpoints).distinct())

    labels, *remaining_maps = label_maps
    for label_map in remaining_maps:
        labels = store(_relabel_nodes(labels, "label", label_map, spread_by="node"))
    return labels


def _label_by_min_neighbour(edges: DataFrame) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(xxhash64(node_col).alias("hash"), col(node_col).alias("node"))

    min_endpoint = least(build_sort_key("left_id"), build_sort_key("right_id"))
    endpoints = edges.select(
        explode(array("left_id", "right_id")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("label"))


def _relabel_nodes(
    df: DataFrame, column: str, label_map: DataFrame, spread_by: str
) -> DataFrame:
    new_labels = label_map.select(
        col("node").alias(column), col("label").alias("new_name")
    )
    joined = broadcast_or_salted_join(
        df, new_labels, [column], "left", spread_by=spread_by
    )
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)
