"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and long paths shrink geometrically instead of by one hop per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.relational import join_dimension
from tickloom.session import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` holds undirected (`node`, `neighbour`) pairs. Root nodes have no row of their own in the result.
    """
    oriented_edges = edges.select(
        F.greatest("node", "neighbour"), F.least("node", "neighbour")
    ).toDF("node", "neighbour")
    edges = checkpoint_dataframe(
        oriented_edges.filter(F.col("node") != F.col("neighbour")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("neighbour").alias("least"))
        .withColumnRenamed("node", "neighbour")
    )
    return join_dimension(edges, min_neighbours, ["neighbour"]).select(
        "node", F.coalesce("least", "neighbour").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("neighbour").alias("least"))
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    edges_with_min = join_dimension(edges, min_neighbours, ["node"], "inner")
    return edges_with_min.select(
        source_node.alias("node"), F.col("least").alias("neighbour")
    ).distinct()
