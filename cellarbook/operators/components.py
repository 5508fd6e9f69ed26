"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in few
iterations even on long chains, and never increases the edge count. Each step is an aggregation and a salted join,
so the neighbours of a high-degree node are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from cellarbook.operators.joins import salted_join
from cellarbook.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the smallest node in its connected component.

    ``edges`` has two columns of the same type and is treated as undirected. The smallest node of each
    component has no row in the result.
    """
    src, dst = (col(column) for column in edges.columns)
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("neighbour")
    )
    current_edges = stage(
        oriented_edges.filter(col("node") != col("neighbour")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = stage(_small_star(stage(_large_star(current_edges))))
    return current_edges.withColumnRenamed("neighbour", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = salted_join(
        edges, min_neighbours, ["neighbour"], spread_by=["node"], how="left"
    )
    return joined.select("node", coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = salted_join(
        edges, _smallest_neighbours(edges), ["node"], spread_by=["neighbour"]
    )
    src = when(col("neighbour") == col("smallest"), col("node")).otherwise(
        col("neighbour")
    )
    return joined.select(
        src.alias("node"), col("smallest").alias("neighbour")
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), count_if(col("end") == 0).alias("downward")
    )
    return degrees.filter((col("downward") > 0) & (col("links") > 1)).isEmpty()
