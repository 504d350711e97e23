"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter. The edge list never grows, and
no node's neighbours are collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tidemark.operators.joins import null_safe_join
from tidemark.scratch import materialize_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to the smallest node in its component, as ``(node, root)``.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = materialize_to_parquet(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return null_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = null_safe_join(edges, _get_min_neighbours(edges), ["high"])
    return edges_with_min.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        col("high").alias("node"), lit(True).alias("is_high")
    ).union(edges.select("low", lit(False)))
    nodes = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
