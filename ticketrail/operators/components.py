"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter, and
a node's neighbours are only aggregated, never collected into a single list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ticketrail.operators.joins import lookup_join
from ticketrail.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum ID in its ``component``.

    Isolated nodes and the minimum-ID node of each component are omitted from the result.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = checkpoint(edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _with_lowest_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum ID among each edge's ``endpoint`` node and that node's neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    return lookup_join(edges, min_neighbours, [endpoint]).withColumn(
        "lowest", coalesce("lowest", endpoint)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-ID neighbours to the minimum-ID node in its neighbourhood."""
    return (
        _with_lowest_neighbour(edges, "low")
        .select("high", "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to its minimum-ID neighbour."""
    relinked_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_lowest_neighbour(edges, "high")
        .select(relinked_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("has_lower")
    )
    return nodes.where((col("has_lower") == 1) & (col("degree") > 1)).isEmpty()
