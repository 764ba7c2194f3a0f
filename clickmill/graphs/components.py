"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.scaling.joins import salted_join
from clickmill.session import snapshot


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = salted_join(edges, _min_parents(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root (the minimum node), as ``(node, parent)``.

    ``edges`` are ``(node, parent)`` rows with ``parent < node``. Root nodes have no output row.
    """
    edges = snapshot(edges.distinct())
    while not _is_star_forest(edges):
        edges = snapshot(_small_star(snapshot(_large_star(edges))))
    return edges
