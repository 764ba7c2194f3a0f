"""Community detection using a parallel Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then
contracted into a single node and the process repeats on the smaller graph.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.graphs.edges import Edges
from clickmill.session import snapshot

# Moving all nodes at once would make neighbours swap communities indefinitely.
_MOVE_FRACTION = 0.65

# A level has converged once its modularity gain falls below this threshold.
_TOLERANCE = 1e-3
_EPSILON = 1e-12


class _Labelling(NamedTuple):
    """Each node's current ``community`` and best candidate (``rather``), plus the highest-gain node (``keenest``)."""

    nodes: DataFrame
    modularity: float
    keenest: int | None


def _with_self_loops(edges: DataFrame) -> Edges:
    """Sum parallel edges and add zero-weight self-loops so a node's own community is always a candidate."""
    self_loop = F.struct(
        F.col("source").alias("target"), F.lit(0).cast("long").alias("weight")
    )
    with_loops = edges.select(
        "source", F.inline(F.array(F.struct("target", "weight"), self_loop))
    )
    return Edges(
        with_loops.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )


def _evaluate_moves(graph: Edges, labels: DataFrame, total_degree: int) -> _Labelling:
    """Compute the current modularity and find the best candidate community for each node."""
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    node_communities = graph.attach(
        labels.select("node", "community"), volumes, "community"
    )
    is_loop = F.col("source") == F.col("target")
    messages = graph.carry(node_communities)
    # Unless hubs would cause skew, repartition by target so both aggregations and the join share one shuffle.
    candidates = (
        (messages if graph.hubs else messages.repartition("target"))
        .groupBy(F.col("target").alias("node"), "community", "volume")
        .agg(
            F.sum(F.when(~is_loop, F.col("weight")).otherwise(0)).alias("ties"),
            F.sum(F.when(is_loop, F.col("weight"))).alias("loop"),
        )
    )
    is_current = F.col("loop").isNotNull()
    degree_ratio = F.col("degree") / total_degree
    score = F.col("ties") - degree_ratio * (
        F.col("volume") - F.when(is_current, F.col("degree")).otherwise(0)
    )
    nodes = snapshot(
        graph.attach(candidates, labels.select("node", "degree"), "node", graph.hubs)
        .groupBy("node", "degree")
        .agg(
            F.max(F.when(is_current, F.col("community"))).alias("community"),
            F.max(F.struct(score, is_current, "community"))["community"].alias(
                "rather"
            ),
            (F.max(score) - F.max(F.when(is_current, score))).alias("gain"),
            F.max(
                F.when(
                    is_current,
                    F.col("ties") + F.col("loop") - degree_ratio * F.col("volume"),
                )
            ).alias("surplus"),
        )
    )
    totals = nodes.agg(
        F.sum("surplus"),
        F.sum("gain"),
        F.max(F.struct("gain", "node"))["node"].alias("keenest"),
    )
    surplus, gain, max_gain_node = totals.fillna(0).first()
    return _Labelling(
        nodes,
        surplus / total_degree,
        max_gain_node if gain / total_degree > _EPSILON else None,
    )


def _cluster(graph: Edges, total_degree: int) -> DataFrame | None:
    """Run one Louvain level, moving nodes from singleton communities until modularity converges.

    A batch of moves that fails to improve modularity is discarded and retried with fewer nodes. The
    highest-gain node always moves, since moving it alone guarantees a gain. Returns None if no move helps.
    """
    degrees = graph.table.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    initial = best = _evaluate_moves(
        graph, degrees.withColumn("community", F.col("node")), total_degree
    )
    if best.keenest is None:
        return None
    move_fraction = _MOVE_FRACTION
    for attempt in itertools.count():
        sample_hash = F.pmod(F.xxhash64("node", F.lit(attempt)), F.lit(1 << 50)) + 1
        should_move = (sample_hash <= move_fraction * (1 << 50)) | (
            F.col("node") == best.keenest
        )
        moved = best.nodes.withColumn(
            "community",
            F.when(should_move, F.col("rather")).otherwise(F.col("community")),
        )
        candidate = _evaluate_moves(graph, moved, total_degree)
        modularity_gain = candidate.modularity - best.modularity
        if modularity_gain > _EPSILON:
            best = candidate
        else:
            move_fraction /= 2
        if (
            _EPSILON < modularity_gain < _TOLERANCE
            or best.keenest is None
            or move_fraction < _EPSILON
        ):
            return None if best is initial else best.nodes.select("node", "community")


def _relabel(
    graph: Edges, labels: DataFrame, df: DataFrame, *columns: str
) -> DataFrame:
    for column in columns:
        joined = graph.attach(df, labels.toDF(column, "_label"), column)
        df = joined.withColumn(column, F.col("_label")).drop("_label")
    return df


def communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``node``, adding levels until no more communities merge.

    ``edges`` are ``(source, target, weight)`` rows with integer weights, listed in both directions.
    The result is deterministic for a given graph.
    """
    graph = _with_self_loops(edges)
    total_degree = graph.table.agg(F.sum("weight")).first()[0] or 1
    membership = (
        graph.table.filter("source = target")
        .select("source", "target")
        .toDF("node", "community")
    )
    while (labels := _cluster(graph, total_degree)) is not None:
        membership = snapshot(_relabel(graph, labels, membership, "community"))
        graph = _with_self_loops(
            _relabel(graph, labels, graph.table, "source", "target")
        )
    return membership.select("node", "community")
