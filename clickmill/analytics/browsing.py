"""Graph analytics on transitions between product pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.analytics.sessions import session_events
from clickmill.functions.funnel import is_purchase, is_view
from clickmill.graphs.communities import communities
from clickmill.graphs.edges import Edges
from clickmill.graphs.pagerank import pagerank
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.scans import (
    MergeableAggregate,
    with_hot_block,
    with_preceding_aggregates,
)
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize


def _with_previous_event(events: DataFrame) -> DataFrame:
    """Add the ``previous`` event in each session. Views sort before purchases on timestamp ties."""
    order = ["event_ts", "buys", "product_id"]
    steps = (
        session_events(events)
        .withColumn("buys", is_purchase())
        .select(*SESSION_KEY, *order)
    )
    steps = with_hot_block(steps, SESSION_KEY, order, "block")
    return with_preceding_aggregates(
        steps,
        SESSION_KEY,
        F.col("block"),
        order,
        previous=MergeableAggregate(F.max, F.struct(*order)),
    )


def product_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions from ``source`` to a different ``target`` as edge ``weight``."""
    return (
        _with_previous_event(events)
        .select(
            F.col("previous.product_id").alias("source"),
            F.col("product_id").alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    return edges.select(endpoints, "weight")


def _count_transitions(transitions: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    endpoints = F.stack(F.lit(2), "target", "weight", zero, "source", zero, "weight")
    return (
        transitions.select(endpoints.alias("node", "moves_in", "moves_out"))
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )


def product_pagerank(events: DataFrame) -> DataFrame:
    """Compute each product's PageRank and its incoming and outgoing transition counts."""
    transitions = materialize(product_transitions(events.filter(is_view())))
    return (
        _count_transitions(transitions)
        .join(pagerank(transitions), "node")
        .withColumnRenamed("node", "product_id")
    )


def browse_communities(events: DataFrame) -> DataFrame:
    """Detect communities in the transition graph, each identified by its lowest product ID."""
    transitions = materialize(product_transitions(events.filter(is_view())))
    members = communities(symmetrize_edges(transitions))
    community_stats = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    n_transitions = (F.col("moves_in") + F.col("moves_out")).alias("n_moves")
    return (
        lookup_join(members, community_stats, ["community"])
        .join(_count_transitions(transitions), "node")
        .select(
            F.col("node").alias("product_id"),
            n_transitions,
            "community_id",
            "community_size",
        )
    )


def _view_outcomes(events: DataFrame) -> DataFrame:
    """Build reverse edges from each product to those viewed just before it, counted in ``onward``.

    Each product's self-loop also counts its ``views`` and the ``sales`` directly following them.
    """
    steps = _with_previous_event(events.filter(is_view() | is_purchase()))
    product = F.col("product_id")
    prev_product = F.col("previous.product_id")
    purchased = F.col("buys")
    follows_view = ~F.col("previous.buys")
    outcome = F.when(follows_view, F.when(purchased, "sales").otherwise("onward"))
    outcome_edge = [
        F.when(purchased, prev_product).otherwise(product),
        prev_product,
        outcome,
    ]
    view_edge = [product, product, F.when(~purchased, "views")]
    return (
        steps.select(
            F.stack(F.lit(2), *outcome_edge, *view_edge).alias(
                "source", "target", "kind"
            )
        )
        .filter(F.col("kind").isNotNull())
        .groupBy("source", "target")
        .agg(
            *(
                F.count_if(F.col("kind") == k).alias(k)
                for k in ("views", "sales", "onward")
            )
        )
    )


def purchase_probabilities(events: DataFrame, steps: int = 10) -> DataFrame:
    """Compute each page's purchase probability at the next step and within ``steps`` views."""
    outcomes = Edges(_view_outcomes(events))

    def aggregate_probabilities(edges: DataFrame) -> DataFrame:
        expected_purchases = F.sum(F.col("sales") + F.col("onward") * F.col("chance"))
        return edges.groupBy(F.col("target").alias("node")).agg(
            F.sum("views").alias("views"),
            (F.sum("sales") / F.sum("views")).alias("next_step_probability"),
            (expected_purchases / F.sum("views")).alias("chance"),
        )

    probabilities = aggregate_probabilities(
        outcomes.table.withColumn("chance", F.lit(0.0))
    )
    for _ in range(steps - 1):
        probabilities = aggregate_probabilities(
            outcomes.carry(probabilities.select("node", "chance"))
        )
    return probabilities.withColumnsRenamed(
        {"node": "product_id", "chance": "purchase_probability"}
    )
