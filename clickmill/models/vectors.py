"""Product embeddings in which substitutes have similar vectors.

Uses a random projection of the product transition graph, following Chen et al., "Fast and Accurate
Network Embeddings via Very Sparse Random Projection" (2019): vectors are initialised randomly
and propagated between neighbours for a few hops. Unlike MLlib's Word2Vec, this never holds the
vectors of all products in one process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.analytics.browsing import symmetrize_edges, product_transitions
from clickmill.analytics.sessions import session_events
from clickmill.graphs.edges import Edges
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize


def _random_coordinate(axis: int) -> Column:
    """Hash the product and axis to a deterministic, non-zero value between -1 and 1."""
    return (F.pmod(F.xxhash64("node", F.lit(axis)), F.lit(2_000)) - 999.5) / 1_000


def build_product_embeddings(
    events: DataFrame, dimensions: int = 32, min_sessions: int = 5, hops: int = 3
) -> DataFrame:
    """Build an L2-normalised ``embedding`` for each product in at least ``min_sessions`` sessions."""
    products = materialize(
        session_events(events)
        .groupBy(F.col("product_id").alias("node"))
        .agg(F.count_distinct(*SESSION_KEY).alias("n_sessions"))
    )
    # A low-weight self-loop lets an isolated product keep its own vector.
    self_loops = products.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )
    edges = symmetrize_edges(product_transitions(events))
    graph = Edges(edges.unionByName(self_loops.withColumn("weight", F.lit(0.1))))

    axis_cols = [f"axis_{axis}" for axis in range(dimensions)]
    vectors = graph.table.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    vectors = vectors.withColumns(
        {name: _random_coordinate(i) for i, name in enumerate(axis_cols)}
    )
    for hop in range(hops):
        # Normalise by degree so that highly connected best sellers do not dominate.
        norm_weight = F.col("weight") / (F.col("degree") if hop else F.sqrt("degree"))
        vectors = (
            graph.carry(vectors)
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.sum("weight").alias("degree"),
                *(F.sum(norm_weight * F.col(c)).alias(c) for c in axis_cols),
            )
        )

    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        products.filter(F.col("n_sessions") >= min_sessions)
        .join(vectors.select("node", F.array(*axis_cols).alias("vector")), "node")
        .withColumn("length", F.sqrt(squared_norm))
        .select(
            F.col("node").alias("product_id"),
            "n_sessions",
            F.array(
                *(F.col("vector")[i] / F.col("length") for i in range(dimensions))
            ).alias("embedding"),
        )
    )
