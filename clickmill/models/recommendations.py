"""Recommend unseen products from a mixture of category affinity and overall demand.

A user's next product is modelled as: pick a ranking scope, then a product by its share of demand in
that scope. There is one scope per category id, weighted by the user's affinity for it, plus a global
scope containing all products. In any scope, a user's best unseen products rank within the top ``n``
plus the number they have already seen there. Scoring only those candidates gives the exact top ``n``,
at a cost that scales with the interaction history rather than with users times products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.analytics.products import mode_per_product
from clickmill.functions.funnel import is_cart, is_purchase
from clickmill.models import DEFAULT_CUTOFF
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.scans import with_row_number
from clickmill.session import materialize

# Overall demand has the same weight as this many viewed products in the user's history.
_OVERALL_WEIGHT = 10

_RANKING_KEY = ["is_overall", "category_id"]
_RANKS_PER_ARRAY = 4_096


def _expand_ranking_scopes(df: DataFrame) -> DataFrame:
    expanded = df.withColumn("is_overall", F.explode(F.lit([False, True])))
    return expanded.withColumn(
        "category_id", F.when(~F.col("is_overall"), F.col("category_id"))
    )


def _rank_products_by_demand(products: DataFrame) -> DataFrame:
    """Return each product's 1-based demand rank (``depth``) and ``share`` of demand per scope."""
    scoped = _expand_ranking_scopes(products)
    totals = scoped.groupBy(*_RANKING_KEY).agg(F.sum("demand").alias("total"))
    ranked = with_row_number(
        scoped, "depth", [F.desc("demand"), "product_id"], _RANKING_KEY
    )
    share = (F.col("demand") / F.col("total")).alias("share")
    return lookup_join(ranked, totals, _RANKING_KEY).select(
        *_RANKING_KEY, "depth", "product_id", "demand", share
    )


def _get_candidate_ranks(interactions: DataFrame, n: int) -> DataFrame:
    """Return the candidate ranks (``depth``) and affinity (``taste``) for each user and scope."""
    start, max_rank = F.col("start"), F.col("deepest")
    return (
        _expand_ranking_scopes(interactions)
        .groupBy("user_id", *_RANKING_KEY)
        .agg(F.sum("interest").alias("taste"), (F.count("*") + n).alias("deepest"))
        # Explode in chunks to avoid a huge array for a bot that has seen every product.
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), max_rank - 1, F.lit(_RANKS_PER_ARRAY))),
        )
        .withColumn("stop", F.least(start + _RANKS_PER_ARRAY, max_rank))
        .select(
            "user_id",
            *_RANKING_KEY,
            "taste",
            F.explode(F.sequence(start + 1, "stop")).alias("depth"),
        )
    )


def recommend(
    events: DataFrame, cutoff: date = DEFAULT_CUTOFF, n: int = 10
) -> DataFrame:
    """Return the top ``n`` unseen products for each user active before ``cutoff``."""
    history = events.filter(F.col("event_date") < cutoff)
    interest = F.max(F.when(is_purchase(), 3).when(is_cart(), 2).otherwise(1)).alias(
        "interest"
    )
    interactions = materialize(history.groupBy("user_id", "product_id").agg(interest))
    products = materialize(
        interactions.groupBy("product_id")
        .agg(F.sum("interest").alias("demand"))
        .join(mode_per_product(history, "category_id"), "product_id", "left")
    )
    total_demand = products.agg(F.sum("demand")).first()[0] or 1

    candidates = _get_candidate_ranks(
        lookup_join(interactions, products, ["product_id"]), n
    )
    affinity_score = F.when(F.col("is_overall"), 0.0).otherwise(
        F.col("taste") * F.col("share")
    )
    score = affinity_score + _OVERALL_WEIGHT * F.col("demand") / total_demand
    scored = lookup_join(
        candidates, _rank_products_by_demand(products), [*_RANKING_KEY, "depth"]
    ).withColumn("score", score)
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        scored.unionByName(interactions, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.count("interest").alias("times_seen"))
        .filter(F.col("times_seen") == 0)
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "score",
        )
        .filter(F.col("place") <= n)
    )
