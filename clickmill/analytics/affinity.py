"""Product co-view and market basket analysis. Sessions of any size are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.funnel import is_cart, is_purchase, is_view
from clickmill.scaling import pairs
from clickmill.scaling.joins import lookup_join, prefilter_by_keys
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize


def _session_products(events: DataFrame) -> DataFrame:
    rows = events.filter(F.col("user_session").isNotNull())
    return materialize(rows.select(*SESSION_KEY, "product_id").distinct())


def _count_shared_sessions(members: DataFrame, n: int) -> DataFrame:
    """Return exact co-occurrence counts for all pairs that could rank in a product's top ``n``.

    A candidate either shares a regular session with the product, or ranks in its top ``n`` over
    the large sessions alone. The latter lookup takes ``n + 1`` because self-pairs are dropped.
    """
    oversized = pairs.find_oversized_sets(members, SESSION_KEY)
    shared_sessions = F.count("user_session").alias("shared_sessions")
    n_large_sets = pairs.cheapest_giant_count(
        members, oversized, SESSION_KEY, "product_id"
    )
    if not n_large_sets:
        session_pairs = pairs.generate_tiled_pairs(
            members, oversized, SESSION_KEY, "product_id"
        )
        return session_pairs.groupBy("low", "high").agg(shared_sessions)

    bitmaps = pairs.LargeSetBitmaps(
        members, oversized, SESSION_KEY, "product_id", n_large_sets
    )
    large_set_pairs = (
        bitmaps.leading_partners(n + 1)
        .filter("item != partner")
        .select(
            F.least("item", "partner").alias("low"),
            F.greatest("item", "partner").alias("high"),
        )
    )
    counts = (
        pairs.generate_tiled_pairs(
            bitmaps.other_members, oversized, SESSION_KEY, "product_id"
        )
        .unionByName(large_set_pairs, allowMissingColumns=True)
        .groupBy("low", "high")
        .agg(shared_sessions)
    )
    return bitmaps.added_to(materialize(counts), ["low", "high"], "shared_sessions")


def co_viewed_products(events: DataFrame, n: int = 5) -> DataFrame:
    """Return each product's top ``n`` co-viewed products, ranked by shared session count."""
    members = _session_products(events.filter(is_view()))
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "product_id", "other_product"
    )
    pair_counts = _count_shared_sessions(members, n).select(
        symmetric_pairs, "shared_sessions"
    )
    top_pairs = pairs.top_n_per_key(
        pair_counts, ["product_id"], [F.desc("shared_sessions"), "other_product"], n
    )
    confidence = (F.col("shared_sessions") / F.col("count")).alias("confidence")
    with_totals = top_pairs.join(members.groupBy("product_id").count(), "product_id")
    return with_totals.select(
        "product_id", "place", "other_product", "shared_sessions", confidence
    )


def _find_frequent_itemsets(members: DataFrame, min_baskets: int) -> DataFrame:
    """Find pairs and triples in at least ``min_baskets`` baskets with a level-wise (Apriori) search.

    Fewer than ``min_baskets`` large baskets are excluded from candidate generation, so every
    frequent itemset still occurs in another basket. Excluded baskets only add to candidate counts.
    """
    oversized = pairs.find_oversized_sets(members, SESSION_KEY)
    bitmaps = None
    if n_large_sets := min(oversized.count(), min_baskets - 1):
        bitmaps = pairs.LargeSetBitmaps(
            members, oversized, SESSION_KEY, "product_id", n_large_sets
        )
        members = bitmaps.other_members

    def count_frequent(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        counts = occurrences.groupBy(*item_cols).agg(F.count("*").alias("n_baskets"))
        if bitmaps:
            counts = bitmaps.added_to(counts, item_cols, "n_baskets")
        return counts.filter(F.col("n_baskets") >= min_baskets)

    pair_cols = ["product_a", "product_b"]
    basket_pairs = pairs.generate_tiled_pairs(
        members, oversized, SESSION_KEY, "product_id"
    ).toDF(*SESSION_KEY, *pair_cols)
    frequent_pairs = materialize(count_frequent(basket_pairs, *pair_cols))

    # A candidate triple joins two frequent pairs in the same basket that share their first product.
    # Prune it unless the other two products also form a frequent pair.
    prefix = [*SESSION_KEY, "product_a"]
    pruned_pairs = materialize(
        lookup_join(basket_pairs, frequent_pairs.select(*pair_cols), pair_cols, "semi")
    )
    triples = pairs.generate_tiled_pairs(
        pruned_pairs,
        pairs.find_oversized_sets(pruned_pairs, prefix),
        prefix,
        "product_b",
    )
    suffix = ["product_b", "product_c"]
    triples = prefilter_by_keys(
        triples.toDF(*prefix, *suffix),
        frequent_pairs.select(*pair_cols).toDF(*suffix),
        suffix,
    )
    frequent_triples = count_frequent(triples, *pair_cols, "product_c")
    return frequent_pairs.unionByName(frequent_triples, allowMissingColumns=True)


def frequent_itemsets(
    events: DataFrame, support_denominator: int = 20_000
) -> DataFrame:
    """Return sets of two or three products carted or purchased together, with support and lift.

    An itemset must occur in at least two baskets and have support >= ``1 / support_denominator``.
    """
    members = _session_products(events.filter(is_cart() | is_purchase()))
    total_baskets = max(members.select(*SESSION_KEY).distinct().count(), 1)
    min_baskets = max(2, -(-total_baskets // support_denominator))
    item_supports = materialize(
        members.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("product_id", F.col("count") / total_baskets)
    )
    candidates = lookup_join(
        members, item_supports.select("product_id"), ["product_id"], "semi"
    )
    itemsets = materialize(_find_frequent_itemsets(candidates, min_baskets))

    item_cols = ["product_a", "product_b", "product_c"]
    lift = support = F.col("n_baskets") / total_baskets
    for item_col in item_cols:
        itemsets = lookup_join(
            itemsets,
            item_supports.toDF(item_col, f"{item_col}_support"),
            [item_col],
            "left",
        )
        lift = lift / F.coalesce(f"{item_col}_support", F.lit(1.0))
    return itemsets.select(
        *item_cols, "n_baskets", support.alias("support"), lift.alias("lift")
    )
