"""Purchase analytics: direct purchases, cart abandonment, time to purchase and attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.analytics.sessions import session_events
from clickmill.functions.funnel import is_cart, is_purchase, is_view, revenue
from clickmill.functions.numbers import exact_sum, percent
from clickmill.functions.times import DAY, MICROS, seconds_between
from clickmill.scaling.joins import join_null_safe, lookup_join
from clickmill.scaling.quantiles import histogram_percentiles
from clickmill.scaling.scans import (
    MergeableAggregate,
    with_hot_block,
    with_preceding_aggregates,
)
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize, snapshot

_SESSION_PRODUCT_KEY = (*SESSION_KEY, "product_id")
_USER_PRODUCT_KEY = ["user_id", "product_id"]


def direct_purchases(events: DataFrame) -> DataFrame:
    """Count purchases by category as carted, direct (not carted in the session) or sessionless."""
    items = (
        events.filter(is_cart() | is_purchase())
        .groupBy(*_SESSION_PRODUCT_KEY, "category_l1")
        .agg(
            F.count_if(is_purchase()).alias("n"),
            revenue(),
            F.bool_or(is_cart()).alias("in_cart"),
        )
        # The cart event may have a different category, so check all of the item's category rows.
        .withColumn(
            "in_cart",
            F.bool_or("in_cart").over(Window.partitionBy(*_SESSION_PRODUCT_KEY)),
        )
        .filter(F.col("n") > 0)
    )
    has_session = F.col("user_session").isNotNull()
    is_direct = has_session & ~F.col("in_cart")

    def count_purchases_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    category_totals = items.groupBy("category_l1").agg(
        F.sum("n").alias("purchases"),
        count_purchases_if(has_session & F.col("in_cart")).alias("carted_purchases"),
        count_purchases_if(is_direct).alias("direct_purchases"),
        count_purchases_if(~has_session).alias("sessionless_purchases"),
        exact_sum(F.when(is_direct, F.col("revenue"))).alias("direct_revenue"),
    )
    return category_totals.withColumn(
        "direct_pct", percent("direct_purchases", "purchases")
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return each session's abandoned cart items and when the user later purchased them, if ever."""
    rows = session_events(events).filter(is_cart() | is_purchase())
    abandoned_items = (
        rows.groupBy(*_SESSION_PRODUCT_KEY)
        .agg(
            F.max(F.when(is_cart(), F.struct("event_ts", "price"))).alias("cart"),
            F.count_if(is_cart()).alias("n_carts"),
            F.max(F.when(is_purchase(), F.col("event_ts"))).alias("bought_ts"),
        )
        .filter(
            F.col("bought_ts").isNull() | (F.col("bought_ts") < F.col("cart.event_ts"))
        )
        .select(*_SESSION_PRODUCT_KEY, "cart.*", "n_carts")
    )
    purchases = rows.filter(is_purchase()).select(*_SESSION_PRODUCT_KEY, "event_ts")
    is_abandoned = F.col("n_carts").isNotNull()
    # In descending time order, a cart row is preceded by exactly the purchases made at or after it.
    order = [F.desc("event_ts"), is_abandoned]
    carts_and_purchases = snapshot(
        abandoned_items.unionByName(purchases, allowMissingColumns=True)
    )
    timeline = with_preceding_aggregates(
        with_hot_block(carts_and_purchases, _USER_PRODUCT_KEY, order, "block"),
        keys=_USER_PRODUCT_KEY,
        block=F.col("block"),
        order=order,
        recovered_ts=MergeableAggregate(
            F.min, F.when(~is_abandoned, F.col("event_ts"))
        ),
    )
    last_cart_ts = F.col("event_ts").alias("last_cart_ts")
    abandoned = timeline.filter(is_abandoned)
    return abandoned.select(
        *_SESSION_PRODUCT_KEY, last_cart_ts, "n_carts", "price", "recovered_ts"
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Summarise seconds from a user's first view of a product to first purchase, by category."""
    timestamped = events.filter(F.col("event_ts").isNotNull())
    nulls_last_key = F.struct("event_ts", F.col("category_l1").isNull(), "category_l1")
    first_purchases = (
        timestamped.filter(is_purchase())
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min(nulls_last_key).alias("purchase"))
    )
    first_views = (
        timestamped.filter(is_view())
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min("event_ts").alias("seen_ts"))
    )
    delay = seconds_between("seen_ts", "purchase.event_ts").alias("delay")
    histogram = materialize(
        first_purchases.join(first_views, _USER_PRODUCT_KEY)
        .filter(F.col("seen_ts") <= F.col("purchase.event_ts"))
        .groupBy("purchase.category_l1", delay)
        .count()
    )
    totals = histogram.groupBy("category_l1").agg(
        F.sum("count").alias("conversions"),
        (F.sum(F.col("delay").cast("double") * F.col("count")) / F.sum("count")).alias(
            "mean_seconds"
        ),
    )
    percentile_levels = {"p50_seconds": 50, "p90_seconds": 90}
    percentiles = histogram_percentiles(
        histogram, ["category_l1"], "delay", percentile_levels
    )
    return join_null_safe(totals, percentiles, ["category_l1"])


def _attribution_timeline(
    events: DataFrame, purchase: Column, lookback_seconds: int
) -> DataFrame:
    """Union buyers' views with each purchase's window markers: ``side`` -1 (start) and 1 (end)."""
    timestamped = events.filter(F.col("event_ts").isNotNull())
    window_start = F.timestamp_micros(
        F.unix_micros("event_ts") - lookback_seconds * MICROS
    )
    markers = timestamped.filter(is_purchase()).select(
        "user_id",
        "product_id",
        purchase,
        F.stack(F.lit(2), window_start, F.lit(-1), "event_ts", F.lit(1)).alias(
            "event_ts", "side"
        ),
    )
    # Views that differ only in their session must still be able to fall into different blocks.
    tie_breaker = F.hash("user_session").alias("tie_breaker")
    views = timestamped.filter(is_view()).select(
        "user_id", "product_id", "event_ts", tie_breaker
    )
    buyers = timestamped.filter(is_purchase()).select("user_id").distinct()
    buyer_views = lookup_join(views, buyers, ["user_id"], "semi")
    return snapshot(markers.unionByName(buyer_views, allowMissingColumns=True))


def purchase_attribution(
    events: DataFrame, lookback_seconds: int = 7 * DAY
) -> DataFrame:
    """Return each purchase's touch count and last-touch attribution.

    A touch is a view of another product by the buyer within the lookback window. Joining purchases
    to views would be quadratic for a heavy user, so touch counts are differences of running counts:
    all views in the window, minus those of the purchased product. The source is the last view or,
    if that is of the purchased product, the latest earlier view of a different product.
    """
    purchase = F.struct(*_SESSION_PRODUCT_KEY, "event_time", "price").alias("purchase")
    timeline = _attribution_timeline(events, purchase, lookback_seconds)
    is_marker = F.col("side").isNotNull()
    # On timestamp ties, markers sort first and the lowest product ID sorts last so it is selected.
    order = ["event_ts", ~is_marker, F.desc("product_id")]
    timeline = with_hot_block(timeline, ["user_id"], order, "block")
    running_views = MergeableAggregate(F.sum, F.when(~is_marker, 1))

    def prefix_scan(
        df: DataFrame, *keys: str, **aggregates: MergeableAggregate
    ) -> DataFrame:
        return with_preceding_aggregates(df, keys, F.col("block"), order, **aggregates)

    view = F.when(
        ~is_marker, F.struct("event_ts", F.bitwise_not("product_id"), "product_id")
    )
    product_changed = F.col("last_view.product_id") != F.col("product_id")
    by_user = prefix_scan(
        timeline,
        "user_id",
        views=running_views,
        last_view=MergeableAggregate(F.max, view),
    )
    referring_view = MergeableAggregate(
        F.max, F.when(~is_marker & product_changed, F.col("last_view"))
    )
    source = F.when(product_changed, F.col("last_view")).otherwise(F.col("came_from"))
    signed_views = F.col("side") * F.col("views")

    all_product_counts = (
        prefix_scan(by_user, "user_id", came_from=referring_view)
        .filter(is_marker)
        .select(
            "purchase",
            signed_views.alias("n"),
            F.when(F.col("side") == 1, source).alias("source"),
        )
    )
    same_product_counts = (
        prefix_scan(timeline, "user_id", "product_id", views=running_views)
        .filter(is_marker)
        .select("purchase", (-signed_views).alias("n"))
    )
    null_ts_purchases = events.filter(
        is_purchase() & F.col("event_ts").isNull()
    ).select(purchase)
    has_touches = F.sum("n") > 0
    return (
        all_product_counts.unionByName(same_product_counts, allowMissingColumns=True)
        .unionByName(null_ts_purchases, allowMissingColumns=True)
        .select("purchase.*", "n", "source")
        .groupBy(*_SESSION_PRODUCT_KEY, "event_time", "price")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_touches"),
            F.when(has_touches, F.max("source.product_id")).alias("source_product"),
            F.when(has_touches, F.max("source.event_ts")).alias("source_ts"),
        )
    )
