"""Revenue analytics by category, brand, product and order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions import funnel
from clickmill.functions.numbers import exact_sum, percent
from clickmill.functions.times import REPORTING_MONTH, Period, utc_date
from clickmill.operators.metrics import filter_categorised, category_totals
from clickmill.scaling.scans import (
    MergeableAggregate,
    with_preceding_aggregates,
    with_range_block,
)
from clickmill.schemas import CATEGORY_LEVELS, SESSION_KEY


def top_category_paths(events: DataFrame, n: int = 30) -> DataFrame:
    """Return the top ``n`` full category paths by revenue, with their funnel metrics."""
    order = [F.desc("revenue"), "category_code"]
    return (
        events.filter(F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(*funnel.funnel_totals())
        .orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def category_tree_funnel(events: DataFrame) -> DataFrame:
    """Roll up funnel metrics to every node of the category tree; depth 0 is the grand total.

    Events are pre-aggregated by user and leaf category, so only those totals are exploded by depth.
    """
    levels = [F.col(name) for name in CATEGORY_LEVELS]
    leaf_depth = F.coalesce(
        *(F.when(c.isNull(), i) for i, c in enumerate(levels)), F.lit(len(levels))
    )
    node_cols = [
        F.when(F.col("depth") > i, F.col(n)).alias(n)
        for i, n in enumerate(CATEGORY_LEVELS)
    ]
    return (
        filter_categorised(events)
        .groupBy(*levels, "user_id")
        .agg(*funnel.funnel_totals())
        .withColumn("depth", F.explode(F.sequence(F.lit(0), leaf_depth)))
        .groupBy("depth", *node_cols)
        .agg(
            F.count_distinct("user_id").alias("unique_users"),
            *funnel.summed_funnel_totals()
        )
        .select("*", *funnel.conversion_rates())
    )


def brand_funnel(events: DataFrame) -> DataFrame:
    """Compute each brand's funnel metrics and revenue share within each top-level category."""
    category_revenue = exact_sum("revenue", Window.partitionBy("category_l1"))
    share = percent("revenue", category_revenue).alias("share_pct")
    return category_totals(events, "brand").select(
        "*", *funnel.conversion_rates(), share
    )


def top_products(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue in each top-level category."""
    rank_window = Window.partitionBy("category_l1").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        filter_categorised(events)
        .filter(funnel.is_purchase())
        .groupBy("category_l1", "product_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
            exact_sum("price").alias("revenue"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select("category_l1", "place", "product_id", "purchases", "buyers", "revenue")
    )


def aggregate_daily_zero_filled(
    events: DataFrame, period: Period, output_col: str, measure: Column
) -> DataFrame:
    """Aggregate ``measure`` by day for each category seen in ``period``, filling gaps with 0."""
    value = F.coalesce(F.try_element_at("by_day", "event_date"), F.lit(0)).alias(
        output_col
    )
    return (
        filter_categorised(events)
        .filter(period.has_date(F.col("event_date")))
        .groupBy("category_l1", "event_date")
        .agg(measure.alias(output_col))
        .groupBy("category_l1")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("event_date", output_col))
            ).alias("by_day")
        )
        .withColumn(
            "event_date", F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))
        )
        .select("category_l1", "event_date", value)
    )


def category_trend(events: DataFrame, period: Period = REPORTING_MONTH) -> DataFrame:
    """Compute daily, cumulative and 7-day revenue and the week-over-week ratio per category."""
    daily_revenue = aggregate_daily_zero_filled(
        events, period, "revenue", funnel.revenue()
    )
    date_window = Window.partitionBy("category_l1").orderBy("event_date")
    return daily_revenue.withColumns(
        {
            "revenue_to_date": exact_sum("revenue", date_window),
            "revenue_7d": exact_sum("revenue", date_window.rowsBetween(-6, 0)),
            "week_ratio": F.try_divide(
                "revenue", F.lag("revenue", 7).over(date_window)
            ),
        }
    )


def revenue_concentration(events: DataFrame) -> DataFrame:
    """Rank all purchased products by descending revenue, with cumulative revenue share."""
    order = [F.desc("revenue"), "product_id"]
    purchases_by_product = events.filter(funnel.is_purchase()).groupBy("product_id")
    products = with_range_block(
        purchases_by_product.agg(exact_sum("price").alias("revenue")), order, "block"
    )
    total_revenue = products.agg(exact_sum("revenue")).scalar()
    ranked = with_preceding_aggregates(
        products,
        keys=[],
        block=F.col("block"),
        order=order,
        ahead=MergeableAggregate(F.sum, F.lit(1)),
        earned_ahead=MergeableAggregate(F.sum, F.col("revenue")),
    ).fillna(0, ["ahead", "earned_ahead"])
    cumulative_revenue = F.least(
        F.col("earned_ahead") + F.col("revenue"), total_revenue
    )
    return ranked.select(
        "product_id",
        (F.col("ahead") + 1).alias("place"),
        "revenue",
        percent(cumulative_revenue, total_revenue).alias("cumulative_pct"),
    )


def daily_orders(events: DataFrame) -> DataFrame:
    """Compute daily order value and size. An order is a session's purchases at one timestamp."""
    orders = (
        events.filter(funnel.is_purchase() & F.col("event_ts").isNotNull())
        .groupBy(*SESSION_KEY, "event_ts")
        .agg(F.count("*").alias("pieces"), exact_sum("price").alias("value"))
    )
    return orders.groupBy(utc_date("event_ts").alias("order_date")).agg(
        F.count("*").alias("n_orders"),
        F.count_if(F.col("pieces") > 1).alias("multi_piece_orders"),
        F.count_distinct("user_id").alias("buyers"),
        exact_sum("value").alias("revenue"),
        (exact_sum("value") / F.count("*")).alias("mean_order_value"),
        F.avg("pieces").alias("mean_pieces"),
        F.max("value").alias("max_order_value"),
    )
