"""Entry points that run each audit and analysis on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.analytics import (
    affinity,
    browsing,
    delivery,
    products,
    purchases,
    revenue,
    sessions,
    sketches,
    traffic,
    users,
    visits,
)
from clickmill.operators import metrics
from clickmill.session import new_work_path
from clickmill.sources.tables import read_bronze, read_silver


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message log offset ranges that are missing from the bronze layer."""
    return delivery.offset_gaps(read_bronze(spark, data_dir))


def user_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose events arrived out of order or span multiple partitions."""
    return delivery.find_out_of_order_users(read_bronze(spark, data_dir))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag to decide how long to wait for a day's late events."""
    return delivery.ingest_lags(read_bronze(spark, data_dir))


def gold_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving events changed daily metrics after the midnight cutoff."""
    return delivery.late_restatements(read_bronze(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours where traffic drops to a third of, or reaches triple, its time-of-day baseline."""
    return traffic.hourly_anomalies(read_silver(spark, data_dir))


def suspect_bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected bots: users whose event rate is too high for a human."""
    return traffic.detect_bots(read_silver(spark, data_dir))


def daily_metrics_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics excluding bots, whose views lower conversion rates."""
    events = read_silver(spark, data_dir).select(
        "user_id", "event_ts", "event_date", "event_type", "price"
    )
    return metrics.daily_metrics(traffic.exclude_bots(events))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day for capacity planning."""
    return traffic.concurrent_sessions(read_silver(spark, data_dir))


def top_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 30 full category paths by revenue."""
    return revenue.top_category_paths(read_silver(spark, data_dir))


def category_tree_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funnel metrics to every node of the category tree, with a grand total."""
    return revenue.category_tree_funnel(read_silver(spark, data_dir))


def brand_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands within each top-level category by funnel metrics and revenue share."""
    return revenue.brand_funnel(read_silver(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products by revenue in each top-level category."""
    return revenue.top_products(read_silver(spark, data_dir))


def category_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily revenue trend over the reporting month."""
    return revenue.category_trend(read_silver(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue with cumulative share, for Pareto analysis."""
    return revenue.revenue_concentration(read_silver(spark, data_dir))


def daily_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild orders from purchase events, and report their value and size by day."""
    return revenue.daily_orders(read_silver(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history from event prices."""
    return products.price_history(read_silver(spark, data_dir))


def category_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category metrics, imputing missing codes from events with the same category ID."""
    return products.imputed_category_metrics(read_silver(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's duration, funnel metrics, revenue, and entry and exit products."""
    return sessions.session_summary(read_silver(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered funnel: view, then cart, then purchase within one session."""
    return sessions.ordered_funnel(read_silver(spark, data_dir))


def session_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by their observed sequence of funnel stages."""
    return sessions.path_patterns(read_silver(spark, data_dir))


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits with a 30-minute inactivity timeout."""
    return visits.inactivity_visits(read_silver(spark, data_dir))


def direct_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases with no cart event, which can push conversion rates above 100%."""
    return purchases.direct_purchases(read_silver(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List abandoned cart items and whether the user purchased them later."""
    return purchases.abandoned_carts(read_silver(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from first view to purchase by category."""
    return purchases.time_to_purchase(read_silver(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last other product its buyer viewed in the prior 7 days."""
    return purchases.purchase_attribution(read_silver(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return users.cohort_retention(read_silver(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new users and its exact 1-day, 7-day and 28-day active users."""
    return users.rolling_active_users(read_silver(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return users.rfm_scores(read_silver(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users that are linked through shared session tokens."""
    return users.linked_users(read_silver(spark, data_dir))


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's top five co-viewed products by shared session count."""
    return affinity.co_viewed_products(read_silver(spark, data_dir))


def frequent_basket_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs and triples that are frequently carted or purchased together."""
    return affinity.frequent_itemsets(read_silver(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the page transition graph."""
    return browsing.product_pagerank(read_silver(spark, data_dir))


def product_browse_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of products browsed together, independently of the category tree."""
    return browsing.browse_communities(read_silver(spark, data_dir))


def purchase_chain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a purchase within ten steps of each product page."""
    return browsing.purchase_probabilities(read_silver(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for view, cart and purchase events per category."""
    return sketches.price_quantiles(read_silver(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter users and products in the bronze layer using bounded memory."""
    return sketches.heavy_hitters(read_bronze(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of top-level categories."""
    return sketches.audience_overlap(read_silver(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users by day, week and month from stored daily sketches."""
    daily_sketches = sketches.store_user_sketches(
        read_silver(spark, data_dir), new_work_path(spark, "users")
    )
    return sketches.active_users(daily_sketches)
