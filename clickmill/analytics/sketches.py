"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import week_start
from clickmill.operators.metrics import filter_categorised
from clickmill.session import materialize
from clickmill.sources import parquet

# 2^14 registers or entries give a standard error of 0.8%.
_SKETCH_LG_K = 14

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# Tracking this many keys bounds each count's error at about 0.02% of the total row count.
_MAX_TRACKED_KEYS = 10_000


def store_user_sketches(events: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one HyperLogLog sketch of user IDs per date and category."""
    sketches = (
        events.filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "category_l1")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("user_id", _SKETCH_LG_K).alias("users"),
        )
        .withColumn("month", F.trunc("event_date", "month"))
    )
    parquet.replace_table(sketches, path, by="month")
    return parquet.read_parquet(events.sparkSession, path, sketches.schema)


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users per category from stored sketches."""
    period_starts = {
        "day": F.col("event_date"),
        "week": week_start("event_date"),
        "month": F.col("month"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["category_l1", "n_events", "users"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "category_l1")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def price_quantiles(events: DataFrame) -> DataFrame:
    """Compute the price range and approximate quartiles and p99 by category and event type."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    price_stats = events.groupBy("category_l1", "event_type").agg(
        F.count("*").alias("n_events"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.percentile_approx("price", list(quantiles.values()), _RANK_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {name: F.col("quantiles")[i] for i, name in enumerate(quantiles)}
    return price_stats.withColumns(quantile_cols).drop("quantiles")


def heavy_hitters(
    df: DataFrame,
    keys: tuple[str, ...] = ("user_id", "product_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each key column's non-null rows.

    Counts are approximate, so the threshold is lowered by 10% to avoid false negatives.
    """
    threshold = 0.9 * min_share
    max_hitters = math.ceil(1 / threshold)

    key_values = df.unpivot([], list(keys), "key_name", "key_value").dropna()
    max_tracked = max(_MAX_TRACKED_KEYS, 40 * max_hitters)
    top_k = F.call_function(
        "approx_top_k", F.col("key_value"), F.lit(2 * max_hitters), F.lit(max_tracked)
    )
    return (
        key_values.groupBy("key_name")
        .agg(top_k.alias("top"), F.count("*").alias("n_rows"))
        .select("key_name", F.inline("top").alias("key_value", "approx_rows"), "n_rows")
        .filter(F.col("approx_rows") >= threshold * F.col("n_rows"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of top-level categories.

    Events are aggregated to one theta sketch per category, so only the sketches are self-joined.
    """
    category_window = Window.orderBy("category_l1")
    audiences = materialize(
        filter_categorised(events)
        .groupBy("category_l1")
        .agg(F.theta_sketch_agg("user_id", _SKETCH_LG_K))
        .withColumn("number", F.row_number().over(category_window))
    )
    left_number = F.explode(F.sequence(F.lit(1), F.col("number") - 1))
    left = audiences.toDF("category_a", "a", "number")
    right = (
        audiences.toDF("category_b", "b", "number")
        .filter("number > 1")
        .withColumn("number", left_number)
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _SKETCH_LG_K))
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return left.join(right, "number").select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )
