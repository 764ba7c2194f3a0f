"""Streaming jobs that incrementally update report tables.

Rows are pre-aggregated before any shuffle, and each batch writes only the partitions it changes.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType

from clickmill.functions import funnel, validity
from clickmill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    slot_start,
    time_slot,
    utc_date,
    week_start,
)
from clickmill.operators.metrics import filter_categorised, with_daily_ratios
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.pairs import top_n_per_key
from clickmill.schemas import DAILY_METRICS, extend
from clickmill.session import materialize
from clickmill.sources import parquet
from clickmill.sources.deltas import VersionedTable
from clickmill.sources.upsert import DELETE_MARKER_COLUMN, insert_missing, upsert
from clickmill.streaming.aggregates import aggregate_sink, upsert_sink
from clickmill.streaming.rewrites import rewrite_guarded_sink, find_rewritten_dates
from clickmill.streaming.sinks import StreamTarget, batch_sink

log = logging.getLogger(__name__)

HOURLY_FUNNEL_SCHEMA = (
    "window_start timestamp, window_end timestamp, category_l1 string, "
    "views bigint, carts bigint, purchases bigint, revenue double"
)
TRENDING_PRODUCTS_SCHEMA = (
    "window_start timestamp, place int, product_id bigint, views bigint"
)
HOURLY_QUALITY_SCHEMA = (
    "hour_start timestamp, n_rows bigint, null_users bigint, null_products bigint, "
    "bad_types bigint, bad_prices bigint, invalid_rows bigint, alert boolean"
)

# Each daily row also records the ID of the last batch applied to it.
_LIVE_DAILY_METRICS_SCHEMA = extend(
    DAILY_METRICS, batch_id=LongType(), month=DateType()
)


def _with_week(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a ``week`` partition column. Hourly reports have too few rows for finer partitioning."""
    return rows.withColumn("week", week_start(utc_date(timestamp_col)))


def _update_daily_visitors(
    visitors_df: DataFrame, table: str, rewritten_dates: set[date | None]
) -> None:
    """Insert a batch's new visitors for each date, overwriting the partitions in ``rewritten_dates``."""
    if rewritten_dates:
        replacement_df = visitors_df.filter(
            parquet.partition_filter("event_date", rewritten_dates)
        )
        parquet.replace_partitions(
            replacement_df,
            table,
            emptied=rewritten_dates - parquet.collect_partition_values(replacement_df),
        )
    insert_missing(visitors_df, table)


def _recompute_daily_metrics(
    events: DataFrame, batch_id: int, target: StreamTarget
) -> None:
    spark = events.sparkSession
    visitors_path = f"{target.root}/visitors"
    activity_df = materialize(
        events.groupBy("user_id", "event_date").agg(*funnel.funnel_totals())
    )
    visitors_df = activity_df.select("user_id", "event_date")
    rewritten_dates = find_rewritten_dates(spark, target, batch_id)
    _update_daily_visitors(visitors_df, visitors_path, rewritten_dates)

    existing_df = target.read(spark, _LIVE_DAILY_METRICS_SCHEMA)
    batch_dates = parquet.collect_partition_values(activity_df)
    pending_dates = batch_dates - parquet.collect_partition_values(
        existing_df.filter(F.col("batch_id") == batch_id)
    )
    all_visitors_df = parquet.read_parquet(spark, visitors_path, visitors_df.schema)
    # Existing metrics and the batch supply the funnel totals; only visitor rows have a user_id to count.
    totals_df = (
        existing_df.filter(
            parquet.partition_filter("event_date", pending_dates - rewritten_dates)
        )
        .unionByName(activity_df.drop("user_id"), allowMissingColumns=True)
        .unionByName(all_visitors_df, allowMissingColumns=True)
        .filter(parquet.partition_filter("event_date", pending_dates))
        .groupBy("event_date")
        .agg(F.count("user_id").alias("unique_users"), *funnel.summed_funnel_totals())
    )
    changes_df = with_daily_ratios(totals_df).withColumns(
        {
            "batch_id": F.lit(batch_id).cast("long"),
            "month": F.trunc("event_date", "month"),
        }
    )
    if deleted_dates := rewritten_dates - batch_dates:
        deletes_df = existing_df.filter(
            parquet.partition_filter("event_date", deleted_dates)
        ).withColumn(DELETE_MARKER_COLUMN, F.lit(True))
        changes_df = changes_df.withColumn(
            DELETE_MARKER_COLUMN, F.lit(False)
        ).unionByName(deletes_df)
    upsert(materialize(changes_df), target.table, ["event_date"], by="month")


def keep_daily_metrics(events: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Maintain the daily gold table, recomputing dates that receive late events.

    Spark's streaming ``dropDuplicates`` would send all of a bot's events to one task and keep every
    (user, date) pair in state. Instead, daily users are stored in a table and each batch reads only
    its own dates. On replay, dates that already include the batch are skipped. A date whose source
    files were rewritten is rebuilt from the new files, or deleted if there are none.
    """
    projected_df = events.select("event_date", "user_id", "event_type", "price")
    return batch_sink(
        projected_df,
        target,
        lambda batch_df, batch_id: _recompute_daily_metrics(batch_df, batch_id, target),
    )


def keep_hourly_funnel(events: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Maintain funnel totals per one-hour tumbling window and top-level category."""
    hourly_df = (
        filter_categorised(events)
        .groupBy(F.window("event_ts", "1 hour"), "category_l1")
        .agg(*funnel.funnel_totals())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )
    keys = ["window_start", "category_l1"]
    return upsert_sink(_with_week(hourly_df, "window_start"), target, keys, by="week")


def keep_trending_products(
    events: DataFrame,
    target: StreamTarget,
    top: int = 5,
    length: int = HOUR,
    slide: int = 15 * MINUTE,
) -> DataStreamWriter:
    """Maintain the ``top`` most viewed products per sliding window (``length`` and ``slide`` in seconds).

    A streaming aggregate would keep every (window, product) pair in state indefinitely. Instead,
    view counts are stored in a table per time slot of ``slide`` seconds. Each batch appends its
    updated counts and re-ranks only the windows that overlap its slots.
    """
    if length % slide or length > DAY:
        raise ValueError(
            "A window must last a whole number of slides, and a day at most"
        )
    keys = ["slot", "product_id"]
    slot = F.col("slot")
    max_slot_offset = length // slide - 1
    counts_table = VersionedTable(
        f"{target.root}/views",
        "slot long, product_id long, views long, day date",
        keys,
        "day",
    )
    day = utc_date(F.timestamp_seconds(slot * slide)).alias("day")
    total_views = F.sum("views").alias("views")
    overlapping_windows = F.explode(F.sequence(slot - max_slot_offset, slot)).alias(
        "window"
    )

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = materialize(
            batch_df.groupBy(*keys).agg(
                F.count("*").alias("views"), F.lit(True).alias("is_new")
            )
        )
        batch_slots_df = batch_counts_df.select("slot").distinct()
        required_slots_df = batch_slots_df.select(
            F.explode(F.sequence(slot - max_slot_offset, slot + max_slot_offset)).alias(
                "slot"
            )
        ).distinct()
        date_filter = parquet.partition_filter(
            "day", parquet.collect_partition_values(required_slots_df, day)
        )
        existing_df = counts_table.read(
            batch_df.sparkSession,
            batch_id,
            lambda rows: lookup_join(
                rows.filter(date_filter), required_slots_df, ["slot"], "semi"
            ),
        )
        merged_counts = existing_df.unionByName(
            batch_counts_df, allowMissingColumns=True
        ).groupBy(*keys)
        merged_counts = materialize(
            merged_counts.agg(total_views, F.bool_or("is_new").alias("is_new"))
        )
        counts_table.apply(
            merged_counts.filter("is_new").select(
                "*", day, F.lit(False).alias(DELETE_MARKER_COLUMN)
            ),
            batch_id,
        )

        affected_windows_df = batch_slots_df.select(overlapping_windows).distinct()
        ranking_df = (
            lookup_join(
                merged_counts.select(overlapping_windows, "product_id", "views"),
                affected_windows_df,
                ["window"],
                "semi",
            )
            .groupBy(
                F.timestamp_seconds(F.col("window") * slide).alias("window_start"),
                "product_id",
            )
            .agg(total_views)
        )
        ranking_df = top_n_per_key(
            ranking_df, ["window_start"], [F.desc("views"), "product_id"], top
        )
        upsert(
            materialize(_with_week(ranking_df, "window_start")),
            target.table,
            ["window_start", "place"],
            by="week",
        )

    views_df = events.filter(funnel.is_view() & F.col("event_ts").isNotNull())
    return rewrite_guarded_sink(
        views_df.select(time_slot("event_ts", slide).alias("slot"), "product_id"),
        target,
        update_rankings,
    )


def monitor_quality(
    bronze: DataFrame, target: StreamTarget, max_invalid_pct: int = 5
) -> DataStreamWriter:
    """Count validation failures per hour and log a warning when an hour exceeds ``max_invalid_pct``."""
    failure_conditions = {
        "null_users": F.col("user_id").isNull(),
        "null_products": F.col("product_id").isNull(),
        "bad_types": ~validity.has_allowed_type(),
        "bad_prices": ~validity.has_usable_price(),
        "invalid_rows": ~validity.is_valid(),
    }
    hourly_df = (
        bronze.groupBy(slot_start("event_ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .withColumn(
            "alert", F.col("invalid_rows") * 100 > F.col("n_rows") * max_invalid_pct
        )
    )

    def upsert_and_warn(changes_df: DataFrame) -> None:
        upsert(changes_df, target.table, ["hour_start"], by="week")
        if n_alerts := changes_df.filter("alert").count():
            log.warning("%d hours are over %d%% invalid", n_alerts, max_invalid_pct)

    return aggregate_sink(_with_week(hourly_df, "hour_start"), target, upsert_and_warn)
