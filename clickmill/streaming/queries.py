"""Queries that run a streaming job on all available input in a data directory and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickmill.operators.profiling import daily_volume
from clickmill.schemas import BRONZE, DAILY_METRICS, MESSAGES, SILVER
from clickmill.session import new_work_path
from clickmill.sources.tables import read_silver, stream_table
from clickmill.streaming import landing, live_cleaning, live_reports, live_shoppers
from clickmill.streaming.sinks import (
    StreamTarget,
    append_by_date,
    append_sink,
    batch_sink,
    run_available_now,
)


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    job: Callable[[DataFrame, StreamTarget], DataStreamWriter],
    schema_or_reader: (
        StructType | str | Callable[[SparkSession, StreamTarget], DataFrame]
    ),
) -> DataFrame:
    target = StreamTarget(new_work_path(spark, job.__name__))
    run_available_now(job(stream_table(spark, data_dir, source_table), target))
    return (
        schema_or_reader(spark, target)
        if callable(schema_or_reader)
        else target.read(spark, schema_or_reader)
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message, with its partition and offset, into a typed table partitioned by date."""
    return _run_stream_and_read(
        spark, data_dir, "event_messages", landing.land_messages, BRONZE
    )


def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job twice with the same checkpoint; each message is written exactly once."""
    target = StreamTarget(new_work_path(spark, "resume"))
    for _ in range(2):
        run_available_now(
            landing.land_messages(
                stream_table(spark, data_dir, "event_messages"), target
            )
        )
    return target.read(spark, BRONZE)


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot be fully decoded to a dead-letter table for repair and replay."""
    job = landing.keep_dead_letters
    return _run_stream_and_read(
        spark, data_dir, "event_messages", job, landing.DEAD_LETTERS_SCHEMA
    )


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the message log byte for byte, starting from the earliest offset."""
    return _run_stream_and_read(
        spark, data_dir, "event_messages", append_sink, MESSAGES
    )


def bronze_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of already decoded rows to a table partitioned by date."""
    return _run_stream_and_read(
        spark, data_dir, "bronze_events", append_by_date, BRONZE
    )


def batch_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily volume batch report on each micro-batch and sum the results by date."""

    def log_volumes(stream_df: DataFrame, target: StreamTarget) -> DataStreamWriter:
        def write_daily_volume(batch_df: DataFrame, batch_id: int) -> None:
            daily_volume(batch_df).write.parquet(
                f"{target.table}/batch_id={batch_id}", "overwrite"
            )

        return batch_sink(stream_df.select("event_date"), target, write_daily_volume)

    volumes_df = _run_stream_and_read(
        spark, data_dir, "bronze_events", log_volumes, "event_date date, n_events long"
    )
    return volumes_df.groupBy("event_date").agg(F.sum("n_events").alias("n_events"))


def stream_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and timestamp parse failures by event type in each micro-batch of the message log."""
    return landing.profile_batches(
        spark, stream_table(spark, data_dir, "event_messages")
    )


def stream_smoke_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each micro-batch of the message log and sum the counts by event type."""
    sum_exprs = (F.sum(name).alias(name) for name in ("n_events", "n_time_failures"))
    return stream_batch_profile(spark, data_dir).groupBy("event_type").agg(*sum_exprs)


def parse_failure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed messages whose event time cannot be parsed."""
    profiles_df = stream_batch_profile(spark, data_dir)
    return profiles_df.agg(F.sum("n_time_failures").alias("n_failures")).fillna(0)


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the bronze stream into the silver table."""
    return _run_stream_and_read(
        spark, data_dir, "bronze_events", live_cleaning.keep_silver, SILVER
    )


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bronze rows priced at more than twice or less than half the product's median price."""

    def check_prices(bronze: DataFrame, target: StreamTarget) -> DataStreamWriter:
        return live_cleaning.flag_unusual_prices(
            bronze, read_silver(spark, data_dir), target
        )

    return _run_stream_and_read(
        spark,
        data_dir,
        "bronze_events",
        check_prices,
        live_cleaning.PRICE_ALERTS_SCHEMA,
    )


def stream_daily_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily metrics, recomputing dates that receive late events."""
    job = live_reports.keep_daily_metrics
    return _run_stream_and_read(spark, data_dir, "silver_events", job, DAILY_METRICS)


def stream_hourly_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain funnel totals per hour and top-level category."""
    job = live_reports.keep_hourly_funnel
    return _run_stream_and_read(
        spark, data_dir, "silver_events", job, live_reports.HOURLY_FUNNEL_SCHEMA
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five most viewed products per one-hour window, sliding every 15 minutes."""
    job = live_reports.keep_trending_products
    return _run_stream_and_read(
        spark, data_dir, "silver_events", job, live_reports.TRENDING_PRODUCTS_SCHEMA
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid bronze rows per hour and alert when they exceed 5%."""
    job = live_reports.monitor_quality
    return _run_stream_and_read(
        spark, data_dir, "bronze_events", job, live_reports.HOURLY_QUALITY_SCHEMA
    )


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming events into visits using a 30-minute inactivity gap."""
    job = live_shoppers.keep_visits
    return _run_stream_and_read(
        spark, data_dir, "silver_events", job, live_shoppers.read_visits
    )


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming cart events to purchases that follow within an hour."""
    job = live_shoppers.match_conversions
    return _run_stream_and_read(
        spark, data_dir, "silver_events", job, live_shoppers.CONVERSIONS_SCHEMA
    )


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's unpurchased cart items for abandoned cart reminders."""
    job = live_shoppers.keep_open_carts
    return _run_stream_and_read(
        spark, data_dir, "silver_events", job, live_shoppers.read_open_carts
    )
