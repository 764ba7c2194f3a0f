"""Traffic anomalies: outages, surges, bots and peak load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.analytics.sessions import session_events
from clickmill.functions.funnel import is_purchase
from clickmill.functions.times import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    REPORTING_MONTH,
    Period,
    midnight,
    slot_start,
    time_slot,
    utc_date,
)
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.scans import MergeableAggregate, with_preceding_aggregates
from clickmill.schemas import SESSION_KEY

MIN_BURST = 10


def _build_time_spine(
    events: DataFrame, period: Period, step_seconds: int, col_name: str
) -> DataFrame:
    """Generate a timestamp every ``step_seconds`` in the period, so empty intervals get a row."""
    offsets = events.sparkSession.range(
        0, period.n_days * DAY, step_seconds, numPartitions=1
    )
    timestamp = F.timestamp_seconds(
        F.unix_seconds(midnight(period.first)) + F.col("id")
    )
    return offsets.select(timestamp.alias(col_name))


def hourly_anomalies(
    events: DataFrame, period: Period = REPORTING_MONTH, factor: int = 3
) -> DataFrame:
    """Flag hourly surges and drops against the period's median event count for that hour of day."""
    counts = (
        events.filter(period.has_instant(F.col("event_ts")))
        .groupBy(slot_start("event_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("n_events"))
    )
    hours = (
        _build_time_spine(events, period, HOUR, "hour_start")
        .join(counts, "hour_start", "left")
        .fillna(0)
    )
    hour_of_day_window = (
        Window.partitionBy(F.pmod(time_slot("hour_start", HOUR), F.lit(24)))
        .orderBy("n_events")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    median = F.nth_value("n_events", (period.n_days + 1) // 2).over(hour_of_day_window)
    observed = F.col("n_events")
    baseline = F.col("usual_events")
    status = F.when(observed > factor * baseline, "surge").when(
        factor * observed < baseline, "drop"
    )
    return hours.withColumn("usual_events", median).withColumn(
        "status", status.otherwise("normal")
    )


def _find_burst_users(
    events: DataFrame, window_seconds: int, min_burst: int
) -> DataFrame:
    """Return the peak burst of each user with at least ``min_burst`` events in under ``window_seconds``.

    The sliding window is partitioned by user and time block to avoid skew from heavy users.
    Events near the end of a block are replicated into the next, so bursts that cross a boundary
    are counted in full.
    """
    window_micros = window_seconds * MICROS
    event_micros = F.unix_micros("event_ts")
    first_block, last_block = (
        F.floor((event_micros + offset) / (100 * window_micros))
        for offset in (0, window_micros)
    )
    burst_window = (
        Window.partitionBy("user_id", "block")
        .orderBy(event_micros)
        .rangeBetween(1 - window_micros, 0)
    )
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy("user_id", "event_ts")
        .count()
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("burst", F.sum("count").over(burst_window))
        .filter(F.col("burst") >= min_burst)
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_burst"),
            F.min_by("event_ts", F.struct(-F.col("burst"), "event_ts")).alias(
                "peak_ts"
            ),
        )
    )


def detect_bots(
    events: DataFrame, window_seconds: int = MINUTE, min_burst: int = MIN_BURST
) -> DataFrame:
    """Detect suspected bots by event rate and return their peak burst and activity counts."""
    suspected_bots = _find_burst_users(events, window_seconds, min_burst)
    activity = events.select("user_id", "product_id", "event_type", "event_ts").dropna(
        subset="event_ts"
    )
    return (
        lookup_join(activity, suspected_bots, ["user_id"])
        .groupBy(*suspected_bots.columns)
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("product_id").alias("n_products"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )


def exclude_bots(
    events: DataFrame, window_seconds: int = MINUTE, min_burst: int = MIN_BURST
) -> DataFrame:
    """Filter out events from users flagged by :func:`detect_bots`."""
    suspected_bots = _find_burst_users(events, window_seconds, min_burst).select(
        "user_id"
    )
    return lookup_join(events, suspected_bots, ["user_id"], "anti")


def concurrent_sessions(
    events: DataFrame, period: Period = REPORTING_MONTH
) -> DataFrame:
    """Compute the number of open sessions and the peak concurrency for each day.

    Uses a sweep line over session start and end times, partitioned by hour.
    """
    session_intervals = (
        session_events(events)
        .filter(period.has_instant(F.col("event_ts")))
        .groupBy(*SESSION_KEY)
        .agg(F.min("event_ts").alias("opens"), F.max("event_ts").alias("last"))
        .withColumn("closes", F.timestamp_micros(F.unix_micros("last") + 1))
    )
    deltas = (
        session_intervals.select(
            F.stack(F.lit(2), "opens", F.lit(1), "closes", F.lit(-1)).alias(
                "at", "step"
            )
        )
        .unionByName(
            _build_time_spine(events, period, DAY, "at").withColumn("step", F.lit(0))
        )
        .groupBy("at")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") == 1).alias("opened")
        )
    )
    running_totals = with_preceding_aggregates(
        deltas,
        [],
        time_slot("at", HOUR),
        ["at"],
        before=MergeableAggregate(F.sum, F.col("step")),
    )
    concurrency = F.coalesce("before", F.lit(0)) + F.col("step")
    is_midnight = F.col("at") == midnight(utc_date("at"))
    return (
        running_totals.groupBy(utc_date("at").alias("event_date"))
        .agg(
            F.sum(F.when(is_midnight, concurrency).otherwise(F.col("opened"))).alias(
                "open_sessions"
            ),
            F.max(concurrency).alias("peak_sessions"),
            F.min(F.when(concurrency > 0, F.struct(-concurrency, "at")))["at"].alias(
                "peak_ts"
            ),
        )
        .filter(period.has_date(F.col("event_date")))
    )
