"""Sessionise each user's events into visits by inactivity gap, regardless of session token.

Time slots are as long as the gap, so a user's events in one slot always belong to the same visit.
Pre-aggregating by slot leaves at most 48 rows to sort per user per day with the default gap,
however active the user is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import MICROS, seconds_between, time_slot
from clickmill.scaling.joins import salted_join
from clickmill.session import materialize

INACTIVITY_GAP_SECONDS = 1_800


def span() -> list[Column]:
    """Return aggregate expressions for a group's earliest start and latest end time."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def _with_time_slot(events: DataFrame, gap_seconds: int) -> DataFrame:
    event_ts = F.col("event_ts")
    timestamped = events.filter(event_ts.isNotNull())
    return timestamped.withColumns(
        {
            "slot": time_slot(event_ts, gap_seconds),
            "started_at": event_ts,
            "ended_at": event_ts,
        }
    )


def aggregate_partial_visits(
    events: DataFrame, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` and the :func:`span` of events by user and time slot."""
    return (
        _with_time_slot(events, gap_seconds)
        .groupBy("user_id", "slot")
        .agg(*span(), *measures)
    )


def with_visit_no(partial_visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Add a 1-based ``visit_no`` per user, shared by rows that overlap or are under ``gap_seconds`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(max_previous_end)
    flagged = partial_visits.withColumn(
        "_starts", F.coalesce(idle_micros >= gap_seconds * MICROS, F.lit(True))
    )
    return flagged.withColumn("visit_no", F.count_if("_starts").over(user_window)).drop(
        "_starts"
    )


def inactivity_visits(
    events: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Return one row per visit, with event and session token counts and the preceding idle time."""
    visit_key = ["user_id", "visit_no"]
    slot_tokens = materialize(
        _with_time_slot(events, gap_seconds)
        .groupBy("user_id", "slot", "user_session")
        .agg(*span(), F.count("*").alias("n_events"))
    )
    slot_visits = with_visit_no(
        slot_tokens.groupBy("user_id", "slot").agg(*span()), gap_seconds
    )
    null_token_count = F.when(
        F.col("user_session").isNull(), F.col("n_events")
    ).otherwise(0)
    previous_end = F.lag("ended_at").over(
        Window.partitionBy("user_id").orderBy("visit_no")
    )
    return (
        salted_join(
            slot_tokens, slot_visits.select(*visit_key, "slot"), ["user_id", "slot"]
        )
        .groupBy(*visit_key)
        .agg(
            *span(),
            F.sum("n_events").alias("n_events"),
            F.count_distinct("user_session").alias("n_tokens"),
            F.sum(null_token_count).alias("n_untokened"),
        )
        .withColumn("pause_seconds", seconds_between(previous_end, "started_at"))
    )
