"""Summaries, path analysis and ordered funnels for sessions defined by the shop's session tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions import funnel
from clickmill.functions.numbers import percent
from clickmill.functions.times import HOUR, seconds_between, time_slot, utc_date
from clickmill.scaling.joins import salted_join
from clickmill.schemas import EVENT_TYPES, SESSION_KEY


def session_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null session token and timestamp."""
    return events.filter(
        F.col("user_session").isNotNull() & F.col("event_ts").isNotNull()
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its duration, funnel metrics, and entry and exit products."""
    session_products = (
        session_events(events)
        .groupBy(*SESSION_KEY, "product_id")
        .agg(
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            *funnel.funnel_totals(),
        )
    )
    return session_products.groupBy(*SESSION_KEY).agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        seconds_between(F.min("first"), F.max("last")).alias("duration_seconds"),
        F.count("*").alias("n_products"),
        *funnel.summed_funnel_totals(),
        F.min(F.struct("first", "product_id"))["product_id"].alias("entry_product"),
        F.max(F.struct("last", "product_id"))["product_id"].alias("exit_product"),
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count by day the session-product journeys that reach view, then cart, then purchase.

    The first view, last cart and last purchase are enough to classify nearly every journey. Only
    when the last cart follows the last purchase are earlier cart events checked for one between
    the first view and the last purchase.
    """
    journey_key = [*SESSION_KEY, "product_id"]
    rows = session_events(events)
    event_ts, first_view, last_cart, last_purchase = map(
        F.col, ("event_ts", "start", "last_cart", "last_purchase")
    )
    journeys = (
        rows.groupBy(*journey_key)
        .agg(
            F.min(F.when(funnel.is_view(), event_ts)).alias("start"),
            F.max(F.when(funnel.is_cart(), event_ts)).alias("last_cart"),
            F.max(F.when(funnel.is_purchase(), event_ts)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
    )
    stage_flags = journeys.select(
        first_view,
        F.lit(True).alias("viewed"),
        (last_cart >= first_view).alias("carted"),
        last_cart.between(first_view, last_purchase).alias("bought"),
    )
    carts = rows.filter(funnel.is_cart()).select(*journey_key, event_ts)
    earlier_cart_flags = (
        salted_join(carts, journeys.filter(last_purchase < last_cart), journey_key)
        .groupBy(*journey_key, first_view)
        .agg(F.bool_or(event_ts.between(first_view, last_purchase)).alias("bought"))
    )
    daily_counts = (
        stage_flags.unionByName(earlier_cart_flags, allowMissingColumns=True)
        .groupBy(utc_date(first_view).alias("start_date"))
        .agg(
            *(
                F.count_if(stage).alias(stage)
                for stage in ("viewed", "carted", "bought")
            )
        )
    )
    return daily_counts.withColumns(
        {
            "cart_pct": percent("carted", "viewed"),
            "buy_pct": percent("bought", "carted"),
        }
    )


def _concat_collapsing_repeats(order: list[str]) -> Column:
    """Build an aggregate that concatenates ``digits`` in order and collapses consecutive repeats."""
    parts = F.sort_array(F.collect_set(F.struct(*order, "digits")))["digits"]
    return F.regexp_replace(F.array_join(parts, ""), r"(\d)\1++", "$1").alias("digits")


def path_patterns(events: DataFrame) -> DataFrame:
    """Count sessions by their sequence of funnel stages, collapsing consecutive repeats.

    Stages are encoded as single digits and concatenated per hour first, so a group never holds
    more than an hour of timestamps, or one short string per hour.
    """
    stages = F.lit(list(EVENT_TYPES))
    rows = session_events(events).filter(F.col("event_type").isin(*EVENT_TYPES))
    n_events = F.sum("n_events").alias("n_events")
    paths = (
        rows.withColumn(
            "digits", F.array_position(stages, F.col("event_type")).cast("string")
        )
        .groupBy(*SESSION_KEY, time_slot("event_ts", HOUR).alias("hour"))
        .agg(_concat_collapsing_repeats(["event_ts"]), F.count("*").alias("n_events"))
        .groupBy(*SESSION_KEY)
        .agg(_concat_collapsing_repeats(["hour"]), n_events)
        .groupBy("digits")
        .agg(F.count("*").alias("n_sessions"), n_events)
    )
    stage_names = F.transform(
        F.split("digits", ""), lambda digit: F.element_at(stages, digit.cast("int"))
    )
    return paths.select(
        F.array_join(stage_names, ">").alias("path"),
        F.length("digits").alias("n_steps"),
        "n_sessions",
        "n_events",
    )
