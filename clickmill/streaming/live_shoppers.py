"""Streaming jobs that track user visits, open carts and cart-to-purchase conversions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.analytics import visits
from clickmill.analytics.sessions import session_events
from clickmill.functions import funnel
from clickmill.functions.numbers import exact_sum
from clickmill.functions.times import (
    DAY,
    HOUR,
    MICROS,
    seconds_between,
    time_slot,
    utc_date,
    with_adjacent_days,
)
from clickmill.scaling.joins import lookup_join, prefilter_by_keys
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize
from clickmill.sources import parquet
from clickmill.sources.deltas import MergeOnReadTable, VersionedTable
from clickmill.sources.upsert import DELETE_MARKER_COLUMN, insert_missing
from clickmill.streaming.rewrites import rewrite_guarded_sink
from clickmill.streaming.sinks import StreamTarget

VISITS_SCHEMA = (
    "user_id bigint, started_at timestamp, ended_at timestamp, "
    "views bigint, carts bigint, purchases bigint, revenue double"
)
CONVERSIONS_SCHEMA = (
    "user_id bigint, user_session string, product_id bigint, "
    "cart_time string, purchase_time string, delay_seconds bigint, price double"
)
OPEN_CARTS_SCHEMA = (
    "user_id bigint, open_products bigint, cart_value double, last_cart_ts timestamp"
)

_SESSION_PRODUCT_KEY = (*SESSION_KEY, "product_id")
_CART_BUCKETS = 8


def _visits_table(target: StreamTarget) -> VersionedTable:
    """Return the visits table, partitioned by end date (null for visits lasting a day or more)."""
    return VersionedTable(
        target.table,
        f"{VISITS_SCHEMA}, end_date date",
        ["user_id", "started_at"],
        "end_date",
    )


def read_visits(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the visits written by :func:`keep_visits` as ``VISITS_SCHEMA`` rows."""
    return _visits_table(target).read(spark).drop("end_date")


def _compute_visit_changes(
    partial_visits_df: DataFrame, existing_df: DataFrame, pause: int
) -> DataFrame:
    """Return visits created or updated by ``partial_visits_df``, plus delete markers for superseded ones."""
    tagged_existing_df = existing_df.withColumn("stored_as", F.col("started_at"))
    is_altered = F.bool_or(F.col("stored_as").isNull()).over(
        Window.partitionBy("user_id", "visit_no")
    )
    return (
        visits.with_visit_no(
            partial_visits_df.unionByName(tagged_existing_df, allowMissingColumns=True),
            pause,
        )
        .withColumn("is_altered", is_altered)
        .filter("is_altered")
        # Emit each existing visit twice: once as input to the merged visit, once as a delete marker.
        .withColumn(
            "removes", F.explode(F.array_distinct(F.array(F.lit(None), "stored_as")))
        )
        .groupBy("user_id", "visit_no", "removes")
        .agg(*visits.span(), *funnel.summed_funnel_totals())
        .withColumn(
            "end_date",
            F.when(
                seconds_between("started_at", "ended_at") < DAY, utc_date("ended_at")
            ),
        )
        .select(
            *existing_df.columns,
            F.col("removes").isNotNull().alias(DELETE_MARKER_COLUMN),
        )
    )


def keep_visits(
    events: DataFrame, target: StreamTarget, pause: int = visits.INACTIVITY_GAP_SECONDS
) -> DataStreamWriter:
    """Sessionize each user's events into visits. A late event can extend a visit or merge two.

    Spark's session windows either drop late rows or re-emit all visits on every batch, so the table
    holds the state instead. Each batch is merged with its users' existing visits from nearby date
    partitions, and the changed visits are appended. Read the result with :func:`read_visits`.
    """
    table = _visits_table(target)

    def merge_visits(batch_df: DataFrame, batch_id: int) -> None:
        partial_visits_df = materialize(
            visits.aggregate_partial_visits(batch_df, pause, *funnel.funnel_totals())
        )
        dates = parquet.collect_partition_values(
            partial_visits_df,
            F.explode(F.array(utc_date("started_at"), utc_date("ended_at"))),
        )
        for _ in range(pause // DAY + 2):
            dates = with_adjacent_days(dates)
        date_filter = parquet.partition_filter("end_date", {*dates, None})
        existing_df = table.read(
            batch_df.sparkSession,
            batch_id,
            lambda df: prefilter_by_keys(
                df.filter(date_filter), partial_visits_df, ["user_id"]
            ),
        )
        table.apply(
            materialize(_compute_visit_changes(partial_visits_df, existing_df, pause)),
            batch_id,
        )

    return rewrite_guarded_sink(
        events.select("user_id", "event_ts", "event_type", "price"),
        target,
        merge_visits,
    )


def _join_carts_to_purchases(
    carts_df: DataFrame, purchases_df: DataFrame, within_seconds: int
) -> DataFrame:
    # Include a time slot in the join key so events in very long sessions only join to nearby events.
    slot = time_slot("event_ts", within_seconds)
    carts_df = carts_df.select(
        *_SESSION_PRODUCT_KEY,
        slot.alias("slot"),
        F.col("event_time").alias("cart_time"),
        F.col("event_ts").alias("cart_ts"),
    )
    purchases_df = purchases_df.withColumn("slot", F.explode(F.array(slot - 1, slot)))
    delay_micros = F.unix_micros("event_ts") - F.unix_micros("cart_ts")
    return (
        carts_df.join(purchases_df, [*_SESSION_PRODUCT_KEY, "slot"])
        .filter(delay_micros.between(0, within_seconds * MICROS))
        .withColumn("delay_seconds", seconds_between("cart_ts", "event_ts"))
        .withColumnRenamed("event_time", "purchase_time")
        .select(
            *_SESSION_PRODUCT_KEY,
            "cart_time",
            "purchase_time",
            "delay_seconds",
            "price",
            "day",
        )
    )


def _filter_carts_and_purchases(events: DataFrame) -> DataFrame:
    return events.filter(
        (funnel.is_cart() | funnel.is_purchase()) & F.col("event_ts").isNotNull()
    )


def match_conversions(
    events: DataFrame, target: StreamTarget, within_seconds: int = HOUR
) -> DataStreamWriter:
    """Append cart-to-purchase pairs for the same session and product, at most ``within_seconds`` apart.

    Events can arrive out of order and arbitrarily late, so a stream-stream join could never evict
    state. Instead, both event types are stored in a table, and each batch scans only its own and
    adjacent dates.
    """
    if not 0 < within_seconds <= DAY:
        raise ValueError(
            f"A purchase must follow within 1 to {DAY} seconds, not {within_seconds}"
        )
    funnel_events_path = f"{target.root}/steps"
    funnel_events_df = _filter_carts_and_purchases(session_events(events)).select(
        *_SESSION_PRODUCT_KEY,
        "event_type",
        "event_time",
        "event_ts",
        "price",
        utc_date("event_ts").alias("day"),
    )

    def append_conversions(batch_df: DataFrame, _batch_id: int) -> None:
        insert_missing(batch_df, funnel_events_path, by="day")
        dates = with_adjacent_days(parquet.collect_partition_values(batch_df, "day"))
        existing_df = parquet.read_parquet(
            batch_df.sparkSession, funnel_events_path, batch_df.schema
        )
        carts_df, purchases_df = _split_carts_and_purchases(
            existing_df.filter(parquet.partition_filter("day", dates))
        )
        new_carts_df, new_purchases_df = _split_carts_and_purchases(batch_df)
        cart_matches_df = _join_carts_to_purchases(
            new_carts_df,
            prefilter_by_keys(purchases_df, new_carts_df, _SESSION_PRODUCT_KEY),
            within_seconds,
        )
        purchase_matches_df = _join_carts_to_purchases(
            prefilter_by_keys(carts_df, new_purchases_df, _SESSION_PRODUCT_KEY),
            new_purchases_df,
            within_seconds,
        )
        insert_missing(
            materialize(cart_matches_df.union(purchase_matches_df).distinct()),
            target.table,
            by="day",
        )

    return rewrite_guarded_sink(funnel_events_df, target, append_conversions)


def _split_carts_and_purchases(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(funnel.is_cart()), df.filter(funnel.is_purchase())


def _carts_table(target: StreamTarget) -> VersionedTable:
    return VersionedTable(
        target.table, f"{OPEN_CARTS_SCHEMA}, bucket bigint", ["user_id"], "bucket"
    )


def read_open_carts(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the carts written by :func:`keep_open_carts` as ``OPEN_CARTS_SCHEMA`` rows."""
    return _carts_table(target).read(spark).drop("bucket")


def _aggregate_latest_cart_events(lines: DataFrame) -> DataFrame:
    latest_exprs = (F.max(name).alias(name) for name in ("cart", "bought_ts"))
    return lines.groupBy("user_id", "product_id", "bucket").agg(*latest_exprs)


def keep_open_carts(events: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Maintain one row per user with products added to the cart and not purchased since.

    A line item table stores the latest cart and purchase event per user and product, so row size
    does not grow with user activity. Each batch appends to it, then recomputes and appends the cart
    totals of the affected users. Read the result with :func:`read_open_carts`.
    """
    funnel_events_df = _filter_carts_and_purchases(events).select(
        "user_id",
        "product_id",
        F.when(funnel.is_cart(), F.struct("event_ts", "price")).alias("cart"),
        F.when(funnel.is_purchase(), F.col("event_ts")).alias("bought_ts"),
        F.pmod(F.xxhash64("user_id"), F.lit(_CART_BUCKETS)).alias("bucket"),
    )
    line_items_table = MergeOnReadTable(
        f"{target.root}/lines",
        funnel_events_df.schema,
        "bucket",
        _aggregate_latest_cart_events,
    )
    is_open = F.coalesce(
        F.col("bought_ts") < F.col("cart.event_ts"), F.col("cart").isNotNull()
    )
    open_cart = F.when(is_open, F.col("cart"))

    def update_open_carts(batch_df: DataFrame, batch_id: int) -> None:
        batch_items_df = materialize(_aggregate_latest_cart_events(batch_df))
        line_items_table.append(batch_items_df)
        affected_users_df = batch_items_df.select("user_id").distinct()
        carts_df = (
            _aggregate_latest_cart_events(
                lookup_join(
                    line_items_table.rows(batch_df.sparkSession),
                    affected_users_df,
                    ["user_id"],
                    "semi",
                )
            )
            .groupBy("user_id", "bucket")
            .agg(
                F.count(open_cart).alias("open_products"),
                exact_sum(open_cart["price"]).alias("cart_value"),
                F.max(open_cart["event_ts"]).alias("last_cart_ts"),
            )
        )
        _carts_table(target).apply(
            materialize(
                carts_df.withColumn(DELETE_MARKER_COLUMN, F.col("open_products") == 0)
            ),
            batch_id,
        )

    return rewrite_guarded_sink(funnel_events_df, target, update_open_carts)
