"""Audits of message completeness, ordering and latency in the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.funnel import is_purchase
from clickmill.functions.numbers import exact_sum
from clickmill.functions.times import HOUR, midnight, parse_iso_instant, seconds_between
from clickmill.functions.validity import is_valid
from clickmill.scaling.joins import join_null_safe, may_be_hot
from clickmill.scaling.quantiles import histogram_percentiles
from clickmill.scaling.scans import (
    MergeableAggregate,
    serial_block,
    with_preceding_aggregates,
)
from clickmill.schemas import EVENT_KEY, LOG_POSITION
from clickmill.session import materialize


def _set_bit_positions(word: Column) -> Column:
    return F.filter(F.lit(list(range(64))), lambda bit: F.bit_get(word, bit) == 1)


def offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find missing offset ranges between the first and last offset of each partition.

    Offsets are packed into 64-bit bitmap words before the shuffle, and only the boundaries of
    contiguous runs are sorted.
    """
    bit = F.expr("shiftleft(1L, int(kafka_offset & 63))")
    word_start = F.col("kafka_offset").bitwiseAND(-64).alias("word_start")
    words = bronze.groupBy("kafka_partition", word_start).agg(
        F.bit_or(bit).alias("word")
    )

    word = F.col("word")
    run_starts = _set_bit_positions(
        word.bitwiseAND(F.bitwise_not(F.shiftleft(word, 1)))
    )
    run_ends = _set_bit_positions(
        word.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(word, 1)))
    )

    def to_offset_range(first_bit: Column, last_bit: Column) -> Column:
        base_offset = F.col("word_start")
        return F.struct(
            (base_offset + first_bit).alias("first"),
            (base_offset + last_bit).alias("last"),
        )

    runs = with_preceding_aggregates(
        words.select(
            "kafka_partition",
            F.inline(F.zip_with(run_starts, run_ends, to_offset_range)),
        ),
        keys=["kafka_partition"],
        block=serial_block("first"),
        order=["first"],
        reached=MergeableAggregate(F.max, F.col("last")),
    )
    return runs.select(
        "kafka_partition",
        (F.col("reached") + 1).alias("gap_start"),
        (F.col("first") - 1).alias("gap_end"),
        (F.col("first") - F.col("reached") - 1).alias("n_missing"),
    ).filter(F.col("n_missing") > 0)


def find_out_of_order_users(bronze: DataFrame) -> DataFrame:
    """Find users whose events are out of order within a partition or span multiple partitions."""
    user_events = bronze.filter(F.col("user_id").isNotNull()).select(
        "user_id", *LOG_POSITION, "event_ts"
    )
    rows = with_preceding_aggregates(
        user_events,
        keys=["user_id", "kafka_partition"],
        block=F.when(
            may_be_hot(user_events, ["user_id"]), serial_block("kafka_offset")
        ),
        order=["kafka_offset"],
        latest_ts=MergeableAggregate(F.max, F.col("event_ts")),
    )
    is_out_of_order = F.col("event_ts") < F.col("latest_ts")
    lateness = F.when(
        is_out_of_order, seconds_between("event_ts", "latest_ts")
    ).otherwise(0)
    user_stats = rows.groupBy("user_id").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("kafka_partition").alias("n_partitions"),
        F.count_if(is_out_of_order).alias("n_out_of_order"),
        F.max(lateness).alias("max_setback_seconds"),
    )
    return user_stats.filter(
        (F.col("n_out_of_order") > 0) | (F.col("n_partitions") > 1)
    )


def ingest_lags(bronze: DataFrame) -> DataFrame:
    """Compute daily statistics on the lag from event time to publish time, in seconds."""
    lag = F.col("lag")
    published_ts = parse_iso_instant(F.col("ingested_at"))
    histogram = materialize(
        bronze.groupBy(
            "event_date", seconds_between("event_ts", published_ts).alias("lag")
        ).count()
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    totals = histogram.groupBy("event_date").agg(
        F.sum("count").alias("n_events"),
        count_events_if(lag.isNotNull()).alias("n_measured"),
        count_events_if(lag < 0).alias("n_early"),
        count_events_if(lag > HOUR).alias("n_over_hour"),
    )
    percentile_levels = {"p50_seconds": 50, "p99_seconds": 99, "max_seconds": 100}
    percentiles = histogram_percentiles(
        histogram, ["event_date"], "lag", percentile_levels
    )
    return join_null_safe(totals, percentiles, ["event_date"], "left")


def late_restatements(bronze: DataFrame) -> DataFrame:
    """Compare end-of-day and final metrics for each date with late-arriving events.

    An event is on time if any of its valid copies was published before the midnight cutoff.
    """
    is_before_cutoff = parse_iso_instant(F.col("ingested_at")) < midnight(
        F.date_add("event_date", 1)
    )
    # Only purchases need a price, so other events are deduplicated with a cheaper hash aggregate.
    valid_events = bronze.filter(is_valid() & F.col("event_date").isNotNull())
    on_time = F.coalesce(F.bool_or(is_before_cutoff), F.lit(False)).alias("on_time")
    first_price = F.min_by("price", F.struct(*LOG_POSITION)).alias("price")
    purchases = (
        valid_events.filter(is_purchase())
        .groupBy("event_date", *EVENT_KEY)
        .agg(on_time, first_price)
    )
    non_purchases = (
        valid_events.filter(~is_purchase())
        .groupBy("event_date", *EVENT_KEY)
        .agg(on_time)
    )

    def build_metrics(suffix: str, condition: Column) -> list[Column]:
        return [
            F.count_if(condition).alias(f"events_{suffix}"),
            F.count_if(condition & is_purchase()).alias(f"purchases_{suffix}"),
            exact_sum(F.when(condition, F.col("price"))).alias(f"revenue_{suffix}"),
        ]

    return (
        purchases.unionByName(non_purchases, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *build_metrics("at_close", F.col("on_time")),
            *build_metrics("final", F.lit(True)),
        )
        .filter(F.col("events_at_close") < F.col("events_final"))
    )
