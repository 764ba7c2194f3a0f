"""Validate and deduplicate bronze events, and audit the dropped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.funnel import is_purchase
from clickmill.functions.numbers import exact_sum
from clickmill.functions.validity import first_validation_error, is_valid
from clickmill.scaling.joins import find_hot_keys, is_listed_hot, lookup_join
from clickmill.schemas import CATEGORY_LEVELS, EVENT_KEY, LOG_POSITION, SESSION_KEY

# At this many duplicate hashes, fall back to comparing all rows.
_LISTED_HASHES = 2_000


def deduplicate_keep_first(
    rows: DataFrame,
    keys: Sequence[str] = EVENT_KEY,
    order: Sequence[str] = LOG_POSITION,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare equal.

    Duplicates can differ in price, so keeping an arbitrary one would make revenue non-deterministic.
    Spark also applies the rank limit before the shuffle: a task emits at most one row per key,
    however often an event was resent.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_copy_no", row_number)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def repartition_by_time(rows: DataFrame) -> DataFrame:
    """Range-partition ``rows`` by event key, with time first. May drop some later duplicates.

    Duplicates are co-located and each partition spans few dates, so one shuffle serves both
    :func:`deduplicate_keep_first` and a date-partitioned write. An event's duplicates cannot be split
    across partitions, so minutes with too many rows for one task are deduplicated first to limit skew.
    """
    rows = rows.withColumn(
        "_minute", F.substring("event_time", 1, len("yyyy-MM-dd HH:mm"))
    )
    if hot_minutes := find_hot_keys(rows, ["_minute"]):
        is_hot = is_listed_hot(["_minute"], hot_minutes)
        rows = rows.filter(~is_hot).union(deduplicate_keep_first(rows.filter(is_hot)))
    return rows.drop("_minute").repartitionByRange(
        *dict.fromkeys(["event_time", *EVENT_KEY])
    )


def with_category_levels(events: DataFrame) -> DataFrame:
    """Add the first three levels of the dot-separated ``category_code``; missing levels are null."""
    levels = F.split("category_code", r"\.", len(CATEGORY_LEVELS) + 1)
    return events.withColumns(
        {name: F.get(levels, i) for i, name in enumerate(CATEGORY_LEVELS)}
    )


def drop_transport_metadata(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the log position and ingestion timestamp columns, except those in ``keep``."""
    return rows.drop(
        *(name for name in (*LOG_POSITION, "ingested_at") if name not in keep)
    )


def clean_events(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean ``bronze`` into silver rows, retaining the transport columns named in ``keep``.

    Validation runs before deduplication so that an invalid duplicate never replaces a valid row.
    """
    deduplicated = deduplicate_keep_first(bronze.filter(is_valid()))
    return drop_transport_metadata(with_category_levels(deduplicated), keep)


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows cleaning drops, with a ``reason`` and, for duplicates, the kept row's log position."""
    valid = bronze.filter(is_valid())
    duplicate_keys = (
        valid.groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("copies"), F.min(F.struct(*LOG_POSITION)).alias("kept"))
        .filter(F.col("copies") > 1)
        .select(
            *EVENT_KEY,
            F.col("kept.kafka_partition").alias("kept_partition"),
            F.col("kept.kafka_offset").alias("kept_offset"),
        )
    )
    duplicates = (
        lookup_join(valid, duplicate_keys, EVENT_KEY)
        .filter("kafka_partition != kept_partition OR kafka_offset != kept_offset")
        .withColumn("reason", F.lit("duplicate"))
    )
    invalid = bronze.filter(~is_valid()).withColumn("reason", first_validation_error())
    return invalid.unionByName(duplicates, allowMissingColumns=True)


def audit_cleaning(bronze: DataFrame) -> DataFrame:
    """Return one summary row counting the invalid, duplicate and retained bronze rows."""
    groups = bronze.groupBy(
        is_valid().alias("valid"),
        *(F.when(is_valid(), F.col(name)).alias(name) for name in EVENT_KEY),
    ).agg(F.count("*").alias("copies"))
    valid = F.col("valid")
    group_size = F.col("copies")
    totals = groups.agg(
        F.sum(group_size).alias("bronze_rows"),
        F.sum(F.when(~valid, group_size)).alias("invalid_rows"),
        F.sum(F.when(valid, group_size - 1)).alias("duplicate_rows"),
        F.count_if(valid).alias("silver_rows"),
    )
    return totals.fillna(0).withColumn(
        "dropped", F.col("bronze_rows") - F.col("silver_rows")
    )


def duplicate_groups(rows: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``n_copies``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def find_rare_duplicate_groups(
    rows: DataFrame, keys: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Return :func:`duplicate_groups`, optimised for a table that should have no duplicates.

    The keys' 64-bit hashes are counted eagerly, and only rows whose hash repeats are compared exactly.
    """
    key_hash = F.xxhash64(*keys).alias("key_hash")
    duplicate_hashes = (
        duplicate_groups(rows.select(key_hash), ["key_hash"])
        .orderBy("key_hash")
        .limit(_LISTED_HASHES)
    )
    candidates = [row["key_hash"] for row in duplicate_hashes.collect()]
    return duplicate_groups(
        (
            rows.filter(key_hash.isin(candidates))
            if len(candidates) < _LISTED_HASHES
            else rows
        ),
        keys,
    )


def find_resent_events(bronze: DataFrame) -> DataFrame:
    """Return events ingested more than once, with their distinct Kafka partition and price counts."""
    # Multiple distinct aggregates expand their input, so run them only on the few duplicated events.
    duplicates = lookup_join(
        bronze.select(*EVENT_KEY, *LOG_POSITION, "price"),
        duplicate_groups(bronze),
        EVENT_KEY,
    )
    return duplicates.groupBy(*EVENT_KEY, "n_copies").agg(
        F.count_distinct("kafka_partition").alias("n_partitions"),
        F.count_distinct("price").alias("n_prices"),
    )


def measure_time_format_duplicates(events: DataFrame) -> DataFrame:
    """Measure daily overcounting caused by duplicates with different timestamp formats.

    Cleaning compares timestamps as strings and misses these. All but the highest-priced row are surplus.
    """
    groups = (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy("event_date", *SESSION_KEY, "product_id", "event_ts", "event_type")
        .agg(
            (F.count("*") - 1).alias("surplus"),
            (exact_sum("price") - F.max("price")).alias("value"),
        )
        .filter(F.col("surplus") > 0)
    )
    return groups.groupBy("event_date").agg(
        F.sum("surplus").alias("surplus_events"),
        F.sum(F.when(is_purchase(), F.col("surplus")).otherwise(0)).alias(
            "surplus_purchases"
        ),
        exact_sum(F.when(is_purchase(), F.col("value"))).alias("surplus_revenue"),
    )
