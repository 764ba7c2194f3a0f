"""Silver table writers: full rebuild, backfill by date, and incremental merge or append."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from clickmill.functions.times import parse_event_time, utc_date
from clickmill.functions.validity import is_valid
from clickmill.operators.cleaning import clean_events, repartition_by_time
from clickmill.scaling.joins import join_null_safe, prefilter_by_keys
from clickmill.schemas import EVENT_KEY, LOG_POSITION, SILVER, extend
from clickmill.session import materialize, snapshot
from clickmill.sources import filesystem, parquet
from clickmill.sources.upsert import DELETE_MARKER_COLUMN, upsert

# To support merges, the stored silver table also tracks each event's log position, its write outcome
# (kept, inserted or replaced), and whether its partition date differs from the date in its event_time.
# Readers that use the plain silver schema don't see these columns.
TRACKED_SILVER = extend(
    SILVER,
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    outcome=StringType(),
    misdated=BooleanType(),
)


class UnknownPosition(RuntimeError):
    """A stored event has no log position, so it cannot be ordered against an incoming duplicate."""


def _parsed_event_date() -> Column:
    return utc_date(parse_event_time(F.col("event_time")))


def _duplicate_candidate_filter(rows: DataFrame) -> Column:
    """Match events whose parsed event date occurs in ``rows``, which includes all duplicates of ``rows``."""
    epoch_day = F.unix_date(_parsed_event_date())
    return F.coalesce(
        parquet.partition_filter(
            epoch_day, parquet.collect_partition_values(rows, epoch_day)
        ),
        F.lit(False),
    )


def _clean_with_tracking(bronze: DataFrame, outcome: str) -> DataFrame:
    return clean_events(bronze, keep=LOG_POSITION).withColumns(
        {
            "outcome": F.lit(outcome),
            "misdated": ~F.col("event_date").eqNullSafe(_parsed_event_date()),
        }
    )


def _repartition_and_clean(bronze: DataFrame, outcome: str) -> DataFrame:
    return _clean_with_tracking(repartition_by_time(bronze.filter(is_valid())), outcome)


def _read_duplicate_candidates(events: DataFrame, path: str) -> DataFrame:
    """Read the stored rows that could share a key with ``events``.

    Duplicates share an event time, so only the partitions for those dates are read in full. Other
    partitions are scanned only for misdated rows, a filter that Parquet footer statistics can prune.
    """
    stored = parquet.read_or_empty(events.sparkSession, path, TRACKED_SILVER)
    in_event_dates = parquet.partition_filter(
        "event_date", parquet.collect_partition_values(events, _parsed_event_date())
    )
    in_other_dates = ~F.coalesce(in_event_dates, F.lit(False))
    return stored.filter(in_event_dates).unionByName(
        stored.filter(in_other_dates & F.col("misdated"))
    )


def select_backfill_rows(
    bronze: DataFrame, dates: Collection[date | None]
) -> DataFrame:
    """Select the bronze rows for ``dates`` and their duplicates in any partition. May include extra rows."""
    return bronze.filter(
        _duplicate_candidate_filter(
            bronze.filter(parquet.partition_filter("event_date", dates))
        )
    )


def rebuild_silver(bronze: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the cleaned events from ``bronze``."""
    parquet.replace_table(_repartition_and_clean(bronze, "kept"), path, gathered=True)


def merge_events(bronze: DataFrame, path: str) -> None:
    """Merge newly ingested rows, producing the same events as a full rebuild.

    New events are appended. A partition is rewritten only if a duplicate from earlier in the log
    replaces one of its rows. Nothing is written if a duplicate matches a stored row with no log position.
    Events on dates that are new to the table have no stored duplicates, so they skip the join.
    """
    incoming = snapshot(_repartition_and_clean(bronze, "inserted"))
    stored_candidates = _read_duplicate_candidates(incoming, path)
    may_be_duplicate = _duplicate_candidate_filter(stored_candidates)
    incoming_candidates = incoming.filter(may_be_duplicate)
    stored = prefilter_by_keys(
        stored_candidates, incoming_candidates, EVENT_KEY
    ).select(
        *EVENT_KEY,
        F.struct(*LOG_POSITION).alias("old_position"),
        F.col("event_date").alias("old_date"),
    )
    is_new = F.col("old_position").isNull()
    is_missing_position = ~is_new & F.col("old_position.kafka_offset").isNull()
    changes = snapshot(
        join_null_safe(incoming_candidates, stored, EVENT_KEY, "left")
        .filter(
            is_new
            | is_missing_position
            | (F.struct(*LOG_POSITION) < F.col("old_position"))
        )
        .withColumn("outcome", F.when(is_new, "inserted").otherwise("replaced"))
    )
    if not changes.filter(is_missing_position).isEmpty():
        raise UnknownPosition(
            f"{path} holds events without a log position; rebuild or backfill it first"
        )
    replacements = changes.filter(~is_new).withColumn(
        DELETE_MARKER_COLUMN, F.lit(False)
    )
    tombstones = replacements.withColumns(
        {"event_date": F.col("old_date"), DELETE_MARKER_COLUMN: F.lit(True)}
    )
    upsert(
        replacements.union(tombstones).select(
            *TRACKED_SILVER.names, DELETE_MARKER_COLUMN
        ),
        path,
        EVENT_KEY,
        compact=False,
    )
    late_events = (
        changes.filter(is_new)
        .select(*TRACKED_SILVER.names)
        .hint("rebalance", "event_date")
    )
    parquet.append_rows(
        incoming.filter(~may_be_duplicate)
        .select(*TRACKED_SILVER.names)
        .union(late_events),
        path,
        gathered=True,
    )


def append_new_events(bronze: DataFrame, path: str) -> None:
    """Append events not already in the table. Existing rows are never rewritten, so the first arrival is kept."""
    events = _clean_with_tracking(bronze, "inserted")
    if filesystem.exists(bronze.sparkSession, path):
        events = materialize(events)
        stored_keys = prefilter_by_keys(
            _read_duplicate_candidates(events, path), events, EVENT_KEY
        ).select(*EVENT_KEY)
        events = join_null_safe(events, stored_keys, EVENT_KEY, "anti")
    parquet.append_rows(events, path)


def backfill_dates(
    bronze: DataFrame, path: str, dates: Collection[date | None]
) -> None:
    """Overwrite the partitions for ``dates`` with freshly cleaned rows, leaving the others unchanged.

    A date with no valid bronze rows ends up empty.
    """
    source_rows = bronze.filter(parquet.partition_filter("event_date", dates))
    parquet.rebuild_partitions(_clean_with_tracking(source_rows, "kept"), path, dates)
