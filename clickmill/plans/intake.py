"""Ingestion jobs: sampling, publishing, dead-letter replay and historical bulk loads."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from clickmill.functions.numbers import parse_id
from clickmill.functions.times import parse_event_time
from clickmill.functions.validity import is_valid
from clickmill.operators import exports, messages, sampling
from clickmill.scaling.scans import with_row_number
from clickmill.schemas import EVENT_FIELDS
from clickmill.session import materialize
from clickmill.sources import parquet
from clickmill.sources.csv_files import replace_csv
from clickmill.sources.message_log import MessageLog, PublishReceipt

log = logging.getLogger(__name__)

_FILE_ORDER = ("file_id", "line_no")


@dataclass(frozen=True)
class SampleReport:
    """A sample's row counts and the raw timestamps of its first and last records in file order."""

    sample_mod: int
    rows_read: int
    rows_kept: int
    first_time: str | None
    last_time: str | None

    def __str__(self) -> str:
        return (
            f"One user in {self.sample_mod}: {self.rows_read} rows read, {self.rows_kept} kept, "
            f"from {self.first_time} to {self.last_time}"
        )


@dataclass(frozen=True)
class ReplayReport:
    """The number of repaired dead letters sent, and how many of those will not change the silver table."""

    sent: int
    without_effect: int


def write_sample(
    lines: DataFrame, path: str, modulus: int = sampling.DEFAULT_MODULUS
) -> SampleReport:
    """Overwrite ``path`` with a CSV sample of one in ``modulus`` users, preserving source order.

    ``lines`` contains record lines with their column layout. It is scanned once, and only the
    sampled rows are materialized and sorted.
    """
    observation = Observation()
    in_sample = sampling.is_sampled(exports.record_field("user_id"), modulus)
    observed_lines = lines.observe(observation, F.count("*").alias("rows_read"))
    sample = materialize(exports.split_records(observed_lines.filter(in_sample)))
    replace_csv(sample.orderBy(*_FILE_ORDER).select(*EVENT_FIELDS), path)
    sample_stats = sample.agg(
        F.count("*"), *sampling.time_range(F.struct(*_FILE_ORDER))
    ).first()
    report = SampleReport(modulus, observation.get["rows_read"], *sample_stats)
    print(report)
    return report


def summarise_publish(records: DataFrame) -> DataFrame:
    """Return the message count and the last parseable event time in ``records``."""
    is_parseable = parse_event_time(F.col("event_time")).isNotNull()
    return records.agg(
        F.count("*").alias("sent"),
        F.max_by("event_time", F.when(is_parseable, F.col("row_no"))).alias(
            "last_event_time"
        ),
    )


def publish(
    records: DataFrame,
    target: MessageLog,
    limit: int = 0,
    key: Column | None = None,
    strict: bool = False,
) -> PublishReceipt:
    """Publish string records as JSON messages, preserving ``row_no`` order for each user.

    A positive ``limit`` publishes only the first ``limit`` rows. In ``strict`` mode nothing is
    published if any value fails to parse; otherwise unparseable numbers are sent as null.
    """
    batch = messages.take_first_rows(records, limit)
    if limit:
        batch = materialize(batch)
    if strict:
        exports.require_well_typed(batch)
    parseable_time = F.when(
        parse_event_time(F.col("event_time")).isNotNull(), F.col("event_time")
    )
    receipt = target.append(
        messages.encode_messages(batch, key, parseable_time.alias("event_time"))
    )
    print(f"Published {receipt.sent} messages, up to {receipt.last_event_time}")
    return receipt


def replay_dead_letters(dead_letters: DataFrame, target: MessageLog) -> ReplayReport:
    """Republish dead letters whose only defect is quoted numbers, correctly typed and in log order.

    Replaying a message twice is safe because cleaning deduplicates it. For the same reason a repair has
    no effect on silver if the original lost only its category id and was ingested as a valid event.
    """
    repairable = messages.get_repairable_records(dead_letters)
    records = with_row_number(repairable, "row_no", ["msg_partition", "msg_offset"])
    already_valid = messages.with_payload_fields(dead_letters).filter(is_valid())
    noop_count = already_valid.join(
        repairable, ["msg_partition", "msg_offset"], "semi"
    ).count()
    if noop_count:
        log.warning(
            "%d repairs cannot be relied on: silver keeps the first valid copy in the log",
            noop_count,
        )
    return ReplayReport(
        publish(records, target, key=parse_id(F.col("user_id"))).sent, noop_count
    )


def bulk_load(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with all export records, typed and partitioned by date."""
    events = messages.with_event_time(
        exports.typed_events(exports.parse_export_records(lines))
    )
    table = events.select(*_FILE_ORDER, *EVENT_FIELDS, "event_date", "n_fields")
    parquet.replace_table(table, path)
    return parquet.read_parquet(lines.sparkSession, path, table.schema)
