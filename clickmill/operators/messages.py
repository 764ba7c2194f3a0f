"""Encode and decode events as keyed JSON messages. Decoding supports both batch and streaming."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions import payloads
from clickmill.functions.times import format_iso_instant, parse_event_time, utc_date
from clickmill.operators.exports import NUMBER_PARSERS, typed_events
from clickmill.scaling.scans import with_row_number
from clickmill.schemas import BRONZE, EVENT_FIELDS, PAYLOAD

TRIAL_ROWS = 10_000

# Limits up to this size use Spark's top-k, which collects the rows in a single task.
TOP_K_ROWS = 100_000


def take_first_rows(records: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` records with the lowest ``row_no``; 0 means no limit."""
    if limit < 0:
        raise ValueError(f"The row limit must be 0 or more, not {limit}")
    if limit == 0:
        return records
    if limit <= TOP_K_ROWS:
        return records.orderBy("row_no").limit(limit)
    numbered = with_row_number(records, "_place", ["row_no"])
    return numbered.filter(F.col("_place") <= limit).drop("_place")


def with_ingest_timestamp(events: DataFrame, now: Column | None = None) -> DataFrame:
    """Add the publish timestamp as ``ingested_at``. All rows of a job get the same value."""
    timestamp = F.current_timestamp() if now is None else now
    return events.withColumn("ingested_at", format_iso_instant(timestamp))


def encode_messages(
    records: DataFrame, key: Column | None = None, *extra_cols: Column
) -> DataFrame:
    """Encode string records as ``(row_no, msg_key, msg_value, *extra_cols)``; key and value are UTF-8 bytes.

    The key is the raw user id unless overridden by ``key``; a null key becomes empty.
    The value is a JSON object of the typed fields and the publish timestamp, with explicit nulls.
    """
    key_text = F.col("user_id") if key is None else key.cast("string")
    keyed = records.withColumn(
        "msg_key", F.coalesce(key_text, F.lit("")).cast("binary")
    )
    value = F.to_json(F.struct(*PAYLOAD.names), {"ignoreNullFields": "false"})
    events = with_ingest_timestamp(typed_events(keyed))
    return events.select(
        "row_no", "msg_key", value.cast("binary").alias("msg_value"), *extra_cols
    )


def _with_payload(messages: DataFrame, parse: Callable[[Column], Column]) -> DataFrame:
    # The generator ensures each message is parsed once, however many columns and filters use it.
    return messages.select("*", F.inline_outer(F.array(parse(F.col("msg_value")))))


def with_payload_fields(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value`` and add the ten fields of the payload schema.

    A field of the wrong type is null. All ten are null unless the value is a UTF-8 JSON object.
    """
    return _with_payload(messages, payloads.decode_payload).drop("lost_number")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``event_date``; both are null if ``event_time`` cannot be parsed."""
    timestamped = events.withColumn("event_ts", parse_event_time(F.col("event_time")))
    return timestamped.withColumn("event_date", utc_date("event_ts"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every message, even if malformed, into a bronze row with its partition and offset."""
    column_mapping = {"msg_partition": "kafka_partition", "msg_offset": "kafka_offset"}
    decoded = with_event_time(with_payload_fields(messages))
    return decoded.withColumnsRenamed(column_mapping).select(*BRONZE.names)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that cannot be fully decoded, with their raw bytes and first failure reason."""
    reason = (
        F.when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "empty")
        .when(F.col("lost_number").isNull(), "malformed")
        .when(F.col("lost_number"), "bad_field")
        .when(parse_event_time(F.col("event_time")).isNull(), "bad_time")
    )
    return (
        _with_payload(messages, payloads.decode_payload)
        .select(
            "msg_partition",
            "msg_offset",
            "msg_key",
            "msg_value",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def get_repairable_records(letters: DataFrame) -> DataFrame:
    """Return dead letters rejected only for quoted numbers, as string records with their log position.

    A message qualifies if every numeric field present can be parsed by the CSV export parsers.
    """
    numeric_strings = {
        name: F.coalesce(
            read(F.col(name)).cast("string"), payloads.json_text(F.col(name))
        )
        for name, read in payloads.NUMBER_READERS.items()
    }
    is_parseable = (
        ~payloads.is_present(F.col(name)) | parse(numeric_strings[name]).isNotNull()
        for name, parse in NUMBER_PARSERS.items()
    )
    return (
        _with_payload(letters.filter(F.col("reason") == "bad_field"), payloads.as_sent)
        .filter(F.least(*is_parseable))
        .withColumns(numeric_strings)
        .select("msg_partition", "msg_offset", *EVENT_FIELDS)
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Return message counts and first and last seen times per top-level field and JSON type.

    Messages are grouped by payload structure (``skeleton``), so only distinct structures are parsed.
    """

    def build_usage_aggs(count: Column, first: str, last: str) -> list[Column]:
        return [
            count.alias("n_messages"),
            F.min(first).alias("first_seen"),
            F.max(last).alias("last_seen"),
        ]

    return (
        messages.groupBy(payloads.skeleton(F.col("msg_value")).alias("skeleton"))
        .agg(*build_usage_aggs(F.count("*"), "msg_timestamp", "msg_timestamp"))
        .select("*", F.inline(payloads.field_types(F.col("skeleton"))))
        .groupBy("field_name", "json_type")
        .agg(*build_usage_aggs(F.sum("n_messages"), "first_seen", "last_seen"))
        .withColumn("declared", F.col("field_name").isin(PAYLOAD.names))
    )
