"""Jobs that consume the message log: bronze ingestion, dead letters and smoke test profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.operators import profiling
from clickmill.operators.messages import dead_letters, decode_messages
from clickmill.schemas import BRONZE, LOG_POSITION
from clickmill.session import new_work_path
from clickmill.sources import filesystem, parquet
from clickmill.streaming.sinks import (
    StreamTarget,
    append_by_date,
    append_sink,
    batch_sink,
    run_available_now,
)

DEAD_LETTERS_SCHEMA = "msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, reason string"
BATCH_PROFILES_SCHEMA = (
    "batch_id bigint, event_type string, n_events bigint, n_time_failures bigint"
)


def _append_new_messages(messages: DataFrame, table_path: str) -> None:
    """Append messages whose partition and offset are not yet stored. Older files are skipped by offset."""
    min_offsets = messages.groupBy("msg_partition").agg(F.min("msg_offset")).collect()
    offset_filter = F.lit(False)
    for partition, offset in min_offsets:
        offset_filter |= (F.col("kafka_partition") == partition) & (
            F.col("kafka_offset") >= offset
        )
    existing_df = parquet.read_parquet(
        messages.sparkSession, table_path, BRONZE
    ).filter(offset_filter)
    parquet.append_rows(
        decode_messages(messages).join(existing_df, list(LOG_POSITION), "anti"),
        table_path,
    )


def land_messages(messages: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Append each message exactly once to the bronze table, partitioned by event date.

    Compaction removes the commit log that Spark's file sink relies on. After that, replayed
    batches are deduplicated by message partition and offset instead.
    """
    spark = messages.sparkSession
    if filesystem.has_entries(spark, target.table) and not target.has_commit_log(spark):
        return batch_sink(
            messages,
            target,
            lambda batch_df, _: _append_new_messages(batch_df, target.table),
        )
    return append_by_date(decode_messages(messages), target)


def keep_dead_letters(messages: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Append the raw bytes of messages that cannot be fully decoded to the dead-letter table."""
    return append_sink(dead_letters(messages), target)


def profile_batches(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Preview each micro-batch of the log and return the profiles as ``BATCH_PROFILES_SCHEMA`` rows.

    Each call uses a new directory with no checkpoint, so the smoke test reads the entire log.
    """
    target = StreamTarget(new_work_path(spark, "smoke"))

    def profile_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{target.table}/batch_id={batch_id}"
        profile_df = profiling.type_profile(batch_df)
        profile_df.write.parquet(batch_path, mode="overwrite")
        saved_profile_df = batch_df.sparkSession.read.schema(profile_df.schema).parquet(
            batch_path
        )
        totals_df = saved_profile_df.agg(
            F.count("*"), F.sum("n_events"), F.sum("n_time_failures")
        )
        n_types, n_rows, n_failures = totals_df.fillna(0).first()
        print(f"Batch {batch_id}: {n_rows} rows, {n_failures} unreadable times")
        batch_df.printSchema()
        batch_df.show(profiling.PREVIEW_ROWS, truncate=False)
        saved_profile_df.orderBy(F.desc("n_events"), "event_type").show(
            n_types, truncate=False
        )

    run_available_now(batch_sink(decode_messages(messages), target, profile_batch))
    return target.read(spark, BATCH_PROFILES_SCHEMA)
