"""Noticing that a table was rewritten under a stream that follows it.

A file stream takes every new file for new rows, but rebuilds, backfills, merges and compaction put old
rows into new files. They always replace whole dates. So a date was rewritten exactly if the last file
that the stream read from it is gone, whichever job did that.
"""

from collections.abc import Callable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.sources import filesystem
from clickmill.streaming.sinks import StreamTarget, batch_sink


class SourceRewritten(RuntimeError):
    """Already processed rows were rewritten to new files, so continuing would double-count them."""

    def __init__(self, target: StreamTarget, partition_path: str):
        super().__init__(
            f"{partition_path} was rewritten after {target.root} had read it; start again in a new folder"
        )


def _find_rewritten_partitions(
    spark: SparkSession, target: StreamTarget, batch_id: int | None
) -> list[tuple[str, date | None]]:
    """Return ``(path, date)`` for each partition missing a file that was read before ``batch_id``."""
    source_log_path = f"{target.checkpoint}/sources/0"
    if batch_id == 0 or not filesystem.has_entries(spark, source_log_path):
        return []
    processed_files = (
        spark.read.schema("path string, batchId long").json(source_log_path).dropna()
    )
    if batch_id is not None:
        processed_files = processed_files.filter(F.col("batchId") < batch_id)
    partition_path = F.regexp_extract("path", "(.*)/", 1)
    event_date = F.regexp_extract(partition_path, "/event_date=([^/]+)$", 1).try_cast(
        "date"
    )
    latest_files = (
        processed_files.groupBy(partition_path, event_date)
        .agg(F.max_by("path", "batchId"))
        .collect()
    )
    return [
        (unquote(path), event_date)
        for path, event_date, file in latest_files
        if not filesystem.exists(spark, unquote(file))
    ]


def find_rewritten_dates(
    spark: SparkSession, target: StreamTarget, batch_id: int
) -> set[date | None]:
    """Return the dates of rewritten partitions, for jobs that can reprocess them.

    Raises :class:`SourceRewritten` if the rewritten table is not partitioned by date.
    """
    rewritten = _find_rewritten_partitions(spark, target, batch_id)
    for partition_path, _ in rewritten:
        if not partition_path.rpartition("/")[2].startswith("event_date="):
            raise SourceRewritten(target, partition_path)
    return {event_date for _, event_date in rewritten}


def require_append_only_source(
    spark: SparkSession, target: StreamTarget, batch_id: int | None = None
) -> None:
    """Raise :class:`SourceRewritten` unless the stream's source has only been appended to."""
    if rewritten := _find_rewritten_partitions(spark, target, batch_id):
        raise SourceRewritten(target, rewritten[0][0])


def rewrite_guarded_sink(
    stream: DataFrame,
    target: StreamTarget,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``batch_sink`` that fails on a source rewrite before any row is double-counted."""

    def validate_and_process_batch(batch_df: DataFrame, batch_id: int) -> None:
        require_append_only_source(stream.sparkSession, target, batch_id)
        process_batch(batch_df, batch_id)

    return batch_sink(stream, target, validate_and_process_batch)
