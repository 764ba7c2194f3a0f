"""Restartable streaming sinks that store a table alongside its checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from clickmill.sources import filesystem, parquet


class CheckpointMismatch(RuntimeError):
    """A table does not match its checkpoint, so resuming would lose rows."""


@dataclass(frozen=True)
class StreamTarget:
    """The directory holding a stream's output table, checkpoint and any auxiliary tables."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def last_changes(self) -> str:
        return f"{self.root}/last_changes"

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return parquet.read_or_empty(spark, self.table, parsed_schema)

    def has_commit_log(self, spark: SparkSession) -> bool:
        """Return whether the table has the ``_spark_metadata`` log written by Spark's file sink."""
        return filesystem.exists(spark, f"{self.table}/_spark_metadata")

    def require_checkpoint(self, spark: SparkSession) -> None:
        """Raise if the target has data but no checkpoint, since batch IDs would restart at 0."""
        has_checkpoint = filesystem.exists(spark, f"{self.checkpoint}/metadata")
        if not has_checkpoint and set(filesystem.list_entry_names(spark, self.root)) - {
            "checkpoint"
        }:
            raise CheckpointMismatch(
                f"{self.root} holds data but {self.checkpoint} is missing"
            )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that is available now, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_sink(stream: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Build an exactly-once Parquet append sink; its commit log excludes files from failed attempts."""
    spark = stream.sparkSession
    target.require_checkpoint(spark)
    if filesystem.has_entries(
        spark, f"{target.checkpoint}/commits"
    ) and not target.has_commit_log(spark):
        raise CheckpointMismatch(
            f"{target.table} is not the table that this checkpoint wrote"
        )
    writer = stream.writeStream.format("parquet")
    return writer.options(path=target.table, checkpointLocation=target.checkpoint)


def append_by_date(rows: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Build an :func:`append_sink` partitioned by ``event_date`` for a stateless stream.

    A few late events would make every task write small files to many date partitions. Rebalancing
    consolidates them, but needs adaptive query execution to split the skewed current date across tasks.
    """
    if (
        rows.sparkSession.conf.get("spark.sql.adaptive.streaming.stateless.enabled")
        == "true"
    ):
        rows = rows.hint("rebalance", "event_date")
    return append_sink(rows, target).partitionBy("event_date")


def batch_sink(
    stream: DataFrame,
    target: StreamTarget,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a sink that calls ``process_batch(rows, batch_id)`` on each micro-batch's new or updated rows.

    A failed batch is replayed, so ``process_batch`` must be idempotent.
    """
    target.require_checkpoint(stream.sparkSession)
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", target.checkpoint)
