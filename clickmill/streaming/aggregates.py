"""Sinks for streaming aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickmill.sources import parquet
from clickmill.sources.upsert import upsert
from clickmill.streaming.rewrites import rewrite_guarded_sink
from clickmill.streaming.sinks import StreamTarget


def aggregate_sink(
    aggregate_df: DataFrame, target: StreamTarget, handler: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call ``handler`` with the aggregate rows updated by each micro-batch.

    Computing these rows updates the aggregation state, so they are written to a table once and read
    back. The read uses the outer session because the stream's own session disables adaptive query
    execution, which is needed to avoid many small files in partitioned writes.
    """

    def process_batch(changes_df: DataFrame, _batch_id: int) -> None:
        changes_df.write.parquet(target.last_changes, mode="overwrite")
        handler(
            parquet.read_parquet(
                aggregate_df.sparkSession, target.last_changes, aggregate_df.schema
            )
        )

    return rewrite_guarded_sink(aggregate_df, target, process_batch)


def upsert_sink(
    aggregate_df: DataFrame, target: StreamTarget, keys: Sequence[str], by: str
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, rewriting only the affected partitions.

    The aggregate emits full totals rather than increments, so a replayed batch does not double count.
    """
    return aggregate_sink(
        aggregate_df,
        target,
        lambda changes_df: upsert(changes_df, target.table, keys, by),
    )
