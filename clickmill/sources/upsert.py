"""Idempotent upserts and inserts for partitioned Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.scaling.joins import fits_broadcast, join_null_safe, prefilter_by_keys
from clickmill.sources import filesystem, parquet

DELETE_MARKER_COLUMN = "removed"


def upsert(
    changes_df: DataFrame,
    path: str,
    keys: Sequence[str],
    by: str = "event_date",
    compact: bool = True,
) -> None:
    """Upsert ``changes_df`` into the table, matching on ``keys`` within each partition.

    Rows whose optional ``removed`` column is true are treated as deletes. Only the partitions
    present in ``changes_df`` are read and rewritten, and the operation is idempotent.
    ``changes_df`` is read several times, so it should be cached or checkpointed.

    If ``compact`` is false, small change sets go to separate files and unchanged rows are not shuffled.
    """
    spark = changes_df.sparkSession
    has_delete_marker = DELETE_MARKER_COLUMN in changes_df.columns
    upserts_df = (
        changes_df.filter(~F.col(DELETE_MARKER_COLUMN)).drop(DELETE_MARKER_COLUMN)
        if has_delete_marker
        else changes_df
    )
    if not filesystem.exists(spark, path):
        parquet.append_rows(upserts_df, path, by)
        return

    affected_partitions = parquet.collect_partition_values(changes_df, by)
    if not affected_partitions:
        return
    existing_df = parquet.read_parquet(spark, path, upserts_df.schema).filter(
        parquet.partition_filter(by, affected_partitions)
    )
    join_keys = list(dict.fromkeys([*keys, by]))
    changed_keys_df = changes_df.select(*join_keys)
    if can_broadcast := fits_broadcast(changed_keys_df):
        changed_keys_df = F.broadcast(changed_keys_df)
    unchanged_df = join_null_safe(existing_df, changed_keys_df, join_keys, "anti")

    empty_partitions = (
        affected_partitions - parquet.collect_partition_values(upserts_df, by)
        if has_delete_marker
        else set()
    )
    if empty_partitions:
        empty_partitions -= parquet.collect_partition_values(
            unchanged_df.filter(parquet.partition_filter(by, empty_partitions)), by
        )
    if skip_shuffle := can_broadcast and not compact:
        upserts_df = upserts_df.hint("rebalance", by)
    parquet.replace_partitions(
        unchanged_df.unionByName(upserts_df), path, by, empty_partitions, skip_shuffle
    )


def insert_missing(df: DataFrame, path: str, by: str = "event_date") -> None:
    """Append rows not already in the table, without rewriting files. ``df`` must be deduplicated."""
    spark = df.sparkSession
    if filesystem.exists(spark, path):
        partition_predicate = parquet.partition_filter(
            by, parquet.collect_partition_values(df, by)
        )
        existing_df = parquet.read_parquet(spark, path, df.schema).filter(
            partition_predicate
        )
        df = join_null_safe(
            df, prefilter_by_keys(existing_df, df, df.columns), df.columns, "anti"
        )
    parquet.append_rows(df, path, by)
