"""Running totals, lagged values and row numbers without sorting a whole key in one task.

A window partitioned by user sends all of a bot's rows to one task. To avoid this skew, each key's
rows are split into ordered blocks, such as minutes. Windows run within a block, and only one
summary row per block is carried forward to the key's later blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import MINUTE, time_slot
from clickmill.scaling.joins import find_hot_keys, is_listed_hot, may_be_hot
from clickmill.session import materialize

_SERIAL_BLOCK_BITS = 17


class MergeableAggregate(NamedTuple):
    """An input expression and an aggregate that can merge its own partial results: sum, min or max."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def serial_block(serial_col: str) -> Column:
    """Return the block ID for a row number or log offset, with at most 2^17 values per block."""
    return F.shiftright(serial_col, _SERIAL_BLOCK_BITS)


def time_block(rows: DataFrame, keys: Sequence[str], time_col: str) -> Column:
    """Return the minute bucket of ``time_col`` for hot keys in ``rows``; other keys are not split.

    Use only for scans over one row per key and timestamp. Otherwise use :func:`with_hot_block`.
    """
    return F.when(may_be_hot(rows, keys), time_slot(time_col, MINUTE))


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add each aggregate over all preceding rows of the same key, or null if there are none.

    ``block`` must be non-decreasing in ``order``, or null for all rows of a key that needs no
    splitting. To get the previous row's value, use ``max`` over a struct that starts with the
    ordering columns.
    """
    rows = rows.withColumns(
        {"_block": block, **{name: agg.value for name, agg in aggregates.items()}}
    )

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg.aggregate(name).over(frame) for name, agg in aggregates.items()
        }

    block_prefixes = (
        rows.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_block")))
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_carried", F.lit(True))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.desc("_carried"), *order
    )
    return (
        rows.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns(aggregate_preceding(block_window))
        .filter(F.col("_carried").isNull())
        .drop("_block", "_carried")
    )


def with_range_block(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a block ID by range-partitioning on ``order`` into blocks of roughly equal size.

    Use for orderings with no natural bucket size. Spark samples the range boundaries, so the result
    is checkpointed to ensure that all readers and retries see the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(name, F.spark_partition_id())
    )


def with_hot_block(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Apply :func:`with_range_block` to hot keys only; other keys get a null block ID.

    Boundaries can fall anywhere in ``order``, even between rows that tie on it but differ in other
    columns. A bot's events are therefore spread across tasks even if they all share a timestamp.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.withColumn(name, F.lit(None).cast("int"))
    is_hot = is_listed_hot(keys, hot_keys)
    with_blocks = with_range_block(
        rows.filter(is_hot), [*keys, *order, F.xxhash64(*rows.columns)], name
    )
    return rows.filter(~is_hot).unionByName(with_blocks, allowMissingColumns=True)


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number in ``order``, per key or globally if no keys are given."""
    with_blocks = with_range_block(rows, [*keys, *order], "_range")
    with_counts = with_preceding_aggregates(
        with_blocks,
        keys,
        F.col("_range"),
        order,
        _before=MergeableAggregate(F.sum, F.lit(1)),
    )
    return with_counts.select(
        *rows.columns, (F.coalesce("_before", F.lit(0)) + 1).alias(name)
    )


def with_run_number(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    block: Column,
    order: str,
    value: str,
) -> DataFrame:
    """Number each key's runs of consecutive rows with equal ``value`` in ``order``, starting at 1.

    Keys and values must be non-null, and ``order`` must be unique within a key. See
    :func:`with_preceding_aggregates` for the requirements on ``block``.
    """
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy(order)
    is_run_start = ~F.col(value).eqNullSafe(F.lag(value).over(block_window))
    local_runs = (
        rows.withColumn("_block", block)
        .withColumn("_starts", is_run_start)
        .withColumn(name, F.count_if("_starts").over(block_window))
    )

    key_window = Window.partitionBy(*keys).orderBy("_block")
    continues_run = (
        F.col("_opening").eqNullSafe(F.lag("_closing").over(key_window)).cast("long")
    )
    offsets = (
        local_runs.filter(F.col("_block").isNotNull())
        .groupBy(*block_keys)
        .agg(
            F.min_by(value, order).alias("_opening"),
            F.max_by(value, order).alias("_closing"),
            F.max(name).alias("_runs"),
        )
        .withColumn("_new_runs", F.col("_runs") - continues_run)
        .select(
            *block_keys,
            (F.sum("_new_runs").over(key_window) - F.col("_runs")).alias("_offset"),
        )
    )
    with_offsets = local_runs.join(offsets, block_keys, "left").fillna(0, ["_offset"])
    return with_offsets.select(
        *rows.columns, (F.col(name) + F.col("_offset")).alias(name)
    )
