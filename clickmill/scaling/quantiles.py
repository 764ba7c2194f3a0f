"""Exact quantiles for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This
module builds a histogram instead and computes cumulative counts block by block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS_PER_DOUBLING = 32


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each key.

    ``percentiles`` maps output column names to integer percentages. Values must be finite. Nulls
    are ignored, and keys with no non-null values are omitted.
    """
    return histogram_percentiles(
        df.groupBy(*keys, value_col).count(), keys, value_col, percentiles
    )


def histogram_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute :func:`exact_percentiles` from a histogram with one ``count`` per key and value."""
    value = F.col(value_col)
    block = F.floor(F.signum(value) * F.log2(F.abs(value) + 1.0) * _BLOCKS_PER_DOUBLING)
    histogram = counts.filter(value.isNotNull()).select(
        *keys, value_col, F.col("count").alias("_rows"), block.alias("_block")
    )

    # Seed each block with a row holding the cumulative count of lower blocks and the key's total.
    key_window = Window.partitionBy(*keys)
    block_offsets = (
        histogram.groupBy(*keys, "_block")
        .agg(F.sum("_rows").alias("_size"))
        .select(
            *keys,
            "_block",
            (F.sum("_size").over(key_window.orderBy("_block")) - F.col("_size")).alias(
                "_rows"
            ),
            F.sum("_size").over(key_window).alias("_total"),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(value.asc_nulls_first())
    cumulative_counts = histogram.unionByName(
        block_offsets, allowMissingColumns=True
    ).withColumns(
        {
            "_reached": F.sum("_rows").over(block_window),
            "_total": F.max("_total").over(block_window),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        *(
            F.min(
                F.when(F.col("_reached") * 100 >= F.col("_total") * percent, value)
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
