"""Pass texts to Python functions in chunks of a few megabytes, regardless of Spark's batch size."""

import math
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import bounded_slices

CHUNK_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

# Documents are identified and ordered by id, with the text hash as a tiebreaker.
CORPUS_ORDER_KEY = ["rank", "version"]

_MAX_ID_SENTINEL = 2**63 - 1
_BYTES_PER_ROW = 32


class BroadcastObject:
    """An object broadcast together with its class definition. The caller must check its size."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._pickled.value)


def coerce_text(column: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the coerced ``doc_id`` and ``text`` columns, plus ``extra_cols`` computed from the input."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        coerce_text().alias("text"),
        *extra_cols
    )


def place() -> list[Column]:
    """Build the non-null ``CORPUS_ORDER_KEY`` columns. Rows with a null id sort last."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID_SENTINEL))
    return [rank.alias("rank"), F.xxhash64(coerce_text()).alias("version")]


def row_hash(row: str = "row") -> Column:
    """Hash all fields of a struct, of any type, so duplicate texts are distributed by their other columns."""
    return F.xxhash64(F.col(row).cast("string"))


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, CHUNK_BYTES
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``text`` and any ``extra_cols``."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows] for column in columns))
            for rows in _chunk_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, return_type)(coerce_text(text), *extra_cols)


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows``. The ``text`` column must be non-null."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch["text"]):
                yield func(batch[chunk])

    return rows.mapInArrow(apply_in_chunks, schema)


def estimate_text_bytes(rows: DataFrame) -> int:
    """Estimate the total text size in bytes, including per-row overhead. Triggers one scan."""
    return (
        rows.agg(F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)).first()[0]
        or 0
    )


def partition_count(total_size: float, partition_size: int) -> int:
    return max(1, math.ceil(total_size / partition_size))


def repartition_and_group(rows: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by a ``key`` in ``range(n_groups)``, with a few groups per partition.

    The groups are small but compute-heavy, so Spark must not coalesce their partitions by size.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(min(n_groups, 2 * parallelism), n_groups // 8), key
    ).groupBy(key)


def group_into_blocks(rows: DataFrame) -> tuple[GroupedData, int]:
    """Hash-partition by id and text into blocks of about ``BLOCK_BYTES``. Return the blocks and their count.

    Block membership is deterministic, but row order within a block is not.
    """
    n_blocks = partition_count(estimate_text_bytes(rows), BLOCK_BYTES)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    return (
        repartition_and_group(rows.withColumn("block", block_id), "block", n_blocks),
        n_blocks,
    )
