"""Shuffle a corpus into training shards in two passes.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second
shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a uniformly
random permutation of the corpus, which is split into contiguous, equally sized shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from clickmill.llm.common.batches import partition_count, row_hash
from clickmill.llm.common.scratch import WIDE_ROW_OPTIONS, stored
from clickmill.scaling.scans import (
    MergeableAggregate,
    serial_block,
    with_preceding_aggregates,
)

BUCKET_BYTES = 24 << 20

_BYTES_PER_FIELD = 16
_COPIES_PER_TASK = 10_000


def write_shuffled_shards(
    documents: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to the new directory ``path`` and return the written table.

    The table is partitioned by ``shard``; ``slot`` is the zero-based row index across a shard's files in
    filename order. Shard row counts differ by at most one. The order depends on the rows, ``seed`` and
    ``bucket_bytes``, but not on the input partitioning. All rows and columns are preserved, including
    duplicates and nulls; input columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    documents = documents.drop("shard", "slot")
    n_rows, n_bytes, n_keys = _compute_corpus_stats(documents)
    n_buckets = partition_count(n_bytes or 0, bucket_bytes)
    rows = documents.select(F.struct("*").alias("row"))
    tagged_rows = (
        rows.withColumn("copy", F.lit(0).cast("long"))
        if n_keys == n_rows
        else _tag_duplicates(rows)
    )
    bucketed_rows = tagged_rows.select(
        "row", F.xxhash64(F.lit(seed), "row.doc_id", "row.text", "copy").alias("draw")
    ).withColumn("bucket", F.pmod("draw", F.lit(n_buckets)).cast("int"))

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(n_buckets, "bucket").groupBy("bucket")

    output_schema = StructType(
        [
            tagged_rows.schema["row"],
            StructField("shard", LongType()),
            StructField("slot", LongType()),
        ]
    )
    shuffled = (
        group_by_bucket(bucketed_rows)
        .cogroup(group_by_bucket(_bucket_offsets(bucketed_rows)))
        .applyInArrow(
            partial(
                _shuffle_bucket, seed, n_rows, shards, to_arrow_schema(output_schema)
            ),
            output_schema,
        )
        .select("row.*", F.col("shard").cast("int"), "slot")
        .sortWithinPartitions("shard", "slot")
    )
    shuffled.write.options(**WIDE_ROW_OPTIONS).partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def _compute_corpus_stats(documents: DataFrame) -> tuple[int, int | None, int]:
    """Return the row count, estimated size in bytes, and number of distinct ``(doc_id, text)`` keys."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        documents.columns
    )
    row_stats = documents.select(
        row_bytes.alias("width"), F.xxhash64("doc_id", "text").alias("key")
    )
    return tuple(
        row_stats.agg(F.count("*"), F.sum("width"), F.count_distinct("key")).first()
    )


def _tag_duplicates(rows: DataFrame) -> DataFrame:
    """Add a unique ``copy`` salt to each row so that rows with the same id and text are bucketed independently."""
    last_index = F.least(F.col("first") + _COPIES_PER_TASK, F.col("count")) - 1
    batches = (
        rows.groupBy("row")
        .count()
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_TASK))
            ),
        )
        .repartition(row_hash(), "first")
    )
    numbered = batches.select(
        "row", F.explode(F.sequence("first", last_index)).alias("number")
    )
    return stored(
        numbered.select("row", F.xxhash64(row_hash(), "number").alias("copy")), "copies"
    )


def _bucket_offsets(bucketed_rows: DataFrame) -> DataFrame:
    """Return each bucket's start offset: the total row count of the preceding buckets."""
    sizes = stored(bucketed_rows.groupBy("bucket").count(), "bucket-sizes")
    offsets = with_preceding_aggregates(
        sizes,
        [],
        serial_block("bucket"),
        ["bucket"],
        start=MergeableAggregate(F.sum, F.col("count")),
    )
    return offsets.select("bucket", F.coalesce("start", F.lit(0)).alias("start"))


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    order = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _shuffle_bucket(
    seed: int,
    n_rows: int,
    shards: int,
    schema: pa.Schema,
    key: tuple,
    bucket: pa.Table,
    start: pa.Table,
) -> pa.Table:
    # Input row order is nondeterministic. Sort first so that a retried task writes the same file.
    sorted_indices = np.argsort(bucket["draw"].to_numpy())
    order = sorted_indices[
        fisher_yates(
            len(sorted_indices), np.random.default_rng([seed % 2**64, key[0].as_py()])
        )
    ]
    positions = start["start"][0].as_py() + np.arange(len(order))
    shard_starts = -(np.arange(shards) * -n_rows // shards)
    shard_ids = np.searchsorted(shard_starts, positions, "right") - 1
    result = pa.table(
        {
            "row": bucket["row"].take(order),
            "shard": shard_ids,
            "slot": positions - shard_starts[shard_ids],
        }
    )
    # Spark passes timestamps in the session time zone but requires UTC in the returned table.
    return result.cast(schema)
