"""Keyed merge-on-read tables whose write cost is proportional to the size of the changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from clickmill.schemas import extend
from clickmill.sources import filesystem, parquet

# Deltas are not compacted until they exceed this many rows. Each file adds a fixed row overhead.
MIN_FOLDED_ROWS = 1_000_000
_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that appends changes as delta rows and merges them by key on read.

    ``merge`` must return one row per key, with the same result for duplicated or already merged rows.
    A partition is compacted only once its deltas are larger than its compacted data, so amortized
    write amplification is constant regardless of history length.
    """

    path: str
    schema: StructType
    by: str
    merge: Callable[[DataFrame], DataFrame]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the unmerged rows, so that callers can filter by key before merging."""
        return parquet.read_or_empty(spark, self.path, self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.merge(self.rows(spark))

    def append(
        self,
        changes: DataFrame,
        settled: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the affected partitions if needed, then append ``changes``, which is read twice.

        Compaction applies ``settled`` to the partitions' rows, defaulting to ``merge``.
        """
        spark = changes.sparkSession
        if filesystem.exists(spark, self.path):
            if partitions_to_compact := self._due(
                spark,
                parquet.partition_filter(
                    self.by, parquet.collect_partition_values(changes, self.by)
                ),
            ):
                compacted = (settled or self.merge)(
                    self.rows(spark).filter(
                        parquet.partition_filter(self.by, partitions_to_compact)
                    )
                )
                empty_partitions = (
                    partitions_to_compact
                    - parquet.collect_partition_values(compacted, self.by)
                )
                parquet.replace_partitions(
                    self._marked(compacted, True), self.path, self.by, empty_partitions
                )
        parquet.append_rows(self._marked(changes, False), self.path, self.by)

    def _marked(self, rows: DataFrame, folded: bool) -> DataFrame:
        return rows.select(*self.schema.names, F.lit(folded).alias("folded"))

    def _due(self, spark: SparkSession, touched: Column) -> set:
        stored = spark.read.schema(extend(self.schema, folded=BooleanType())).parquet(
            self.path
        )
        file_row_counts = (
            stored.filter(touched)
            .groupBy(self.by, "_metadata.file_name", "folded")
            .count()
        )
        partition_sizes = file_row_counts.groupBy(self.by).agg(
            F.sum(F.when(F.col("folded"), F.col("count"))).alias("merged"),
            F.sum(F.when(~F.col("folded"), F.col("count") + _ROWS_PER_FILE)).alias(
                "deltas"
            ),
        )
        needs_compaction = F.col("deltas") > F.greatest(
            "merged", F.lit(MIN_FOLDED_ROWS)
        )
        return parquet.collect_partition_values(
            partition_sizes.filter(needs_compaction), self.by
        )


@dataclass(frozen=True)
class VersionedTable:
    """A :class:`MergeOnReadTable` for streaming that resolves each key to its latest batch's row."""

    path: str
    columns: str
    keys: Sequence[str]
    by: str

    @property
    def _deltas(self) -> MergeOnReadTable:
        schema = StructType.fromDDL(f"{self.columns}, removed boolean, batch_id bigint")
        return MergeOnReadTable(self.path, schema, self.by, self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys, self.by).orderBy(
            F.desc("batch_id"), "removed"
        )
        return rows.withColumn("_age", F.row_number().over(newest_first)).filter(
            "_age = 1 AND NOT removed"
        )

    def read(
        self,
        spark: SparkSession,
        before: int = 2**63 - 1,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of the start of batch ``before``, even if that batch was already applied.

        ``narrow`` may filter out unneeded keys, but must keep or drop all of a key's rows together.
        """
        rows = self._deltas.rows(spark).filter(F.col("batch_id") < before)
        return self._latest(narrow(rows) if narrow else rows).drop(
            "_age", "removed", "batch_id"
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows, and delete keys whose rows in the batch are all marked ``removed``."""
        versions = changes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self._deltas.append(
            versions,
            lambda rows: self._latest(rows.filter(F.col("batch_id") < batch_id)),
        )
