"""Small-file compaction for date-partitioned tables."""

import logging
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.operators.profiling import daily_volume
from clickmill.scaling.joins import lookup_join
from clickmill.session import materialize
from clickmill.sources import filesystem
from clickmill.sources.parquet import read_parquet, read_stored_schema

log = logging.getLogger(__name__)

# Events take about 30 bytes each in Parquet, which yields files of 150 to 300 MB.
ROWS_PER_FILE = 10_000_000

_COPY, _RETIRED = ".compacting-", ".retired-"


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted copy does not match the source table, which is left unchanged."""


def file_inventory(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) per date partition."""
    table = spark.read.schema(schema).parquet(path)
    files = table.select(
        "event_date", "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    return files.groupBy("event_date").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def write_large_files(
    table: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    apart: Sequence[str] = (),
) -> None:
    """Write a new date-partitioned table using the fewest files of up to roughly ``rows_per_file`` rows.

    Rows that differ in the ``apart`` columns never share a file. Each file is written by a separate task.
    """
    group_cols = ["event_date", *apart]
    cumulative_files = F.sum("_files").over(Window.orderBy(*group_cols))
    layout = materialize(
        table.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
        .withColumn("_first_file", cumulative_files - F.col("_files"))
    )
    n_files = layout.agg(F.sum("_files")).first()[0] or 1
    partition_id = F.col("_first_file") + F.pmod(F.xxhash64(*table.columns), "_files")
    repartitioned_df = lookup_join(table, layout, group_cols).repartitionById(
        n_files, partition_id.cast("int")
    )
    repartitioned_df.select(*table.columns).write.partitionBy("event_date").parquet(
        path
    )


def list_leftover_folders(spark: SparkSession, path: str) -> list[str]:
    """List the backup and orphaned staging directories that compaction left next to a table."""
    parent, name = posixpath.split(path.rstrip("/"))
    entries = sorted(filesystem.list_entry_names(spark, parent or "."))
    return [
        posixpath.join(parent, entry)
        for entry in entries
        if entry.startswith((name + _COPY, name + _RETIRED))
    ]


def compact_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    rows_per_file: int = ROWS_PER_FILE,
) -> str:
    """Replace the table with a compacted copy, and return the backup path of the original files.

    The copy preserves every stored column, even those not in ``schema``, and is swapped in only if row
    counts match for every date. The original files are kept for rollback. No job may write to the table
    during compaction, but ingestion can resume afterwards.
    """
    path = path.rstrip("/")
    run_id = uuid.uuid4().hex
    staging_path = path + _COPY + run_id
    backup_path = path + _RETIRED + run_id
    write_large_files(
        read_parquet(spark, path, read_stored_schema(spark, path, schema)),
        staging_path,
        rows_per_file,
    )

    before, after = (
        dict(daily_volume(read_parquet(spark, p, schema)).collect())
        for p in (path, staging_path)
    )
    if before != after:
        raise CompactionMismatchError(
            f"The row counts of {staging_path} differ from those of {path}"
        )
    filesystem.rename(spark, path, backup_path)
    try:
        filesystem.rename(spark, staging_path, path)
    except Exception:
        filesystem.rename(spark, backup_path, path)
        raise
    log.info(
        "Compacted %d rows in %s; the old files are in %s",
        sum(after.values()),
        path,
        backup_path,
    )
    return backup_path
