"""Read and write Parquet tables with explicit schemas.

An explicit schema avoids scanning file footers for inference and allows reading an empty table.
"""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.session import materialize
from clickmill.sources import filesystem

# A backlog is processed in separately committed micro-batches. They are sized to give every core
# several tasks and to amortize the cost of reading existing rows in each batch.
_MIN_BATCH_BYTES = 64 << 30
_BATCH_BYTES_PER_CORE = 1 << 30

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with all columns, including the partition column, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    return (
        read_parquet(spark, path, schema)
        if filesystem.exists(spark, path)
        else _create_empty_df(spark, schema)
    )


def read_stored_schema(
    spark: SparkSession, path: str, declared_schema: StructType
) -> StructType:
    """Return the declared schema, followed by any extra columns found in the table's files."""
    if not filesystem.find_data_file(spark, path):
        return declared_schema
    merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    return StructType(
        [
            *declared_schema,
            *(
                field
                for field in merged_schema
                if field.name not in declared_schema.names
            ),
        ]
    )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Read a directory or single file as a stream. The default batch size scales with the cluster."""
    if batch_bytes is None:
        batch_bytes = max(
            _MIN_BATCH_BYTES,
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    if filesystem.is_file(spark, path):
        # The stream reader only accepts directories and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def collect_partition_values(
    rows: DataFrame, by: Column | str = "event_date"
) -> set[date | int | None]:
    """Collect the distinct partition values of ``rows``. The set is small: one value per directory."""
    return {value for (value,) in rows.select(by).distinct().collect()}


def partition_filter(
    column: Column | str, values: Collection[date | int | None]
) -> Column:
    """Build a partition pruning predicate for ``values``, where ``None`` matches the null partition."""
    column = F.col(column) if isinstance(column, str) else column
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def _partition_folder_name(by: str, value: date | int | None) -> str:
    return f"{by}={_NULL_PARTITION if value is None else value}"


def _partitioned_writer(rows: DataFrame, by: str, gathered: bool) -> DataFrameWriter:
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    return (rows if gathered else rows.hint("rebalance", by)).write.partitionBy(by)


def replace_table(
    rows: DataFrame, path: str, by: str = "event_date", gathered: bool = False
) -> None:
    """Overwrite an entire partitioned table. If any task fails, the existing table is unchanged.

    New partitions are committed before stale ones are truncated.
    Set ``gathered`` to skip the shuffle when rows are already clustered so each task holds few partitions.
    """
    spark = rows.sparkSession
    filesystem.require_replaceable(spark, path)
    folders = [
        name for name in filesystem.list_entry_names(spark, path) if name[0] not in "._"
    ]
    if unexpected_entries := [
        name for name in folders if not name.startswith(f"{by}=")
    ]:
        raise FileExistsError(
            f"{path} is not replaced, because {unexpected_entries[0]} is no partition by {by}"
        )
    if not folders:
        append_rows(rows, path, by, gathered)
        return
    _replace_partition_folders(rows, path, by, folders, gathered)


def rebuild_partitions(
    rows: DataFrame,
    path: str,
    values: Collection[date | int | None],
    by: str = "event_date",
) -> None:
    """Like :func:`replace_table`, but only for the partitions in ``values``. Evaluates ``rows`` once."""
    folders = {_partition_folder_name(by, value) for value in values} & set(
        filesystem.list_entry_names(rows.sparkSession, path)
    )
    _replace_partition_folders(rows, path, by, folders, gathered=False)


def _replace_partition_folders(
    rows: DataFrame, path: str, by: str, folders: Collection[str], gathered: bool
) -> None:
    spark = rows.sparkSession
    old_file_by_folder = {
        name: filesystem.find_data_file(spark, f"{path}/{name}") for name in folders
    }
    replace_partitions(rows, path, by, gathered=gathered)
    for name, old_file in old_file_by_folder.items():
        if old_file and filesystem.exists(spark, old_file):
            _truncate_partition(rows, f"{path}/{name}", by)


def _truncate_partition(rows: DataFrame, partition_path: str, by: str) -> None:
    _create_empty_df(rows.sparkSession, rows.drop(by).schema).write.parquet(
        partition_path, mode="overwrite"
    )


def append_rows(
    rows: DataFrame, path: str, by: str = "event_date", gathered: bool = False
) -> None:
    """Append rows to a partitioned table."""
    _partitioned_writer(rows, by, gathered).parquet(path, mode="append")


def replace_partitions(
    rows: DataFrame,
    path: str,
    by: str = "event_date",
    emptied: Collection[date | int | None] = (),
    gathered: bool = False,
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate those listed in ``emptied``.

    Other partitions are unchanged. Spark commits the new files only after every task has succeeded,
    so ``rows`` may be derived from the same table.
    """
    writer = _partitioned_writer(rows, by, gathered).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    for value in emptied:
        partition_path = f"{path}/{_partition_folder_name(by, value)}"
        if filesystem.exists(rows.sparkSession, partition_path):
            _truncate_partition(rows, partition_path, by)


def replace_report(report_df: DataFrame, path: str, *sort_columns: Column) -> None:
    """Overwrite a small aggregate table, such as one row per day, with a single sorted file.

    The new rows are computed before the old file is deleted, so a failed computation leaves it intact.
    """
    filesystem.require_replaceable(report_df.sparkSession, path)
    report_exists = filesystem.exists(report_df.sparkSession, path)
    single_partition_df = (
        materialize(report_df).coalesce(1)
        if report_exists
        else report_df.repartition(1)
    )
    single_partition_df.sortWithinPartitions(*sort_columns).write.parquet(
        path, mode="overwrite"
    )
