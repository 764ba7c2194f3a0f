"""Queries that run a single reader or writer on a data directory. Written output is read back."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators import metrics, profiling
from clickmill.schemas import EVENT_FIELDS, SILVER
from clickmill.session import new_work_path
from clickmill.sources import csv_files, parquet
from clickmill.sources.tables import read_bronze, read_silver, read_table


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze layer with its declared schema."""
    return read_bronze(spark, data_dir)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export rows as CSV with their text unchanged."""
    path = new_work_path(spark, "csv")
    csv_files.replace_csv(
        read_table(spark, data_dir, "export_rows").select(*EVENT_FIELDS), path
    )
    return csv_files.read_csv(spark, path, EVENT_FIELDS)


def partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer as a table partitioned by date."""
    path = new_work_path(spark, "by-date")
    parquet.replace_table(read_silver(spark, data_dir), path)
    return parquet.read_parquet(spark, path, SILVER)


def single_file_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily bronze event counts to a single file sorted by date."""
    path = new_work_path(spark, "volume")
    volume_df = profiling.daily_volume(read_bronze(spark, data_dir))
    parquet.replace_report(volume_df, path, *metrics.date_order())
    return parquet.read_parquet(spark, path, volume_df.schema)
