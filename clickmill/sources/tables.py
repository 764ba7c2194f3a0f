"""Named input tables, each stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from clickmill import schemas
from clickmill.sources.parquet import read_parquet, stream_parquet

TABLE_SCHEMAS = {
    "export_lines": schemas.EXPORT_LINES,
    "export_rows": schemas.EXPORT_ROWS,
    "event_messages": schemas.MESSAGES,
    "bronze_events": schemas.BRONZE,
    "silver_events": schemas.SILVER,
    "silver_staged": schemas.SILVER,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream using its schema from ``TABLE_SCHEMAS``."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_events")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_events")
