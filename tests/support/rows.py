"""Helpers for building small test tables. All users, sessions and products are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill.schemas import CATEGORY_LEVELS, PAYLOAD
from clickmill.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2019, 10, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2019-10-01 00:00:00 UTC."""
    return START + timedelta(seconds=seconds)


def event(seconds: int | None, event_type: str | None = "view", **changes) -> dict:
    """Build an event row with bronze and silver columns. If ``seconds`` is None, its event time is unparseable."""
    event_ts = None if seconds is None else at(seconds)
    category_code = changes.get("category_code", "home.kitchen")
    category_levels = dict(
        zip(CATEGORY_LEVELS, [] if category_code is None else category_code.split("."))
    )
    return {
        "event_time": f"{event_ts:%Y-%m-%d %H:%M:%S} UTC" if event_ts else "not-a-time",
        "event_type": event_type,
        "product_id": 10,
        "category_id": 1,
        "category_code": category_code,
        "brand": "acme",
        "price": 1.0,
        "user_id": 1,
        "user_session": "s",
        "ingested_at": event_ts.isoformat() if event_ts else None,
        "kafka_partition": 0,
        "event_ts": event_ts,
        "event_date": event_ts.date() if event_ts else None,
        **category_levels,
        **changes,
    }


def assign_offsets(rows: Iterable[dict], first_offset: int = 0) -> list[dict]:
    """Assign consecutive Kafka offsets to rows, preserving any that are already set."""
    return [
        {"kafka_offset": offset, **row} for offset, row in enumerate(rows, first_offset)
    ]


def payload(row: dict) -> bytes:
    return json.dumps({name: row.get(name) for name in PAYLOAD.names}).encode()


def messages(
    values: Iterable[dict | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build message rows for a single Kafka partition from events or raw payloads."""
    return [
        {
            "msg_key": b"",
            "msg_value": payload(value) if isinstance(value, dict) else value,
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_timestamp": at(offset),
        }
        for offset, value in enumerate(values, first_offset)
    ]


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_parquet_file(
    table_dir: Path, rows: Iterable[dict], schema: StructType
) -> None:
    """Append rows to ``table_dir`` as a new Parquet file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(make_arrow_table(rows, schema), table_dir / file_name)


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table under its name in ``data_dir``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        append_parquet_file(
            Path(table_path(str(data_dir), name)), tables.get(name, []), schema
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows in ascending order, nulls first, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.orderBy(*selected_df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return the table's Parquet file paths relative to ``table_dir``. Spark never reuses a file name."""
    return {
        str(file.relative_to(table_dir)) for file in Path(table_dir).rglob("*.parquet")
    }
