"""Compare Spark results with DuckDB results or with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.sources.tables import TABLE_SCHEMAS, table_path

_TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last so that rounding errors cannot change the row order.
    columns = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    normalized_columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    )

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in normalized_columns)), key=sort_key
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=_TOLERANCE, abs_tol=1e-12
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(f.name, _normalize_type(f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"Columns {schemas[0]} instead of {schemas[1]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"Row {actual_row} instead of {expected_row}"
