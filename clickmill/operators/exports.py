"""Parse CSV export lines into string records and convert them to typed events."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.csv_text import null_if_empty, split_fields
from clickmill.functions.numbers import parse_id, parse_price
from clickmill.functions.times import parse_event_time
from clickmill.scaling.joins import lookup_join
from clickmill.schemas import EVENT_FIELDS, ID_FIELDS

log = logging.getLogger(__name__)

NUMBER_PARSERS = {**dict.fromkeys(ID_FIELDS, parse_id), "price": parse_price}


class FaultyExport(ValueError):
    """Raised when an export fails validation in strict mode."""


def missing_header_columns(required: Sequence[str]) -> Column:
    """Return the ``required`` columns that are missing from the header in ``line_text``."""
    return F.array_except(F.lit(list(required)), split_fields(F.col("line_text")))


def validate_headers(
    headers: DataFrame, file_col: str, required: Sequence[str], strict: bool
) -> None:
    """Warn for each file missing a required column and, if ``strict``, raise :class:`FaultyExport`."""
    rejected = headers.select(
        file_col, missing_header_columns(required).alias("lacking")
    ).filter(F.size("lacking") > 0)
    n_rejected = 0
    for n_rejected, (name, missing_cols) in enumerate(rejected.toLocalIterator(), 1):
        log.warning("Refused %s, which lacks %s", name, " and ".join(missing_cols))
    if n_rejected and strict:
        raise FaultyExport(
            f"{n_rejected} files lack a needed column, so nothing was replaced"
        )


def with_layout(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the record lines, each with a ``layout`` derived from its file's header.

    The layout holds the column index of each event field. Blank lines and repeated headers are
    dropped. Both DataFrames must have the columns ``file_id`` and ``line_text``.
    """
    text = F.col("line_text")
    parsed_headers = headers.select(
        "file_id", text.alias("header"), split_fields(text).alias("names")
    )
    indexes = (
        (F.array_position("names", name) - 1).cast("int").alias(name)
        for name in EVENT_FIELDS
    )
    return (
        lookup_join(
            lines.filter(text != ""),
            parsed_headers.select("file_id", "header", *indexes),
            ["file_id"],
            "left",
        )
        .filter(~text.eqNullSafe(F.col("header")))
        .select(*lines.columns, F.struct(*EVENT_FIELDS).alias("layout"))
    )


def extract_record_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`with_layout` to numbered lines, using each file's first line as its header."""
    return with_layout(
        lines.filter(F.col("line_no") > 1), lines.filter(F.col("line_no") == 1)
    )


def record_field(name: str) -> Column:
    """Extract one event field from a record line as a string, for use in highly selective filters."""
    return F.get(split_fields(F.col("line_text")), F.col("layout")[name])


def split_records(lines: DataFrame) -> DataFrame:
    """Split record lines into the nine event fields, as strings, and add the field count ``n_fields``.

    Empty and missing fields become null, as do all fields of a file without a header.
    """
    fields = (
        null_if_empty(F.get("fields", F.col("layout")[name])).alias(name)
        for name in EVENT_FIELDS
    )
    # The generator blocks predicate pushdown, so each line is split only once.
    split_lines = lines.withColumn(
        "fields", F.explode_outer(F.array(split_fields(F.col("line_text"))))
    )
    position_cols = lines.drop("line_text", "layout").columns
    return split_lines.select(
        *position_cols, *fields, F.size("fields").alias("n_fields")
    )


def parse_export_records(lines: DataFrame) -> DataFrame:
    """Parse numbered export lines into string records, preserving their line numbers."""
    return split_records(extract_record_lines(lines))


def typed_events(records: DataFrame) -> DataFrame:
    """Cast the nine string fields to their types. Empty strings and unparseable numbers become null."""
    return records.withColumns(
        {
            name: NUMBER_PARSERS.get(name, null_if_empty)(F.col(name))
            for name in EVENT_FIELDS
        }
    )


def find_type_errors(records: DataFrame) -> DataFrame:
    """Return one ``(row_no, field_name, raw_value)`` row per unparseable number or timestamp.

    A missing number is allowed, but a missing timestamp is an error.
    """

    def build_field_check(name: str, is_invalid: Column) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("raw_value"),
            is_invalid.alias("faulty"),
        )

    field_checks = [
        build_field_check("event_time", parse_event_time(F.col("event_time")).isNull())
    ]
    for name, parse in NUMBER_PARSERS.items():
        field_checks.append(
            build_field_check(name, (F.col(name) != "") & parse(F.col(name)).isNull())
        )
    return (
        records.select("row_no", F.inline(F.array(*field_checks)))
        .filter("faulty")
        .drop("faulty")
    )


def require_well_typed(records: DataFrame) -> None:
    """Enforce strict mode: raise :class:`FaultyExport` if :func:`find_type_errors` returns any rows."""
    errors_by_field = (
        find_type_errors(records)
        .groupBy("field_name")
        .agg(F.count("*"), F.min("row_no"))
    )
    errors = [
        f"{name}: {n} (first in row {row_no})"
        for name, n, row_no in sorted(errors_by_field.collect())
    ]
    if errors:
        raise FaultyExport(f"Unreadable values in {', '.join(errors)}")
