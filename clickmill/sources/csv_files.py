"""Read and write UTF-8 CSV export files.

Spark's CSV reader applies one file's header to all files and does not preserve row order. Exports
have differing columns, and publishing depends on row order, so they are read as text lines and
parsed by :mod:`clickmill.operators.exports`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickmill.functions.csv_text import ends_inside_quotes
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.scans import (
    MergeableAggregate,
    serial_block,
    with_preceding_aggregates,
)
from clickmill.session import snapshot
from clickmill.sources import filesystem

# Escape quotes by doubling them, and preserve whitespace around values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file, its input split and an ID that increases within the split.

    Split boundaries depend on the number of cores available at scan time. They can change when an
    executor is lost or added, so positions from different scans must never be combined.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    return lines.withColumn(
        "line_text",
        F.when(text.endswith("\r"), F.rtrim(text, F.lit("\r"))).otherwise(text),
    )


def scan_exports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the lines and headers of a file, folder or glob, for jobs that read the lines once.

    This avoids the snapshot needed for sequential numbering: ``file_id`` is the file path, and
    ``line_no`` is only a sort key within the file.
    """
    scanned = _strip_carriage_returns(_scan_lines(spark, path)).withColumnRenamed(
        "file", "file_id"
    )
    lines = scanned.select(
        "file_id", F.struct("split_start", "serial").alias("line_no"), "line_text"
    )
    first_splits = scanned.filter(F.col("split_start") == 0).groupBy("file_id")
    return lines, first_splits.agg(F.min_by("line_text", "serial").alias("line_text"))


def read_export_lines(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a file, folder or glob as ``(file, file_id, line_no, row_no, line_text)``.

    Files are numbered from 1 in name order. ``line_no`` is per file and ``row_no`` is global. Lines
    are copied to the shared folder, in parallel even for large files, and numbered using a lookup
    table of per-split offsets. With ``multi_line``, quoted fields may contain line breaks, and each
    record's lines are merged into one row that keeps the numbers of its first line.
    """
    split_keys = ["file", "split_start"]
    lines = snapshot(_scan_lines(spark, path))
    global_window = Window.orderBy(*split_keys)
    file_window = Window.partitionBy("file").orderBy("split_start")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_keys,
            F.dense_rank().over(Window.orderBy("file")).cast("long").alias("file_id"),
            (F.sum("n_lines").over(file_window) - F.col("last_serial")).alias(
                "to_line_no"
            ),
            (F.sum("n_lines").over(global_window) - F.col("last_serial")).alias(
                "to_row_no"
            ),
        )
    )
    numbered = lookup_join(lines, split_offsets, split_keys).select(
        "file",
        "file_id",
        (F.col("serial") + F.col("to_line_no")).alias("line_no"),
        (F.col("serial") + F.col("to_row_no")).alias("row_no"),
        "line_text",
    )
    return _strip_carriage_returns(
        _merge_multiline_records(numbered) if multi_line else numbered
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a quoted field, in parallel even within one large file.

    Each line either resets the quote state regardless of the previous state, preserves it, or
    toggles it. Whether a line ends inside quotes therefore follows from the last reset and the
    number of toggles since.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")

    def scan_preceding(rows: DataFrame, **aggregates: MergeableAggregate) -> DataFrame:
        return with_preceding_aggregates(
            rows, ["file_id"], serial_block("line_no"), ["line_no"], **aggregates
        )

    def last_value_where(condition: Column, value: Column) -> MergeableAggregate:
        return MergeableAggregate(
            F.max, F.when(condition, F.struct(line_no, value.alias("value")))
        )

    open_if_new = F.col("if_fresh")
    open_if_continued = F.col("if_continued")
    quote_lines = lines.filter(text.contains('"')).withColumns(
        {
            "if_fresh": ends_inside_quotes(text),
            "if_continued": ends_inside_quotes(F.concat(F.lit('"'), text)),
        }
    )
    quote_lines = scan_preceding(
        quote_lines,
        flips=MergeableAggregate(F.sum, (open_if_new & ~open_if_continued).cast("int")),
    )
    is_toggled = F.coalesce("flips", F.lit(0)) % 2 == 1
    quote_lines = scan_preceding(
        snapshot(quote_lines),
        settled=last_value_where(
            open_if_new == open_if_continued, open_if_new != is_toggled
        ),
    )
    starts_inside = F.coalesce("settled.value", F.lit(False)) != is_toggled
    ends_inside = F.when(starts_inside, open_if_continued).otherwise(open_if_new)
    quote_lines = quote_lines.select(
        *lines.columns,
        starts_inside.alias("starts_inside"),
        ends_inside.alias("ends_inside"),
    )

    with_quote_state = scan_preceding(
        snapshot(quote_lines).unionByName(
            lines.filter(~text.contains('"')), allowMissingColumns=True
        ),
        before=last_value_where(F.col("ends_inside").isNotNull(), F.col("ends_inside")),
        opening=MergeableAggregate(F.max, F.when(~F.col("starts_inside"), line_no)),
    )
    record_start = F.when(F.col("before.value"), F.col("opening")).when(
        F.col("ends_inside"), line_no
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, text)))["line_text"], "\n"
    )
    merged_records = (
        with_quote_state.filter(record_start.isNotNull())
        .groupBy("file", "file_id", record_start.alias("first_line"))
        .agg(F.min("row_no"), record_text)
    )
    return (
        with_quote_state.filter(record_start.isNull())
        .select(*lines.columns)
        .union(merged_records)
    )


def replace_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of CSV files, each with a header, preserving all values."""
    filesystem.require_replaceable(rows.sparkSession, path)
    rows.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read :func:`replace_csv` output as strings, preserving line breaks. Empty values become null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
