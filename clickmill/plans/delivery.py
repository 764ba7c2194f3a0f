"""Per-file ingestion of a delivery of CSV exports, preserving all columns and line breaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.csv_text import split_fields
from clickmill.functions.numbers import floor_div
from clickmill.operators import exports, sampling
from clickmill.plans.intake import SampleReport
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.scans import with_row_number
from clickmill.session import snapshot
from clickmill.sources import filesystem
from clickmill.sources.csv_files import read_export_lines

REQUIRED_COLUMNS = ("user_id", "event_time")

# Number of input file lines covered by each part file of its sample.
LINES_PER_PART = 20_000_000


def _read_records_and_headers(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the data records, with a ``header`` column, and the headers (each file's first record)."""
    records = snapshot(
        read_export_lines(spark, path, multi_line=True).filter(F.col("line_text") != "")
    )
    first_record = F.min(F.struct("line_no", "line_text")).alias("first")
    headers = snapshot(
        records.groupBy("file_id", "file")
        .agg(first_record)
        .select("file_id", "file", "first.*")
    )
    joined_df = lookup_join(
        records,
        headers.drop("file").toDF("file_id", "header_no", "header"),
        ["file_id"],
    )
    return joined_df.filter(F.col("line_no") > F.col("header_no")), headers


def sample_delivery(
    spark: SparkSession,
    delivery: str,
    path: str,
    modulus: int = sampling.DEFAULT_MODULUS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite ``path`` with a 1-in-``modulus`` user sample of each file, keeping the file's header.

    Records are copied verbatim. A file missing any of the ``REQUIRED_COLUMNS`` is reported and skipped;
    in ``strict`` mode it fails the job, leaving the previous sample intact. Returns each ``file`` with its
    ``file_id``, its ``header`` fields and whether it was ``accepted``.
    """
    names = split_fields(F.col("header"))
    fields = split_fields(F.col("line_text"))
    user_id, event_time = (
        F.get(fields, F.array_position(names, name).cast("int") - 1)
        for name in REQUIRED_COLUMNS
    )
    in_sample = sampling.is_sampled(user_id, modulus)
    records, headers = _read_records_and_headers(spark, delivery)
    exports.validate_headers(headers, "file", REQUIRED_COLUMNS, strict)
    headers = headers.withColumn(
        "accepted", F.size(exports.missing_header_columns(REQUIRED_COLUMNS)) == 0
    )
    records = lookup_join(
        records, headers.filter("accepted").select("file_id"), ["file_id"], "semi"
    )

    sample = snapshot(
        records.filter(in_sample).select(
            "file_id", "line_no", "line_text", event_time.alias("event_time")
        )
    )
    _write_samples(sample, headers.filter("accepted"), path)
    sample_stats = sample.agg(
        F.count("*"), *sampling.time_range(F.struct("file_id", "line_no"))
    ).first()
    print(SampleReport(modulus, records.count(), *sample_stats))
    return headers.select("file_id", "file", fields.alias("header"), "accepted")


def _write_samples(sample: DataFrame, headers: DataFrame, path: str) -> None:
    """Write ``file_id=N/part=N`` partitions, each with a single file that starts with the header."""
    sample = sample.select(
        "file_id",
        floor_div(F.col("line_no"), LINES_PER_PART).alias("part"),
        "line_no",
        "line_text",
    )
    parts = (
        sample.select("file_id", "part")
        .union(headers.select("file_id", F.lit(0)))
        .distinct()
    )
    lines = parts.join(headers, "file_id").select(*sample.columns).union(sample)
    filesystem.require_replaceable(sample.sparkSession, path)
    sorted_df = lines.repartition("file_id", "part").sortWithinPartitions(
        "file_id", "part", "line_no"
    )
    writer = (
        sorted_df.drop("line_no")
        .write.partitionBy("file_id", "part")
        .option("partitionOverwriteMode", "static")
    )
    writer.mode("overwrite").text(path, lineSep="\n")


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read each sample's records as ``file_id``, ``record_no`` and ``fields``. Record 0 is the header."""
    records, headers = _read_records_and_headers(spark, path)
    file_id, part = (
        F.regexp_extract("file", r"file_id=(\d+)/part=(\d+)/[^/]+$", n).cast("long")
        for n in (1, 2)
    )
    columns = [file_id.alias("file_id"), part.alias("part"), "line_no", "line_text"]
    data_rows = with_row_number(
        records.select(*columns), "record_no", ["part", "line_no"], ["file_id"]
    )
    header_rows = headers.select(*columns, F.lit(0).alias("record_no")).filter(
        F.col("part") == 0
    )
    return data_rows.union(header_rows).select(
        "file_id", "record_no", split_fields(F.col("line_text")).alias("fields")
    )
