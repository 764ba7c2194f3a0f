"""CLI subcommands. Function parameters become arguments, and docstring summaries become help text."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.times import Period
from clickmill.menu import get_all_queries
from clickmill.operators import exports
from clickmill.operators.quality import reconcile_layers, standard_checks
from clickmill.plans import catalog, compaction, gates, incremental, intake, layers
from clickmill.plans.daily import DailyPipeline
from clickmill.plans.delivery import sample_delivery
from clickmill.plans.erasure import erase_users
from clickmill.plans.lake import DataLake
from clickmill.plans.restatement import IncrementalPipeline
from clickmill.plans.warehouse import Warehouse
from clickmill.schemas import BRONZE, DAILY_METRICS, SILVER
from clickmill.session import materialize, new_work_path
from clickmill.sources.csv_files import read_export_lines, scan_exports
from clickmill.sources.message_log import MessageLog
from clickmill.sources.parquet import read_parquet, stream_parquet
from clickmill.streaming import landing, live_cleaning, live_reports, live_shoppers
from clickmill.streaming.sinks import StreamTarget, run_available_now

LAYERS = {"bronze": BRONZE, "silver": SILVER}

# Maps each streaming job to its source schema and the function that builds its writer.
LIVE_JOBS = {
    "silver": (BRONZE, live_cleaning.keep_silver),
    "quality": (BRONZE, live_reports.monitor_quality),
    "daily-metrics": (SILVER, live_reports.keep_daily_metrics),
    "hourly-funnel": (SILVER, live_reports.keep_hourly_funnel),
    "trending": (SILVER, live_reports.keep_trending_products),
    "visits": (SILVER, live_shoppers.keep_visits),
    "conversions": (SILVER, live_shoppers.match_conversions),
    "open-carts": (SILVER, live_shoppers.keep_open_carts),
}

# Readers for merge-on-read tables, which append changes as new rows. Each takes its job's target path.
DELTA_READERS = {
    "visits": lambda spark, target: live_shoppers.read_visits(
        spark, StreamTarget(target)
    ),
    "open-carts": lambda spark, target: live_shoppers.read_open_carts(
        spark, StreamTarget(target)
    ),
    "products": catalog.read_products,
}


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _read_export_records(
    spark: SparkSession, export: str, multi_line: bool
) -> DataFrame:
    return exports.parse_export_records(read_export_lines(spark, export, multi_line))


def _run_stream(writer: DataStreamWriter, every: int | None) -> None:
    if every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=f"{every} seconds").start().awaitTermination()


def sample(
    spark: SparkSession,
    export: str,
    target: str,
    modulus: int,
    strict: bool,
    whole_records: bool,
) -> None:
    """Sample CSV exports by user, keeping each sampled user's full history."""
    if whole_records:
        sample_delivery(spark, export, target, modulus, strict)
        return
    lines, headers = scan_exports(spark, export)
    headers = materialize(headers)
    exports.validate_headers(headers, "file_id", ["user_id"], strict)
    if headers.filter(
        F.size(exports.missing_header_columns(["user_id"])) == 0
    ).isEmpty():
        raise exports.FaultyExport(
            f"No file in {export} has a user_id, so nothing was replaced"
        )
    intake.write_sample(exports.with_layout(lines, headers), target, modulus)


def validate(spark: SparkSession, export: str, multi_line: bool) -> None:
    """Fail if CSV exports contain an unparseable number or timestamp."""
    exports.require_well_typed(_read_export_records(spark, export, multi_line))


def publish(
    spark: SparkSession,
    export: str,
    log: MessageLog,
    limit: int,
    strict: bool,
    multi_line: bool,
) -> None:
    """Publish CSV exports to the message log, keyed by user."""
    intake.publish(
        _read_export_records(spark, export, multi_line), log, limit, strict=strict
    )


def load(spark: SparkSession, export: str, target: str, multi_line: bool) -> None:
    """Bulk load CSV exports directly into a typed table."""
    intake.bulk_load(read_export_lines(spark, export, multi_line), target)


def smoke(spark: SparkSession, log: MessageLog) -> None:
    """Read the message log from the earliest offset and profile each micro-batch."""
    landing.profile_batches(spark, log.stream(spark))


def land(spark: SparkSession, log: MessageLog, target: str, every: int | None) -> None:
    """Append new messages to a bronze table."""
    _run_stream(landing.land_messages(log.stream(spark), StreamTarget(target)), every)


def dead_letters(
    spark: SparkSession, log: MessageLog, target: str, every: int | None
) -> None:
    """Write messages that cannot be fully decoded to a dead-letter table."""
    _run_stream(
        landing.keep_dead_letters(log.stream(spark), StreamTarget(target)), every
    )


def replay(spark: SparkSession, letters: str, log: MessageLog) -> None:
    """Republish repairable dead letters to the message log."""
    intake.replay_dead_letters(
        spark.read.schema(landing.DEAD_LETTERS_SCHEMA).parquet(letters), log
    )


def run(
    spark: SparkSession,
    log: MessageLog,
    root: str,
    stages: Sequence[str],
    changed_only: bool,
    first_day: date,
    last_day: date,
    expected_days: int | None,
) -> None:
    """Run the daily pipeline: ingest, clean, aggregate and validate."""
    pipeline_cls = IncrementalPipeline if changed_only else DailyPipeline
    checks = standard_checks(Period(first_day, last_day), expected_days)
    result = pipeline_cls(spark, log, root, checks).run(stages)
    if not result.succeeded:
        raise result.error


def reconcile(spark: SparkSession, root: str) -> None:
    """Fail if a lake's silver or gold layer does not reconcile with bronze on any date."""
    lake = DataLake(root)
    table_schemas = {
        lake.bronze.table: BRONZE,
        lake.silver: SILVER,
        lake.daily: DAILY_METRICS,
    }
    gates.enforce_reconciliation(
        reconcile_layers(
            *(read_parquet(spark, *table) for table in table_schemas.items())
        )
    )


def volume(spark: SparkSession, bronze: str) -> None:
    """Show bronze row counts by date."""
    layers.report_volume(read_parquet(spark, bronze, BRONZE))


def quarantine(spark: SparkSession, bronze: str, target: str) -> None:
    """Quarantine rows rejected during cleaning, with their rejection reasons."""
    layers.quarantine_rejects(read_parquet(spark, bronze, BRONZE), target)


def merge(spark: SparkSession, bronze: str, silver: str) -> None:
    """Merge bronze rows into a silver table."""
    incremental.merge_events(read_parquet(spark, bronze, BRONZE), silver)


def backfill(
    spark: SparkSession, bronze: str, silver: str, first: date, last: date
) -> None:
    """Backfill a silver table for a date range, leaving other dates unchanged."""
    incremental.backfill_dates(
        read_parquet(spark, bronze, BRONZE), silver, Period(first, last).days()
    )


def products(spark: SparkSession, bronze: str, target: str) -> None:
    """Upsert products from bronze rows into a product table."""
    catalog.upsert_products(read_parquet(spark, bronze, BRONZE), target)


def compact(spark: SparkSession, layer: str, table: str) -> None:
    """Compact a table's small files into fewer, larger files."""
    compaction.compact_table(spark, table, LAYERS[layer])


def erase(spark: SparkSession, requests: str, root: str) -> None:
    """Erase the requested users from a lake's bronze and silver layers, and recompute its reports."""
    erased = erase_users(DataLake(root), spark.read.parquet(requests))
    erased.groupBy("layer").agg(F.sum("n_events").alias("rows_erased")).orderBy(
        "layer"
    ).show()


def warehouse(spark: SparkSession, silver: str, target: str) -> None:
    """Load cleaned events into a star schema and check referential integrity."""
    star_schema = Warehouse(spark, target)
    star_schema.load(read_parquet(spark, silver, SILVER))
    star_schema.check()


def gate(
    spark: SparkSession,
    silver: str,
    first_day: date,
    last_day: date,
    expected_days: int | None,
) -> None:
    """Run all quality checks on a silver table, and fail if any does not pass."""
    checks = standard_checks(Period(first_day, last_day), expected_days)
    candidate = read_parquet(spark, silver, SILVER)
    gates.enforce_quality(
        gates.check_candidate(candidate, new_work_path(spark, "trial"), checks)
    )


def release(
    spark: SparkSession,
    silver: str,
    target: str,
    held: str,
    first_day: date,
    last_day: date,
) -> None:
    """Publish the valid dates of a staged silver table and quarantine the rest."""
    staged = read_parquet(spark, silver, SILVER)
    report = gates.publish_valid_dates(
        staged, target, held, Period(first_day, last_day)
    )
    report.orderBy("published", "event_date").show(report.count())


def live(
    spark: SparkSession, job: str, table: str, target: str, every: int | None
) -> None:
    """Run a streaming job that updates its target from a bronze or silver table."""
    schema, build_writer = LIVE_JOBS[job]
    _run_stream(
        build_writer(stream_parquet(spark, table, schema), StreamTarget(target)), every
    )


def current(spark: SparkSession, kind: str, target: str, output: str | None) -> None:
    """Show or write the current snapshot of visits, open carts or products, with all changes applied."""
    _write_or_show(DELTA_READERS[kind](spark, target), output)


def price_check(
    spark: SparkSession, bronze: str, silver: str, target: str, every: int | None
) -> None:
    """Flag incoming bronze rows whose price is an outlier against the product's price history."""
    bronze_stream = stream_parquet(spark, bronze, BRONZE)
    history = read_parquet(spark, silver, SILVER)
    _run_stream(
        live_cleaning.flag_unusual_prices(bronze_stream, history, StreamTarget(target)),
        every,
    )


def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a built-in query and show its first rows or write the full result."""
    _write_or_show(get_all_queries()[name](spark, data_dir), output)
