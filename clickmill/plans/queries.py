"""Batch jobs over a data directory. Each writes to a new work directory and reads the result back."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.funnel import is_purchase
from clickmill.functions.numbers import parse_id
from clickmill.functions.times import REPORTING_MONTH, Period
from clickmill.operators import quality
from clickmill.operators.exports import parse_export_records, extract_record_lines
from clickmill.operators.messages import TRIAL_ROWS, dead_letters, with_payload_fields
from clickmill.operators.profiling import daily_volume
from clickmill.plans import catalog, compaction, gates, incremental, intake, layers
from clickmill.plans.daily import DailyPipeline
from clickmill.plans.drills import PipelineDrill, run_maintenance_drill
from clickmill.plans.erasure import erase_users
from clickmill.plans.lake import DataLake
from clickmill.plans.restatement import IncrementalPipeline
from clickmill.plans.warehouse import Warehouse
from clickmill.scaling.joins import join_null_safe
from clickmill.scaling.scans import with_row_number
from clickmill.schemas import (
    BRONZE,
    DAILY_METRICS,
    EVENT_FIELDS,
    EVENT_KEY,
    LOG_POSITION,
    SILVER,
)
from clickmill.session import materialize, new_work_path
from clickmill.sources import parquet
from clickmill.sources.csv_files import read_export_lines
from clickmill.sources.message_log import FolderLog
from clickmill.sources.tables import read_bronze, read_silver, read_table, table_path

END_TO_END_MODULUS = 75
MID_MONTH = date(2019, 10, 16)
LAST_WEEK = date(2019, 10, 25)
BACKFILL_PERIOD = Period(date(2019, 10, 11), date(2019, 10, 20))


def _publish_and_read_back(records: DataFrame, limit: int = 0) -> DataFrame:
    """Publish to a new folder log and read the messages back as strings, with their payload fields."""
    spark = records.sparkSession
    message_log = FolderLog(new_work_path(spark, "log"))
    intake.publish(records, message_log, limit)
    string_casts = {
        name: F.col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return with_payload_fields(message_log.read(spark)).withColumns(string_casts)


def _split_by_ingest_date(
    bronze: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("ingested_at") < cutoff.isoformat()
    return bronze.filter(is_before_cutoff), bronze.filter(
        ~is_before_cutoff | F.col("ingested_at").isNull()
    )


def _run_candidate_checks(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    silver = read_table(spark, data_dir, table_name)
    return gates.check_candidate(
        silver, new_work_path(spark, "trial"), quality.standard_checks()
    )


def sample_export_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV sample of the exports containing the full history of one in 70 users."""
    path = new_work_path(spark, "sample")
    intake.write_sample(
        extract_record_lines(read_table(spark, data_dir, "export_lines")), path
    )
    return parse_export_records(read_export_lines(spark, path)).select(*EVENT_FIELDS)


def publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an export as JSON messages keyed by user, preserving file order for each user."""
    return _publish_and_read_back(read_table(spark, data_dir, "export_rows")).select(
        "row_no", "msg_key", "msg_value", "msg_partition", "msg_offset", *EVENT_FIELDS
    )


def publish_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the message log by publishing the first 10,000 rows of an export."""
    published = _publish_and_read_back(
        read_table(spark, data_dir, "export_rows"), TRIAL_ROWS
    )
    output_columns = ["msg_key", "event_time", "event_type"]
    numbered = with_row_number(
        published.select("row_no", *output_columns), "send_no", ["row_no"]
    )
    return numbered.select("row_no", "send_no", *output_columns)


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an export and count the messages and log partitions for each key."""
    published = _publish_and_read_back(read_table(spark, data_dir, "export_rows"))
    return published.groupBy("msg_key").agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("msg_partition").alias("n_partitions"),
    )


def keyed_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an export and number each key's messages in consumption (offset) order."""
    published = _publish_and_read_back(read_table(spark, data_dir, "export_rows"))
    positions = published.select("row_no", "msg_key", "msg_offset")
    return with_row_number(positions, "key_no", ["msg_offset"], ["msg_key"]).drop(
        "msg_offset"
    )


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an export's message count and last parseable event time."""
    return intake.summarise_publish(read_table(spark, data_dir, "export_rows"))


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead letters with quoted numbers, republish them and decode the resulting messages."""
    message_log = FolderLog(new_work_path(spark, "log"))
    intake.replay_dead_letters(
        materialize(dead_letters(read_table(spark, data_dir, "event_messages"))),
        message_log,
    )
    return with_payload_fields(message_log.read(spark)).select("row_no", *EVENT_FIELDS)


def export_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load CSV exports into a typed table, for historical data never published to the log."""
    lines = read_table(spark, data_dir, "export_lines")
    return intake.bulk_load(lines, new_work_path(spark, "history"))


def export_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the CSV exports, publish the sample, run the daily pipeline and return the daily metrics."""
    root = new_work_path(spark, "end-to-end")
    sample_path = f"{root}/sample"
    message_log = FolderLog(f"{root}/log")
    lines = extract_record_lines(read_table(spark, data_dir, "export_lines"))
    intake.write_sample(lines, sample_path, END_TO_END_MODULUS)
    # Key by the parsed id so each user maps to one partition, however the id is padded or signed.
    user_id = parse_id(F.col("user_id"))
    intake.publish(
        parse_export_records(read_export_lines(spark, sample_path)),
        message_log,
        key=user_id,
    )
    pipeline = DailyPipeline(spark, message_log, root)
    pipeline.refresh()
    return parquet.read_parquet(spark, pipeline.lake.daily, DAILY_METRICS)


def bronze_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze row counts per date and in total."""
    return layers.report_volume(read_bronze(spark, data_dir))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table: drop invalid rows, deduplicate and split the category path."""
    return layers.build_silver(
        read_bronze(spark, data_dir), new_work_path(spark, "silver")
    )


def silver_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that cleaning rejects, and return their log positions and rejection reasons."""
    rejects = layers.quarantine_rejects(
        read_bronze(spark, data_dir), new_work_path(spark, "rejects")
    )
    return rejects.select(*LOG_POSITION, "reason", "kept_partition", "kept_offset")


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily unique users, funnel counts, revenue, order value and conversion rates."""
    return layers.publish_daily_metrics(
        read_silver(spark, data_dir), new_work_path(spark, "daily")
    )


def gold_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each top-level category's funnel counts, revenue and conversion rates."""
    silver = read_silver(spark, data_dir)
    return layers.publish_category_funnel(silver, new_work_path(spark, "funnel"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all quality checks on the staged layer and on the gold tables derived from it."""
    return _run_candidate_checks(spark, data_dir, "silver_staged")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and failed checks for the staged and current silver tables."""
    staged, current = (
        quality.summarise_checks(_run_candidate_checks(spark, data_dir, name)).select(
            F.lit(name).alias("candidate"), "*"
        )
        for name in ("silver_staged", "silver_events")
    )
    return staged.unionByName(current)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile week-old silver and daily tables against bronze to find dates with missing clean events."""
    lake = DataLake(new_work_path(spark, "lake"))
    bronze = read_bronze(spark, data_dir)
    initial_batch, _ = _split_by_ingest_date(bronze, LAST_WEEK)
    silver = layers.build_silver(initial_batch, lake.silver)
    return quality.reconcile_layers(
        bronze, silver, layers.publish_daily_metrics(silver, lake.daily)
    )


def gated_date_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged layer per date; publish the dates that pass and quarantine the rest."""
    root = new_work_path(spark, "gate")
    staged = read_table(spark, data_dir, "silver_staged")
    return gates.publish_valid_dates(staged, f"{root}/published", f"{root}/held")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the message log and return its quality report."""
    message_log = FolderLog(table_path(data_dir, "event_messages"))
    pipeline = DailyPipeline(spark, message_log, new_work_path(spark, "lake"))
    pipeline.refresh()
    return spark.read.parquet(pipeline.lake.quality_report)


def bronze_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that ingestion appends each message exactly once across a stop and restart."""
    messages = read_table(spark, data_dir, "event_messages")
    return PipelineDrill(
        messages, new_work_path(spark, "drill"), MID_MONTH
    ).resume_landing()


def daily_run_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a rerun without new data is a no-op, and that late and redelivered events are handled."""
    messages = read_table(spark, data_dir, "event_messages")
    return PipelineDrill(
        messages, new_work_path(spark, "drill"), LAST_WEEK
    ).refresh_reports()


def daily_run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that reprocessing only dates with new rows gives the same daily metrics as a full rebuild."""
    messages = read_table(spark, data_dir, "event_messages")
    return PipelineDrill(
        messages, new_work_path(spark, "drill"), LAST_WEEK, IncrementalPipeline
    ).refresh_reports()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a failed run leaves the reports intact, and that a retry brings them up to date."""
    messages = read_table(spark, data_dir, "event_messages")
    return PipelineDrill(
        messages, new_work_path(spark, "drill"), LAST_WEEK
    ).retry_after_failure()


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the earlier rows, then merge the last week's rows twice to simulate a retry."""
    path = new_work_path(spark, "silver")
    initial_batch, new_batch = _split_by_ingest_date(
        read_bronze(spark, data_dir), LAST_WEEK
    )
    incremental.rebuild_silver(initial_batch, path)
    incremental.merge_events(new_batch, path)
    incremental.merge_events(new_batch, path)
    silver = parquet.read_parquet(spark, path, incremental.TRACKED_SILVER)
    return silver.select(*EVENT_KEY, "price", "event_date", *LOG_POSITION, "outcome")


def silver_backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ten days of the staged layer from bronze and return per-date counts."""
    path = new_work_path(spark, "silver")
    parquet.replace_table(read_table(spark, data_dir, "silver_staged"), path)
    incremental.backfill_dates(
        read_bronze(spark, data_dir), path, BACKFILL_PERIOD.days()
    )
    is_rebuilt = F.coalesce(BACKFILL_PERIOD.has_date(F.col("event_date")), F.lit(False))
    return (
        parquet.read_parquet(spark, path, SILVER)
        .groupBy("event_date", is_rebuilt.alias("rebuilt"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product table from the earlier rows, then upsert the last week's rows."""
    path = new_work_path(spark, "products")
    for batch in _split_by_ingest_date(read_bronze(spark, data_dir), LAST_WEEK):
        catalog.upsert_products(batch, path)
    return catalog.read_products(spark, path)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze with separate files per log partition, compact it and return per-date statistics."""
    path = f"{new_work_path(spark, 'compaction')}/bronze"
    compaction.write_large_files(
        read_bronze(spark, data_dir), path, apart=["kafka_partition"]
    )
    inventory_before = materialize(compaction.file_inventory(spark, path, BRONZE))
    compaction.compact_table(spark, path, BRONZE)
    inventory_after = compaction.file_inventory(spark, path, BRONZE)
    file_stats = join_null_safe(
        inventory_before.select("event_date", F.col("files").alias("files_before")),
        inventory_after.withColumnsRenamed(
            {"files": "files_after", "bytes": "bytes_after"}
        ),
        ["event_date"],
    )
    row_stats = (
        parquet.read_parquet(spark, path, BRONZE)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(*LOG_POSITION).alias("n_positions"),
            F.min("kafka_offset").alias("min_offset"),
            F.max("kafka_offset").alias("max_offset"),
        )
    )
    return join_null_safe(row_stats, file_stats, ["event_date"])


def lake_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that a live report stays correct while its table is backfilled, compacted, merged and rebuilt."""
    initial_batch, new_batch = _split_by_ingest_date(
        read_bronze(spark, data_dir), LAST_WEEK
    )
    return run_maintenance_drill(
        initial_batch, new_batch, new_work_path(spark, "drill"), BACKFILL_PERIOD.days()
    )


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users seen on the staged layer's last day from a lake, and count erased and remaining rows."""
    lake = DataLake(new_work_path(spark, "lake"))
    bronze = read_bronze(spark, data_dir)
    parquet.replace_table(bronze, lake.bronze.table)
    silver = layers.build_silver(bronze, lake.silver)
    layers.publish_gold(silver, lake)

    erasure_requests = read_table(spark, data_dir, "silver_staged").filter(
        F.col("event_date") == REPORTING_MONTH.last
    )
    erased_counts = erase_users(lake, erasure_requests)
    volumes = {
        "bronze_erased": erased_counts.filter("layer = 'bronze'"),
        "bronze_rows": daily_volume(
            parquet.read_parquet(spark, lake.bronze.table, BRONZE)
        ),
        "silver_erased": erased_counts.filter("layer = 'silver'"),
        "silver_rows": daily_volume(parquet.read_parquet(spark, lake.silver, SILVER)),
    }
    labelled_counts = (
        df.select("event_date", "n_events", F.lit(name).alias("name"))
        for name, df in volumes.items()
    )
    counts_by_date = (
        reduce(DataFrame.union, labelled_counts)
        .groupBy("event_date")
        .pivot("name", list(volumes))
        .sum("n_events")
    )
    daily = parquet.read_parquet(spark, lake.daily, DAILY_METRICS)
    gold_metrics = daily.select("event_date", "unique_users", "purchases", "revenue")
    return join_null_safe(
        counts_by_date.fillna(0), gold_metrics, ["event_date"], "left"
    )


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned events into a star schema in two batches, then join the facts to their dimensions."""
    warehouse = Warehouse(spark, new_work_path(spark, "warehouse"))
    silver = read_silver(spark, data_dir)
    is_before_cutoff = F.coalesce(F.col("event_date") < LAST_WEEK, F.lit(False))
    for batch in (silver.filter(is_before_cutoff), silver.filter(~is_before_cutoff)):
        warehouse.load(batch)
    warehouse.check()
    dimension_columns = [
        "date_key",
        "week_start",
        "product_key",
        "user_key",
        "user_first_date",
        "user_last_date",
    ]
    return warehouse.events().select(*EVENT_FIELDS, *dimension_columns)
