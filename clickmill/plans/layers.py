"""Jobs that rebuild the silver and gold tables. Each returns its table read back from storage."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from clickmill.operators import cleaning, metrics, profiling
from clickmill.plans.incremental import rebuild_silver
from clickmill.plans.lake import DataLake
from clickmill.schemas import CATEGORY_FUNNEL, DAILY_METRICS, SILVER
from clickmill.session import materialize
from clickmill.sources import parquet


def report_volume(bronze: DataFrame) -> DataFrame:
    """Show bronze row counts for the earliest dates and return the counts for all dates."""
    volume = materialize(profiling.volume_report(bronze))
    metrics.first_days(volume).show(metrics.DAYS_SHOWN, truncate=False)
    return volume


def build_silver(bronze: DataFrame, path: str) -> DataFrame:
    """Overwrite the silver table with cleaned ``bronze`` events and print kept and dropped row counts.

    The counts come from the stored tables, so the events are deduplicated only once.
    """
    rebuild_silver(bronze, path)
    silver = parquet.read_parquet(bronze.sparkSession, path, SILVER)
    type_counts = sorted(
        silver.groupBy("event_type").count().collect(), key=lambda row: -row["count"]
    )
    rows_read = bronze.count()
    rows_kept = sum(row["count"] for row in type_counts)
    print(
        f"Silver: {rows_read} rows read, {rows_kept} kept, {rows_read - rows_kept} dropped"
    )
    print(
        "Silver rows by type:",
        ", ".join(f"{event_type} {count}" for event_type, count in type_counts),
    )
    return silver


def quarantine_rejects(bronze: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table with the rows that cleaning rejects, partitioned by reason."""
    rejects = cleaning.get_rejected_rows(bronze)
    parquet.replace_table(rejects, path, by="reason")
    return parquet.read_parquet(bronze.sparkSession, path, rejects.schema)


def publish_daily_metrics(silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the daily table with a single file sorted by date, and show the earliest days."""
    parquet.replace_report(metrics.daily_metrics(silver), path, *metrics.date_order())
    daily = parquet.read_parquet(silver.sparkSession, path, DAILY_METRICS)
    daily.show(metrics.DAYS_SHOWN, truncate=False)
    return daily


def publish_category_funnel(silver: DataFrame, path: str) -> DataFrame:
    """Overwrite the funnel table with a single file sorted by revenue, and show the top categories."""
    parquet.replace_report(
        metrics.category_funnel(silver), path, *metrics.revenue_order()
    )
    funnel = parquet.read_parquet(silver.sparkSession, path, CATEGORY_FUNNEL)
    funnel.show(metrics.CATEGORIES_SHOWN, truncate=False)
    return funnel


def publish_gold(silver: DataFrame, lake: DataLake) -> None:
    """Publish both gold tables. They are independent, so their jobs run concurrently."""
    jobs = {publish_daily_metrics: lake.daily, publish_category_funnel: lake.funnel}
    make_inheritable = inheritable_thread_target(silver.sparkSession)
    with ThreadPoolExecutor(len(jobs)) as pool:
        for future in [
            pool.submit(make_inheritable(publish), silver, path)
            for publish, path in jobs.items()
        ]:
            future.result()
