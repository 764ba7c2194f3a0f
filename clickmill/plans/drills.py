"""Recovery drills that simulate restarts, reruns, failures and maintenance on a copy of the data."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmill.functions.funnel import FUNNEL_TOTALS
from clickmill.functions.numbers import exact_sum
from clickmill.functions.times import midnight
from clickmill.functions.validity import is_valid
from clickmill.operators.cleaning import deduplicate_keep_first
from clickmill.plans import incremental
from clickmill.plans.compaction import compact_table
from clickmill.plans.daily import DailyPipeline
from clickmill.scaling.joins import join_null_safe
from clickmill.schemas import BRONZE, CATEGORY_FUNNEL, DAILY_METRICS, SILVER
from clickmill.session import materialize
from clickmill.sources.message_log import FolderLog
from clickmill.sources.parquet import read_parquet, stream_parquet
from clickmill.streaming.live_reports import keep_daily_metrics
from clickmill.streaming.sinks import StreamTarget, run_available_now


class SimulatedOutageError(RuntimeError):
    """A failure injected by a drill."""


class _FailingCleanPipeline(DailyPipeline):
    def clean(self) -> None:
        raise SimulatedOutageError("Cleaning is out of service for this drill")


class PipelineDrill:
    """A daily pipeline under ``root`` whose message log receives ``messages`` in two batches.

    The first batch holds messages sent before ``cutoff_date``, and the second holds the rest. Each
    drill has three runs and returns a snapshot of the output after each, keyed by ``run_no``.
    """

    def __init__(
        self,
        messages: DataFrame,
        root: str,
        cutoff_date: date,
        pipeline_cls: type[DailyPipeline] = DailyPipeline,
    ):
        self._spark: SparkSession = messages.sparkSession
        before_cutoff = F.col("msg_timestamp") < midnight(cutoff_date)
        self._deliveries = {
            1: messages.filter(before_cutoff),
            2: messages.filter(~before_cutoff),
        }
        self._log = FolderLog(f"{root}/log")
        self._chain = pipeline_cls(self._spark, self._log, root)
        self._snapshots: list[DataFrame] = []

    def _deliver(self, batch_no: int) -> None:
        self._deliveries[batch_no].write.parquet(self._log.path, mode="append")

    def _record(self, table: DataFrame) -> None:
        run_no = F.lit(len(self._snapshots) + 1).alias("run_no")
        self._snapshots.append(materialize(table.select(run_no, "*")))

    def _recorded(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._snapshots)

    def resume_landing(self) -> DataFrame:
        """Run ingestion on batch 1, no new data, then batch 2; return row counts per Kafka partition."""
        for batch_no in (1, None, 2):
            if batch_no:
                self._deliver(batch_no)
            self._chain.land()
            bronze = self._chain.lake.bronze.read(self._spark, BRONZE)
            self._record(
                bronze.groupBy("kafka_partition").agg(
                    F.count("*").alias("n_rows"),
                    F.count_distinct("kafka_offset").alias("n_offsets"),
                    F.max("kafka_offset").alias("last_offset"),
                )
            )
        partitions = self._log.read(self._spark).select("msg_partition").distinct()
        run_partitions = partitions.select(
            F.explode(F.lit([1, 2, 3])).alias("run_no"),
            F.col("msg_partition").alias("kafka_partition"),
        )
        run_window = Window.partitionBy("kafka_partition").orderBy("run_no")
        rows_added = (F.col("n_rows") - F.lag("n_rows", 1, 0).over(run_window)).alias(
            "rows_added"
        )
        return (
            run_partitions.join(self._recorded(), ["run_no", "kafka_partition"], "left")
            .fillna(0, ["n_rows", "n_offsets"])
            .select(
                "run_no",
                "kafka_partition",
                "n_rows",
                "n_offsets",
                rows_added,
                "last_offset",
            )
        )

    def refresh_reports(self) -> DataFrame:
        """Run the pipeline on batch 1, no new data, then batch 2; return each run's daily metrics."""
        for batch_no in (1, None, 2):
            if batch_no:
                self._deliver(batch_no)
            self._chain.refresh()
            self._record(
                read_parquet(self._spark, self._chain.lake.daily, DAILY_METRICS)
            )
        return self._recorded()

    def retry_after_failure(self) -> DataFrame:
        """Run the pipeline, inject a cleaning failure on batch 2, then retry; return each run's funnel."""

        def record_funnel() -> None:
            self._record(
                read_parquet(self._spark, self._chain.lake.funnel, CATEGORY_FUNNEL)
            )

        self._deliver(1)
        self._chain.refresh()
        record_funnel()

        self._deliver(2)
        outcome = _FailingCleanPipeline(self._spark, self._log, self._chain.root).run()
        if not isinstance(outcome.error, SimulatedOutageError):
            raise outcome.error
        record_funnel()

        self._chain.refresh()
        record_funnel()
        return self._recorded()


def run_maintenance_drill(
    initial_df: DataFrame, new_df: DataFrame, root: str, dates: Collection[date]
) -> DataFrame:
    """Build, backfill, compact, merge into and rebuild a silver table that feeds a streaming report.

    The table is built from the bronze rows in ``initial_df``, and ``dates`` are backfilled with the rows that
    deduplication kept in that build. Returns table and report totals after each step, by ``step_no`` and date.
    """
    spark = initial_df.sparkSession
    path = f"{root}/silver"
    report = StreamTarget(f"{root}/daily")
    backfill_df = incremental.select_backfill_rows(initial_df.filter(is_valid()), dates)
    steps = [
        lambda: incremental.rebuild_silver(initial_df, path),
        lambda: incremental.backfill_dates(
            deduplicate_keep_first(backfill_df), path, dates
        ),
        lambda: compact_table(spark, path, SILVER),
        lambda: incremental.merge_events(new_df, path),
        lambda: incremental.rebuild_silver(initial_df.union(new_df), path),
    ]
    results = []
    for step_no, step in enumerate(steps, 1):
        step()
        run_available_now(
            keep_daily_metrics(stream_parquet(spark, path, SILVER), report)
        )
        silver_totals = (
            read_parquet(spark, path, SILVER)
            .groupBy(F.lit(step_no).alias("step_no"), "event_date")
            .agg(
                F.count("*").alias("silver_rows"), exact_sum("price").alias("price_sum")
            )
        )
        report_totals = report.read(spark, DAILY_METRICS).select(
            "event_date", "unique_users", *FUNNEL_TOTALS
        )
        results.append(
            materialize(
                join_null_safe(silver_totals, report_totals, ["event_date"], "left")
            )
        )
    return reduce(DataFrame.union, results)
