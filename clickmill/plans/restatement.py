"""Incremental daily pipeline for lakes with a long history: only dates with new rows are reprocessed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickmill.functions.funnel import (
    FUNNEL_TOTALS,
    conversion_rates,
    summed_funnel_totals,
)
from clickmill.operators import metrics
from clickmill.operators.profiling import daily_volume
from clickmill.plans.daily import DailyPipeline
from clickmill.plans.incremental import backfill_dates
from clickmill.schemas import DAILY_VOLUME, SILVER, extend
from clickmill.session import materialize
from clickmill.sources import parquet

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = extend(DAILY_VOLUME, layer=StringType())


def _aggregate_daily_totals(events: DataFrame) -> DataFrame:
    """Aggregate totals per date and category, plus a rollup row with a null category for each date."""
    by_category = metrics.category_totals(events, "event_date")
    return metrics.daily_totals(events).unionByName(
        by_category, allowMissingColumns=True
    )


class IncrementalPipeline(DailyPipeline):
    """Produces the same tables as :class:`DailyPipeline`, but cleans and aggregates only changed dates.

    All duplicates of an event land in one date partition, and ingestion is append-only. A date is
    therefore stale when its bronze row count has changed, or when its silver row count differs from
    the count after the last cleaning. Each stage checkpoints its processed row counts as its last
    step, so work left unfinished by a failure is retried. The quality checks cover the whole lake.
    """

    def _caught_up_with(self, stage: str) -> DataFrame:
        return parquet.read_or_empty(
            self.spark, self.lake.progress(stage), _PROGRESS_SCHEMA
        )

    def _stale_dates(self, stage: str, row_counts: DataFrame) -> set[date | None]:
        checkpoint = self._caught_up_with(stage)
        stale_dates = parquet.collect_partition_values(
            row_counts.subtract(checkpoint).union(checkpoint.subtract(row_counts))
        )
        log.info("Stage %s has %d dates to redo", stage, len(stale_dates))
        return stale_dates

    def _note_progress(self, stage: str, row_counts: DataFrame) -> None:
        parquet.replace_report(
            row_counts, self.lake.progress(stage), *metrics.date_order()
        )

    def clean(self) -> None:
        bronze = self.bronze()
        bronze_counts = materialize(
            daily_volume(bronze).withColumn("layer", F.lit("bronze"))
        )

        def get_row_counts() -> DataFrame:
            silver = parquet.read_or_empty(self.spark, self.lake.silver, SILVER)
            return bronze_counts.union(
                daily_volume(silver).withColumn("layer", F.lit("silver"))
            )

        backfill_dates(
            bronze, self.lake.silver, self._stale_dates("clean", get_row_counts())
        )
        self._note_progress("clean", get_row_counts())

    def summarise(self) -> None:
        clean_checkpoint = self._caught_up_with("clean")
        stale_dates = self._stale_dates("summarise", clean_checkpoint)
        updated_totals = _aggregate_daily_totals(
            self.silver().filter(parquet.partition_filter("event_date", stale_dates))
        )
        empty_dates = stale_dates - parquet.collect_partition_values(
            clean_checkpoint.filter(F.col("layer") == "silver")
        )
        parquet.replace_partitions(
            updated_totals, self.lake.day_totals, emptied=empty_dates
        )

        totals = parquet.read_parquet(
            self.spark, self.lake.day_totals, updated_totals.schema
        )
        daily_totals = totals.filter(F.col("category_l1").isNull())
        daily = metrics.with_daily_ratios(
            daily_totals.select("event_date", "unique_users", *FUNNEL_TOTALS)
        )
        category_totals = (
            metrics.filter_categorised(totals)
            .groupBy("category_l1")
            .agg(*summed_funnel_totals())
        )
        funnel = category_totals.select("*", *conversion_rates())
        parquet.replace_report(daily, self.lake.daily, *metrics.date_order())
        parquet.replace_report(funnel, self.lake.funnel, *metrics.revenue_order())
        self._note_progress("summarise", clean_checkpoint)
