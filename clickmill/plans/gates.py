"""Data quality gates that validate stored tables and prevent invalid data from being published."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions.times import REPORTING_MONTH, Period
from clickmill.operators import quality
from clickmill.plans import layers
from clickmill.plans.lake import DataLake
from clickmill.scaling.joins import join_null_safe
from clickmill.schemas import CATEGORY_FUNNEL, DAILY_METRICS
from clickmill.session import materialize
from clickmill.sources import parquet

log = logging.getLogger(__name__)


class QualityFailure(RuntimeError):
    """Raised when one or more data quality checks fail."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__(f"Failed quality checks: {', '.join(failed_checks)}")
        self.failed_checks = tuple(failed_checks)


def failed_checks(report: DataFrame) -> list[str]:
    """Return the names of the failed checks in alphabetical order."""
    return sorted(
        row["check_name"] for row in report.filter(~F.col("passed")).collect()
    )


def enforce_quality(report: DataFrame) -> None:
    """Log every check result, and raise :class:`QualityFailure` listing the failed checks, if any."""
    checks = report.collect()
    for name, layer, observed, passed in checks:
        log.info(
            "%s %s (%s): observed %s",
            "Passed" if passed else "Failed",
            name,
            layer,
            observed,
        )
    if failed := sorted(check["check_name"] for check in checks if not check["passed"]):
        raise QualityFailure(failed)


def enforce_reconciliation(report: DataFrame) -> None:
    """Log each date that fails reconciliation across layers, and raise :class:`QualityFailure` if any do."""
    mismatches = (
        report.filter(~F.col("balanced"))
        .drop("balanced")
        .orderBy("event_date")
        .collect()
    )
    for row in mismatches:
        log.error(
            "Out of step on %s: %d landed, %d clean, %d in silver, %d in gold", *row
        )
    if mismatches:
        raise QualityFailure(["layers_balance"])


def check_lake(
    silver: DataFrame, lake: DataLake, checks: Sequence[quality.Check]
) -> DataFrame:
    """Validate ``silver`` and the lake's stored gold tables, then write and return the quality report."""
    spark = silver.sparkSession
    daily = parquet.read_parquet(spark, lake.daily, DAILY_METRICS)
    funnel = parquet.read_parquet(spark, lake.funnel, CATEGORY_FUNNEL)
    report = quality.evaluate_checks(
        quality.build_table_factories(silver, daily, funnel), checks
    )
    parquet.replace_report(
        report, lake.quality_report, F.desc("layer"), F.asc("check_name")
    )
    return parquet.read_parquet(spark, lake.quality_report, report.schema)


def check_candidate(
    silver: DataFrame, root: str, checks: Sequence[quality.Check]
) -> DataFrame:
    """Build candidate gold tables under ``root`` from ``silver``, and validate all three tables."""
    lake = DataLake(root)
    layers.publish_gold(silver, lake)
    report = check_lake(silver, lake, checks)
    if failed := failed_checks(report):
        log.warning("Failed quality checks: %s", ", ".join(failed))
    return report


def publish_valid_dates(
    staged: DataFrame,
    published_path: str,
    quarantine_path: str,
    period: Period = REPORTING_MONTH,
) -> DataFrame:
    """Publish the date partitions that pass their checks and quarantine failing partitions in full.

    Returns the check results per date, with the row count read back from the published table.
    """
    check_results = materialize(quality.check_dates(staged, period))
    valid_dates = parquet.collect_partition_values(check_results.filter("sound"))
    invalid_dates = parquet.collect_partition_values(check_results) - valid_dates
    parquet.replace_table(
        staged.filter(parquet.partition_filter("event_date", invalid_dates)),
        quarantine_path,
    )
    parquet.replace_table(
        staged.filter(parquet.partition_filter("event_date", valid_dates)),
        published_path,
    )
    published_counts = (
        parquet.read_parquet(staged.sparkSession, published_path, staged.schema)
        .groupBy("event_date")
        .agg(F.count("*").alias("published_rows"))
    )
    report = join_null_safe(check_results, published_counts, ["event_date"], "left")
    return report.fillna(0, ["published_rows"]).withColumnRenamed("sound", "published")
