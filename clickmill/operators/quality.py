"""Declarative data quality checks. All checks on a table run in a single pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.funnel import STAGE_COUNTS, is_purchase
from clickmill.functions.times import REPORTING_MONTH, Period
from clickmill.functions.validity import has_required_keys
from clickmill.operators.cleaning import clean_events, find_rare_duplicate_groups
from clickmill.schemas import EVENT_KEY, EVENT_TYPES


@dataclass(frozen=True)
class Check:
    """A data quality metric and its pass condition.

    ``terms`` maps table names to aggregates. The observed value is their sum, which lets a check
    reconcile tables without joining them. If any term is null, the value is null and the check fails.
    """

    name: str
    layer: str
    terms: Mapping[str, Column]
    passes: Callable[[Column], Column] = lambda observed: observed == 0


def expect_non_empty(name: str, layer: str, table: str) -> Check:
    """Expect the table to have at least one row."""
    return Check(name, layer, {table: F.count("*")}, lambda n_rows: n_rows > 0)


def expect_row_count(name: str, layer: str, table: str, expected: int) -> Check:
    """Expect the table to have exactly ``expected`` rows."""
    return Check(name, layer, {table: F.count("*")}, lambda n_rows: n_rows == expected)


def expect_no_violations(name: str, layer: str, table: str, violation: Column) -> Check:
    """Expect no row to match ``violation``. A null result does not count as a violation."""
    return Check(name, layer, {table: F.count_if(violation)})


def _is_non_positive_price() -> Column:
    return F.col("price") <= 0


def _is_unknown_event_type() -> Column:
    return ~F.col("event_type").isin(*EVENT_TYPES)


def standard_checks(
    period: Period = REPORTING_MONTH, expected_days: int | None = None
) -> list[Check]:
    """Return the thirteen checks for the :func:`build_table_factories` tables; by default every day needs events."""
    n_days = period.n_days if expected_days is None else expected_days
    purchase_diff_terms = {
        "daily": F.sum("purchases"),
        "silver": -F.count_if(is_purchase()),
    }
    return [
        expect_non_empty("silver_has_rows", "silver", "silver"),
        expect_no_violations(
            "user_not_null", "silver", "silver", F.col("user_id").isNull()
        ),
        expect_no_violations(
            "product_not_null", "silver", "silver", F.col("product_id").isNull()
        ),
        expect_no_violations(
            "price_positive", "silver", "silver", _is_non_positive_price()
        ),
        expect_no_violations(
            "event_type_allowed", "silver", "silver", _is_unknown_event_type()
        ),
        expect_row_count("no_duplicates", "silver", "duplicates", 0),
        expect_no_violations(
            "date_in_range", "silver", "silver", ~period.has_date(F.col("event_date"))
        ),
        expect_row_count("daily_day_count", "gold", "daily", n_days),
        expect_no_violations(
            "daily_revenue_nonnegative", "gold", "daily", F.col("revenue") < 0
        ),
        expect_no_violations(
            "daily_users_positive", "gold", "daily", F.col("unique_users") <= 0
        ),
        expect_non_empty("funnel_has_rows", "gold", "funnel"),
        expect_no_violations(
            "funnel_revenue_nonnegative", "gold", "funnel", F.col("revenue") < 0
        ),
        Check("purchases_reconcile", "cross_layer", purchase_diff_terms),
    ]


def build_table_factories(
    silver: DataFrame, daily: DataFrame, funnel: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Map each table name used by the standard checks to a factory that builds it on demand."""
    return {
        "silver": lambda: silver,
        "duplicates": lambda: find_rare_duplicate_groups(silver),
        "daily": lambda: daily,
        "funnel": lambda: funnel,
    }


def evaluate_checks(
    tables: Mapping[str, Callable[[], DataFrame]], checks: Sequence[Check]
) -> DataFrame:
    """Return one ``(check_name, layer, observed, passed)`` row per check, without stopping on failure."""

    def aggregate_terms(table: str) -> DataFrame:
        terms = [
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(check.layer).alias("layer"),
                check.terms[table].cast("long").alias("term"),
            )
            for check in checks
            if table in check.terms
        ]
        return (
            tables[table]()
            .agg(F.array(*terms).alias("terms"))
            .select(F.inline("terms"))
        )

    required_tables = sorted({table for check in checks for table in check.terms})
    observed = F.when(F.every(F.col("term").isNotNull()), F.sum("term"))
    outcomes = [
        F.when(F.col("check_name") == c.name, c.passes(F.col("observed")))
        for c in checks
    ]
    return (
        reduce(DataFrame.unionByName, map(aggregate_terms, required_tables))
        .groupBy("check_name", "layer")
        .agg(observed.alias("observed"))
        .withColumn("passed", F.coalesce(*outcomes, F.lit(False)))
    )


def summarise_checks(report: DataFrame) -> DataFrame:
    """Return one summary row with the count and names of a report's failed checks."""
    failed = ~F.col("passed")
    failed_names = F.sort_array(F.collect_list(F.when(failed, F.col("check_name"))))
    return report.agg(
        F.count("*").alias("n_checks"),
        F.count_if(failed).alias("n_failed"),
        F.array_join(failed_names, ",").alias("failed_checks"),
        (F.count_if(failed) == 0).alias("passed"),
    )


def check_dates(staged: DataFrame, period: Period = REPORTING_MONTH) -> DataFrame:
    """Count violations per date; ``sound`` flags dates that have none and fall within ``period``."""
    violations = {
        "null_keys": ~has_required_keys(),
        "bad_prices": _is_non_positive_price(),
        "bad_types": _is_unknown_event_type(),
    }
    by_date = (
        staged.groupBy("event_date", *EVENT_KEY)
        .agg(
            F.count("*").alias("copies"),
            *(F.count_if(cond).alias(name) for name, cond in violations.items()),
        )
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("n_rows"),
            *(F.sum(name).alias(name) for name in violations),
            F.count_if(F.col("copies") > 1).alias("duplicate_groups"),
        )
    )
    has_no_violations = F.greatest(*violations, "duplicate_groups") == 0
    in_period = F.coalesce(period.has_date(F.col("event_date")), F.lit(False))
    return by_date.withColumn("sound", has_no_violations & in_period)


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, daily: DataFrame
) -> DataFrame:
    """Reconcile silver and gold event counts against cleaned ``bronze`` for each date.

    A date that is not ``balanced`` is stale or partially written, and needs a rerun or a backfill.
    """
    count_sources = {
        "landed_rows": (bronze, F.lit(1)),
        "clean_events": (clean_events(bronze), F.lit(1)),
        "silver_rows": (silver, F.lit(1)),
        "gold_events": (daily, sum(map(F.col, STAGE_COUNTS))),
    }
    layer_counts = (
        df.select("event_date", F.lit(name).alias("account"), n_events.alias("amount"))
        for name, (df, n_events) in count_sources.items()
    )
    totals = (
        F.sum(F.when(F.col("account") == name, F.col("amount")).otherwise(0)).alias(
            name
        )
        for name in count_sources
    )
    by_date = (
        reduce(DataFrame.unionByName, layer_counts).groupBy("event_date").agg(*totals)
    )
    expected = F.col("clean_events")
    return by_date.withColumn(
        "balanced",
        (F.col("silver_rows") == expected) & (F.col("gold_events") == expected),
    )
