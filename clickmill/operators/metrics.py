"""The daily and category gold tables, and the summary metrics derived from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions import funnel
from clickmill.functions.numbers import exact_sum, percent
from clickmill.schemas import CATEGORY_LEVELS

DAYS_SHOWN = 35
CATEGORIES_SHOWN = 30


def daily_totals(events: DataFrame) -> DataFrame:
    """Compute exact distinct users, funnel stage counts and revenue per date, including the null date.

    Spark groups by date and user first, so neither a hot date nor a hot user overloads one task.
    """
    unique_users = F.count_distinct("user_id").alias("unique_users")
    return events.groupBy("event_date").agg(unique_users, *funnel.funnel_totals())


def with_daily_ratios(totals: DataFrame) -> DataFrame:
    """Add the average order value and both conversion rates to :func:`daily_totals`."""
    return totals.select("*", funnel.avg_order_value(), *funnel.conversion_rates())


def daily_metrics(events: DataFrame) -> DataFrame:
    """Build the daily gold table. Days without events are omitted."""
    return with_daily_ratios(daily_totals(events))


def filter_categorised(events: DataFrame) -> DataFrame:
    """Keep events with a non-null top-level category; an empty string counts as a category."""
    return events.filter(F.col("category_l1").isNotNull())


def category_totals(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate funnel stage counts and revenue by top-level category and any ``extra_keys``."""
    return (
        filter_categorised(events)
        .groupBy("category_l1", *extra_keys)
        .agg(*funnel.funnel_totals())
    )


def category_funnel(events: DataFrame, level: int = 1) -> DataFrame:
    """Build the category gold table. Unlike the daily table, it excludes uncategorised events.

    A ``level`` of 2 or 3 groups by that many levels of the category hierarchy.
    """
    if not 1 <= level <= len(CATEGORY_LEVELS):
        raise ValueError(
            f"The category level must be 1 to {len(CATEGORY_LEVELS)}, not {level}"
        )
    return category_totals(events, *CATEGORY_LEVELS[1:level]).select(
        "*", *funnel.conversion_rates()
    )


def date_order() -> list[Column]:
    return [F.asc_nulls_first("event_date")]


def revenue_order() -> list[Column]:
    return [F.desc("revenue"), F.asc("category_l1")]


def first_days(by_date: DataFrame, n: int = DAYS_SHOWN) -> DataFrame:
    """Return the first ``n`` rows ordered by date, nulls first."""
    return by_date.orderBy(*date_order()).limit(n)


def top_categories(by_category: DataFrame, n: int = CATEGORIES_SHOWN) -> DataFrame:
    """Return the top ``n`` rows of the category funnel by revenue."""
    return by_category.orderBy(*revenue_order()).limit(n)


def period_totals(events: DataFrame) -> DataFrame:
    """Return one row of funnel totals and distinct users over all events."""
    totals = events.agg(
        *funnel.funnel_totals(), F.count_distinct("user_id").alias("unique_users")
    )
    n_events = F.col("views") + F.col("carts") + F.col("purchases")
    return totals.select(n_events.alias("n_events"), "*")


def category_revenue_share(events: DataFrame) -> DataFrame:
    """Compute each category's percentage of categorised revenue and of total revenue."""
    global_window = Window.partitionBy()
    categorised_revenue = F.when(F.col("category_l1").isNotNull(), F.col("revenue"))
    shares = (
        events.groupBy("category_l1")
        .agg(funnel.revenue())
        .withColumns(
            {
                "share_pct": percent(
                    "revenue", exact_sum(categorised_revenue, global_window)
                ),
                "share_of_all_pct": percent(
                    "revenue", exact_sum("revenue", global_window)
                ),
            }
        )
    )
    return filter_categorised(shares)


def active_user_range(events: DataFrame) -> DataFrame:
    """Return each month's days with the fewest and most active users; ties go to the earliest date."""
    daily = daily_totals(events.filter(F.col("event_date").isNotNull()))
    users = F.col("unique_users")
    return daily.groupBy(F.trunc("event_date", "month").alias("month_start")).agg(
        F.count("*").alias("n_days"),
        F.min(users).alias("min_users"),
        F.max(users).alias("max_users"),
        F.min(F.struct(users, "event_date"))["event_date"].alias("min_date"),
        F.min(F.struct(-users, "event_date"))["event_date"].alias("max_date"),
    )
