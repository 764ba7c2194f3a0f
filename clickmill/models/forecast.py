"""Daily view forecasts by category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.analytics.revenue import aggregate_daily_zero_filled
from clickmill.functions.funnel import is_view
from clickmill.functions.times import REPORTING_MONTH, Period
from clickmill.models import DEFAULT_CUTOFF


def forecast_views(
    events: DataFrame,
    history_from: date = REPORTING_MONTH.first,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast daily views per category from ``cutoff`` onwards, with the historical daily mean as a baseline.

    The forecast is the category's share of all views times the site-wide median views for that
    weekday. Weekly seasonality is pooled across categories to support low-volume ones, and the
    median makes it robust to one-off events such as flash sales or outages.
    """
    period = Period(history_from, cutoff + timedelta(horizon_days - 1))
    daily_views = aggregate_daily_zero_filled(
        events.filter(is_view()), period, "actual_views", F.count("*")
    )
    historical_views = F.when(F.col("event_date") < cutoff, F.col("actual_views"))
    category_window = Window.partitionBy("category_l1")
    date_window = Window.partitionBy("event_date")
    weekday_window = Window.partitionBy(F.weekday("event_date"))
    return (
        daily_views.withColumn(
            "baseline_views", F.avg(historical_views).over(category_window)
        )
        .filter(F.col("baseline_views") > 0)
        .withColumn(
            "share", F.col("baseline_views") / F.sum("baseline_views").over(date_window)
        )
        .withColumn("shop_views", F.sum(historical_views).over(date_window))
        .withColumn(
            "expected", F.col("share") * F.median("shop_views").over(weekday_window)
        )
        .filter(F.col("event_date") >= cutoff)
        .select(
            *daily_views.columns,
            "baseline_views",
            F.coalesce("expected", "baseline_views").alias("forecast_views"),
        )
    )
