"""Profile a layer or micro-batch: row counts, event type distribution and column statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.times import REPORTING_MONTH, Period
from clickmill.functions.validity import has_allowed_type
from clickmill.schemas import EVENT, EVENT_FIELDS, LOG_POSITION

PREVIEW_ROWS = 5


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n_rows"))


def daily_volume(df: DataFrame) -> DataFrame:
    """Count rows per date, including the null date."""
    return df.groupBy("event_date").agg(F.count("*").alias("n_events"))


def volume_report(df: DataFrame) -> DataFrame:
    """Return :func:`daily_volume` with the table's total row count added to each row."""
    return daily_volume(df).withColumn(
        "total_rows", F.sum("n_events").over(Window.partitionBy())
    )


def event_type_counts(df: DataFrame) -> DataFrame:
    """Count and rank the raw event type values, flagging those that cleaning allows."""
    rank_window = Window.orderBy(F.desc("n_events"), F.asc_nulls_last("event_type"))
    counts = df.groupBy("event_type").agg(F.count("*").alias("n_events"))
    return counts.withColumns(
        {"allowed": has_allowed_type(), "place": F.row_number().over(rank_window)}
    )


def type_profile(df: DataFrame) -> DataFrame:
    """Count rows and timestamp parse failures per event type."""
    return df.groupBy("event_type").agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("event_ts").isNull()).alias("n_time_failures"),
    )


def profile_time_errors(df: DataFrame, period: Period = REPORTING_MONTH) -> DataFrame:
    """Summarise rows whose date is null or outside ``period``, by error type and timestamp pattern.

    The pattern masks every digit as 9, so timestamps in the same format are grouped together.
    """
    event_date = F.col("event_date")
    error_type = (
        F.when(event_date < period.first, "too_early")
        .when(event_date > period.last, "too_late")
        .when(F.col("event_time").isNull(), "missing")
        .otherwise("unreadable")
    )
    return (
        df.filter(event_date.isNull() | ~period.has_date(event_date))
        .groupBy(
            error_type.alias("fault"),
            F.regexp_replace("event_time", r"\d", "9").alias("pattern"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("event_time").alias("example"),
        )
    )


def preview(bronze: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows ordered by log position."""
    return bronze.orderBy(*LOG_POSITION).limit(n)


def column_profile(events: DataFrame) -> DataFrame:
    """Return null, empty-string, distinct and most-frequent-value counts for each event field.

    All fields are profiled in one pass: each row is unpivoted into nine rows, preserving data types.
    """
    types = sorted({field.dataType.simpleString() for field in EVENT})

    def build_field_struct(name: str) -> Column:
        field_type = EVENT[name].dataType.simpleString()
        value_cols = (
            (F.col(name) if t == field_type else F.lit(None).cast(t)).alias(t)
            for t in types
        )
        return F.struct(F.lit(name).alias("column_name"), *value_cols)

    value_counts = (
        events.select(F.inline(F.array(*map(build_field_struct, EVENT_FIELDS))))
        .groupBy("column_name", *types)
        .agg(F.count("*").alias("n"))
    )
    all_fields = events.sparkSession.range(1).select(
        F.explode(F.lit(list(EVENT_FIELDS))).alias("column_name")
    )
    has_value = F.greatest(*(F.col(t).isNotNull() for t in types))
    n = F.col("n")
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(~has_value, n)).alias("n_null"),
            F.sum(F.when(F.col("string") == "", n)).alias("n_empty"),
            F.count_if(has_value).alias("n_distinct"),
            F.max(F.when(has_value, n)).alias("top_count"),
        )
        .fillna(0)
    )
