"""Deterministic sampling by user.

Row-level sampling would split sessions, and the head of a file covers only its first few hours.
Sampling on user ID modulo N preserves each user's full history and needs no seed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions import funnel
from clickmill.functions.numbers import exact_sum, parse_id

DEFAULT_MODULUS = 70


def sample_bucket(user_id: Column, modulus: int) -> Column:
    """Return a user's bucket, the non-negative remainder of their ID. Bucket 0 is the sample."""
    if modulus < 1:
        raise ValueError(f"The sampling modulus must be at least 1, not {modulus}")
    return F.pmod(user_id, F.lit(modulus))


def is_sampled(user_id: Column, modulus: int) -> Column:
    """Return whether a string user ID is in the sample. Unparseable IDs are never sampled."""
    return sample_bucket(parse_id(user_id), modulus) == 0


def sample_users(records: DataFrame, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Return all raw records for one in every ``modulus`` users."""
    return records.filter(is_sampled(F.col("user_id"), modulus))


def time_range(position: Column) -> list[Column]:
    """Return aggregate expressions for the ``event_time`` strings at the lowest and highest position."""
    return [
        F.min_by("event_time", position).alias("first_time"),
        F.max_by("event_time", position).alias("last_time"),
    ]


def summarise_sample(records: DataFrame, modulus: int = DEFAULT_MODULUS) -> DataFrame:
    """Return a single-row summary of an export's sample without writing the sample."""
    sampled_row_no = F.when(is_sampled(F.col("user_id"), modulus), F.col("row_no"))
    return records.withColumn("kept_row", sampled_row_no).agg(
        F.lit(modulus).alias("sample_mod"),
        F.count("*").alias("rows_read"),
        F.count("kept_row").alias("rows_kept"),
        *time_range(F.col("kept_row")),
    )


def measure_bucket_balance(
    events: DataFrame, modulus: int = DEFAULT_MODULUS
) -> DataFrame:
    """Compare each bucket with the full dataset; a ratio of 1 means it extrapolates to the exact total."""
    global_window = Window.partitionBy()
    bucket = sample_bucket(F.col("user_id"), modulus).cast("int").alias("bucket")
    bucket_stats = events.groupBy(bucket).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count("*").alias("n_events"),
        F.count_if(funnel.is_purchase()).alias("purchases"),
        funnel.revenue(),
    )
    return bucket_stats.withColumns(
        {
            "event_ratio": modulus
            * F.col("n_events")
            / F.sum("n_events").over(global_window),
            "revenue_ratio": modulus
            * F.try_divide("revenue", exact_sum("revenue", global_window)),
        }
    )
