"""Product attributes derived from events: price history and imputed categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.functions import funnel
from clickmill.functions.csv_text import null_if_empty
from clickmill.functions.numbers import exact_sum
from clickmill.scaling.scans import time_block, with_run_number
from clickmill.session import materialize


def mode_per_product(events: DataFrame, column: str) -> DataFrame:
    """Return each product's most frequent non-null ``column`` value, taking the lowest on ties."""
    counts = (
        events.filter(F.col(column).isNotNull()).groupBy("product_id", column).count()
    )
    mode = F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    return counts.groupBy("product_id").agg(mode)


def price_history(events: DataFrame) -> DataFrame:
    """Build each product's price history (SCD Type 2), using the highest price per timestamp."""
    timestamped = events.filter(F.col("event_ts").isNotNull())
    prices = timestamped.groupBy("product_id", "event_ts").agg(
        F.max("price").alias("price"), F.count("*").alias("n_events")
    )
    block = time_block(timestamped, ["product_id"], "event_ts")
    periods = (
        with_run_number(
            prices, "run", ["product_id"], block, order="event_ts", value="price"
        )
        .groupBy("product_id", "run", "price")
        .agg(F.min("event_ts").alias("start"), F.sum("n_events").alias("n_events"))
    )
    # Copy each period into the previous period's group, where its start becomes valid_to.
    is_own_period = F.col("period_no") == F.col("run")
    return (
        periods.withColumn("period_no", F.explode(F.array("run", F.col("run") - 1)))
        .filter(F.col("period_no") > 0)
        .groupBy("product_id", "period_no")
        .agg(
            F.max(F.when(is_own_period, F.col("price"))).alias("price"),
            F.min("start").alias("valid_from"),
            F.max(F.when(~is_own_period, F.col("start"))).alias("valid_to"),
            F.max(F.when(is_own_period, F.col("n_events"))).alias("n_events"),
        )
    )


def imputed_category_metrics(events: DataFrame) -> DataFrame:
    """Aggregate event counts and revenue by top-level category after imputing missing codes.

    A missing code is replaced by the most frequent code for the same category ID. Imputation runs
    on totals per ID and code, so events are scanned once and never joined.
    """
    code = F.col("code")
    totals = materialize(
        events.groupBy(
            "category_id", null_if_empty(F.col("category_code")).alias("code")
        ).agg(F.count("*").alias("n_events"), funnel.revenue())
    )
    most_frequent_codes = (
        totals.filter(code.isNotNull())
        .groupBy("category_id")
        .agg(F.min_by(code, F.struct(-F.col("n_events"), code)).alias("usual_code"))
    )
    is_imputed = code.isNull() & F.col("usual_code").isNotNull()
    return (
        totals.join(most_frequent_codes, "category_id", "left")
        .groupBy(
            F.substring_index(F.coalesce(code, "usual_code"), ".", 1).alias(
                "category_l1"
            )
        )
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum(F.when(is_imputed, F.col("n_events")).otherwise(0)).alias(
                "n_repaired"
            ),
            exact_sum("revenue").alias("revenue"),
            exact_sum(F.when(is_imputed, F.col("revenue"))).alias("repaired_revenue"),
        )
    )
