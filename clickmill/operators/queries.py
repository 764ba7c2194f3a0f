"""Single-step queries and reports over a data directory, for inspecting individual pipeline stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions import validity
from clickmill.operators import (
    cleaning,
    exports,
    messages,
    metrics,
    profiling,
    quality,
    sampling,
)
from clickmill.schemas import EVENT_KEY, LOG_POSITION, PAYLOAD
from clickmill.sources.tables import read_bronze, read_silver, read_table

# Exports


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines into string records, resolving columns from each file's header."""
    return exports.parse_export_records(read_table(spark, data_dir, "export_lines"))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's string fields to their types; unparseable numbers become null."""
    return exports.typed_events(read_table(spark, data_dir, "export_rows"))


def export_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every export value that would fail publishing in strict mode."""
    return exports.find_type_errors(read_table(spark, data_dir, "export_rows"))


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export rows for a 1-in-70 sample of users."""
    return sampling.sample_users(read_table(spark, data_dir, "export_rows"))


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and time range of the user sample without writing it."""
    return sampling.summarise_sample(read_table(spark, data_dir, "export_rows"))


def sample_bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each of the 70 sampling buckets represents the full dataset."""
    return sampling.measure_bucket_balance(read_silver(spark, data_dir))


def first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the export rows that a trial run would publish to the message log."""
    return messages.take_first_rows(
        read_table(spark, data_dir, "export_rows"), messages.TRIAL_ROWS
    )


# Messages


def ingest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ingest timestamp (publish time) to the typed export rows."""
    return messages.with_ingest_timestamp(typed_events(spark, data_dir))


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each export row as a key and a JSON value, without sending it."""
    return messages.encode_messages(read_table(spark, data_dir, "export_rows"))


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(read_table(spark, data_dir, "event_messages"))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into the ten fields of the payload schema."""
    return _read_decoded_messages(spark, data_dir).select(*PAYLOAD.names)


def offset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each decoded event to its partition and offset in the log."""
    return _read_decoded_messages(spark, data_dir).select(*EVENT_KEY, *LOG_POSITION)


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-parse each bronze row's ``event_time`` string as a timestamp."""
    parsed_df = messages.with_event_time(read_bronze(spark, data_dir))
    return parsed_df.select(*LOG_POSITION, "event_time", "event_ts")


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each bronze row's date partition from its ``event_time`` string."""
    parsed_df = messages.with_event_time(read_bronze(spark, data_dir))
    return parsed_df.select(*LOG_POSITION, "event_time", "event_date")


# Cleaning


def required_keys_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze to rows with both a user ID and a product ID."""
    return read_bronze(spark, data_dir).filter(validity.has_required_keys())


def event_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze to view, cart and purchase events."""
    return read_bronze(spark, data_dir).filter(validity.has_allowed_type())


def positive_price_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bronze to rows with a finite, positive price."""
    return read_bronze(spark, data_dir).filter(validity.has_usable_price())


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze events, keeping the first occurrence regardless of validity."""
    return cleaning.deduplicate_keep_first(read_bronze(spark, data_dir))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bronze row's category path into three levels."""
    category_paths = read_bronze(spark, data_dir).select(*LOG_POSITION, "category_code")
    return cleaning.with_category_levels(category_paths)


def drop_transport_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows without their log position and ingest timestamp."""
    return cleaning.drop_transport_metadata(read_bronze(spark, data_dir))


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze rows without writing them."""
    return cleaning.clean_events(read_bronze(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all rows dropped during cleaning."""
    return cleaning.audit_cleaning(read_bronze(spark, data_dir))


def duplicate_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bronze events and report whether their values conflict."""
    return cleaning.find_resent_events(read_bronze(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event keys in the staged silver table."""
    return cleaning.duplicate_groups(read_table(spark, data_dir, "silver_staged"))


def respelt_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the duplicates that remain in silver because their timestamp formats differ."""
    return cleaning.measure_time_format_duplicates(read_silver(spark, data_dir))


# Profiling


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows."""
    return profiling.row_count(read_bronze(spark, data_dir))


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows per date."""
    return profiling.daily_volume(read_bronze(spark, data_dir))


def event_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bronze rows."""
    return profiling.preview(read_bronze(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by event type, to reveal misspelt types before cleaning drops them."""
    return profiling.event_type_counts(read_bronze(spark, data_dir))


def event_time_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile producer clock and timestamp format errors to diagnose failed date checks."""
    return profiling.profile_time_errors(read_bronze(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event column in bronze: missing values, distinct values and skew."""
    return profiling.column_profile(read_bronze(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and types that producers send, including those dropped by decoding."""
    return messages.profile_schema_drift(read_table(spark, data_dir, "event_messages"))


# Metrics


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily users, funnel counts, revenue and conversion rates without writing them."""
    return metrics.daily_metrics(read_silver(spark, data_dir))


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct user count per day."""
    return daily_metrics(spark, data_dir).select("event_date", "unique_users")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, carts and purchases per day."""
    return daily_metrics(spark, data_dir).select(
        "event_date", "views", "carts", "purchases"
    )


def purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase prices per day."""
    return daily_metrics(spark, data_dir).select("event_date", "revenue")


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average order value (revenue per purchase)."""
    return daily_metrics(spark, data_dir).select("event_date", "avg_order_value")


def view_to_cart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily view-to-cart conversion rate as a percentage."""
    return daily_metrics(spark, data_dir).select("event_date", "view_to_cart_rate")


def cart_to_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cart-to-purchase conversion rate as a percentage."""
    return daily_metrics(spark, data_dir).select("event_date", "cart_to_purchase_rate")


def first_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 35 days of the daily metrics, with the null date sorted first."""
    return metrics.first_days(daily_metrics(spark, data_dir))


def gold_purchase_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchases across the daily metrics; the total is null if there are no rows."""
    return daily_metrics(spark, data_dir).agg(F.sum("purchases").alias("purchases"))


def categorised_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter silver to events with a top-level category."""
    return metrics.filter_categorised(read_silver(spark, data_dir))


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts, revenue and conversion rates per top-level category without writing them."""
    return metrics.category_funnel(read_silver(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 top-level categories with the highest revenue."""
    return metrics.top_categories(funnel_by_category(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel totals for the whole period."""
    return metrics.period_totals(read_silver(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top-level category's share of revenue."""
    return metrics.category_revenue_share(read_silver(spark, data_dir))


def active_user_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of daily active users per month."""
    return metrics.active_user_range(read_silver(spark, data_dir))


# Individual data quality checks, for rerunning one after a fix. Each reads only the columns it needs.


def _check_staged(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    staged = read_table(spark, data_dir, "silver_staged")
    gold_tables = metrics.daily_metrics(staged), metrics.category_funnel(staged)
    selected_checks = [
        check for check in quality.standard_checks() if check.name == check_name
    ]
    return quality.evaluate_checks(
        quality.build_table_factories(staged, *gold_tables), selected_checks
    )


def dq_silver_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the staged silver table is not empty."""
    return _check_staged(spark, data_dir, "silver_has_rows")


def dq_user_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no staged event has a null user ID."""
    return _check_staged(spark, data_dir, "user_not_null")


def dq_product_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no staged event has a null product ID."""
    return _check_staged(spark, data_dir, "product_not_null")


def dq_price_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no staged price is zero or negative."""
    return _check_staged(spark, data_dir, "price_positive")


def dq_event_type_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no staged event has an unknown type."""
    return _check_staged(spark, data_dir, "event_type_allowed")


def dq_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the staged events contain no duplicates."""
    return _check_staged(spark, data_dir, "no_duplicates")


def dq_date_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no staged event is dated outside the reporting month."""
    return _check_staged(spark, data_dir, "date_in_range")


def dq_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the candidate daily table's row count equals the number of days in the reporting month."""
    return _check_staged(spark, data_dir, "daily_day_count")


def dq_daily_revenue_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no row in the candidate daily table has negative revenue."""
    return _check_staged(spark, data_dir, "daily_revenue_nonnegative")


def dq_daily_users_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every row in the candidate daily table has a positive user count."""
    return _check_staged(spark, data_dir, "daily_users_positive")


def dq_funnel_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the candidate category funnel is not empty."""
    return _check_staged(spark, data_dir, "funnel_has_rows")


def dq_funnel_revenue_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no row in the candidate category funnel has negative revenue."""
    return _check_staged(spark, data_dir, "funnel_revenue_nonnegative")


def dq_purchases_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that total purchases in the candidate daily table match the staged purchase count."""
    return _check_staged(spark, data_dir, "purchases_reconcile")
