"""Test the streaming jobs across micro-batches, restarts and replayed batches."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickmill.schemas import BRONZE, DAILY_METRICS, MESSAGES, SILVER
from clickmill.sources.parquet import stream_parquet
from clickmill.sources.tables import TABLE_SCHEMAS, read_silver, table_path
from clickmill.streaming import landing, live_cleaning, live_reports, live_shoppers
from clickmill.streaming.sinks import (
    CheckpointMismatch,
    StreamTarget,
    run_available_now,
)
from tests.support.ahead import prefetch_results
from tests.support.awkward import write_edge_case_dataset
from tests.support.rows import (
    append_parquet_file,
    at,
    list_data_files,
    event,
    assign_offsets,
    messages,
    collect_sorted_rows,
)
from tests.support.streams import delete_last_commit
from tests.support.verdicts import assert_correct_result

# Maps the query defining each job's expected result to (input table, job function, output schema or reader).
JOBS = {
    "bronze_ingest": ("event_messages", landing.land_messages, BRONZE),
    "message_dead_letters": (
        "event_messages",
        landing.keep_dead_letters,
        landing.DEAD_LETTERS_SCHEMA,
    ),
    "stream_silver_dedup": ("bronze_events", live_cleaning.keep_silver, SILVER),
    "stream_quality_monitor": (
        "bronze_events",
        live_reports.monitor_quality,
        live_reports.HOURLY_QUALITY_SCHEMA,
    ),
    "stream_daily_metrics_upsert": (
        "silver_events",
        live_reports.keep_daily_metrics,
        DAILY_METRICS,
    ),
    "stream_hourly_category_funnel": (
        "silver_events",
        live_reports.keep_hourly_funnel,
        live_reports.HOURLY_FUNNEL_SCHEMA,
    ),
    "stream_trending_products": (
        "silver_events",
        live_reports.keep_trending_products,
        live_reports.TRENDING_PRODUCTS_SCHEMA,
    ),
    "stream_user_visits": (
        "silver_events",
        live_shoppers.keep_visits,
        live_shoppers.read_visits,
    ),
    "stream_cart_conversion": (
        "silver_events",
        live_shoppers.match_conversions,
        live_shoppers.CONVERSIONS_SCHEMA,
    ),
    "stream_open_carts": (
        "silver_events",
        live_shoppers.keep_open_carts,
        live_shoppers.read_open_carts,
    ),
}


class StreamJobHarness:
    """Test harness that restarts a streaming job after each new input file."""

    def __init__(self, spark, base_dir, schema, job):
        self.spark = spark
        self.source = base_dir / "source"
        self.schema = schema
        self.job = job
        self.target = StreamTarget(str(base_dir / "target"))

    def run(self):
        run_available_now(
            self.job(
                stream_parquet(self.spark, str(self.source), self.schema), self.target
            )
        )

    def deliver(self, *rows):
        append_parquet_file(self.source, rows, self.schema)
        self.run()

    def deliver_with_a_crash(self, rows):
        """Process the rows in three out-of-order batches, replaying the second to simulate a crash."""
        self.deliver(*rows[2::3])
        self.deliver(*rows[0::3])
        delete_last_commit(self.target)
        self.deliver(*rows[1::3])

    def stored(self, schema_or_reader):
        return (
            schema_or_reader(self.spark, self.target)
            if callable(schema_or_reader)
            else self.target.read(self.spark, schema_or_reader)
        )


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=2)


def read_table_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


@pytest.fixture(scope="module")
def table_after_a_crash(request, spark, tmp_path_factory, awkward):
    base_dir = tmp_path_factory.mktemp("crashes")

    def run_job_with_crash(name):
        table, job, schema_or_reader = JOBS[name]
        harness = StreamJobHarness(spark, base_dir / name, TABLE_SCHEMAS[table], job)
        harness.deliver_with_a_crash(read_table_rows(awkward, table))
        return harness.stored(schema_or_reader).toArrow()

    yield from prefetch_results(request, run_job_with_crash)


def test_daily_metrics_recover_from_crash_between_visitor_write_and_upsert(
    spark, tmp_path, monkeypatch
):
    harness = StreamJobHarness(spark, tmp_path, SILVER, live_reports.keep_daily_metrics)
    harness.deliver(event(0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_reports, "upsert", None)
        harness.deliver(event(1), event(2, "purchase", user_id=2))
    harness.run()
    assert collect_sorted_rows(
        harness.stored(DAILY_METRICS), "unique_users", "views", "purchases"
    ) == [(2, 2, 1)]


def test_ingestion_writes_one_file_per_small_date_partition(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, MESSAGES, landing.land_messages)
    for file_index in range(4):
        append_parquet_file(
            harness.source,
            messages([event(0), event(86_400)], first_offset=2 * file_index),
            MESSAGES,
        )
    harness.run()
    assert len(list_data_files(harness.target.table)) == 2


def test_price_alerts_are_appended_exactly_once(spark, tmp_path, awkward):
    def check_prices(bronze, target):
        return live_cleaning.flag_unusual_prices(
            bronze, read_silver(spark, awkward), target
        )

    harness = StreamJobHarness(spark, tmp_path, BRONZE, check_prices)
    harness.deliver_with_a_crash(read_table_rows(awkward, "bronze_events"))
    assert_correct_result(
        "stream_price_check",
        harness.stored(live_cleaning.PRICE_ALERTS_SCHEMA).toArrow(),
        awkward,
    )


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SILVER, live_shoppers.keep_visits)
    harness.deliver(event(-900), event(900, "purchase"))
    assert harness.stored(live_shoppers.read_visits).count() == 2
    harness.deliver(event(0, "cart"))
    assert collect_sorted_rows(harness.stored(live_shoppers.read_visits)) == [
        (1, at(-900), at(900), 1, 1, 1, 1.0)
    ]


def test_late_cart_event_matches_next_day_purchase(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SILVER, live_shoppers.match_conversions)
    harness.deliver(event(600, "purchase"))
    harness.deliver(event(-3_000, "cart"), event(-3_001, "cart"))
    assert collect_sorted_rows(
        harness.stored(live_shoppers.CONVERSIONS_SCHEMA), "delay_seconds"
    ) == [(3_600,)]


def test_late_views_update_top_product_in_window_spanning_midnight(spark, tmp_path):
    harness = StreamJobHarness(
        spark,
        tmp_path,
        SILVER,
        partial(live_reports.keep_trending_products, top=1, length=1_800),
    )
    harness.deliver(event(-1, product_id=1), event(-2, product_id=2))
    harness.deliver(event(0, product_id=2))
    top_products = collect_sorted_rows(
        harness.stored(live_reports.TRENDING_PRODUCTS_SCHEMA),
        "window_start",
        "product_id",
        "views",
    )
    assert top_products == [(at(-1_800), 1, 1), (at(-900), 2, 2), (at(0), 2, 1)]


def test_purchasing_all_items_removes_open_cart(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SILVER, live_shoppers.keep_open_carts)
    harness.deliver(event(10, "cart", price=3.0))
    assert collect_sorted_rows(harness.stored(live_shoppers.read_open_carts)) == [
        (1, 1, 3.0, at(10))
    ]
    harness.deliver(event(10, "purchase"), event(5, "cart"))
    assert harness.stored(live_shoppers.read_open_carts).isEmpty()


def test_quality_monitor_logs_warning_and_continues_counting(spark, tmp_path, caplog):
    harness = StreamJobHarness(spark, tmp_path, BRONZE, live_reports.monitor_quality)
    harness.deliver(*assign_offsets([event(0, price=0.0)]))
    assert "1 hours are over 5% invalid" in caplog.text
    harness.deliver(*assign_offsets(map(event, range(19)), first_offset=1))
    assert collect_sorted_rows(
        harness.stored(live_reports.HOURLY_QUALITY_SCHEMA), "n_rows", "alert"
    ) == [(20, False)]


def test_small_report_keeps_one_file_per_partition(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SILVER, live_reports.keep_hourly_funnel)
    harness.deliver(*(event(hour * 3_600) for hour in range(24)))
    harness.deliver(*(event(hour * 3_600 + 1) for hour in range(12)))
    assert len(list_data_files(harness.target.table)) == 1


def test_batch_profiling_reprocesses_all_batches_on_each_run(spark, tmp_path, capsys):
    append_parquet_file(tmp_path, messages([event(0), event(None)]), MESSAGES)
    append_parquet_file(
        tmp_path, messages([event(0), event(None)], first_offset=2), MESSAGES
    )
    for _ in range(2):
        profiles = landing.profile_batches(
            spark, stream_parquet(spark, str(tmp_path), MESSAGES, 1)
        )
        assert collect_sorted_rows(profiles) == [(0, "view", 2, 1), (1, "view", 2, 1)]
    assert "event_ts: timestamp" in capsys.readouterr().out


def test_rejects_existing_table_with_missing_checkpoint(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, MESSAGES, landing.land_messages)
    harness.deliver(*messages([event(0)]))
    Path(harness.target.checkpoint, "metadata").unlink()
    with pytest.raises(CheckpointMismatch):
        harness.run()
