"""Test how streaming jobs handle source rewrites and how per-batch write cost scales with history."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickmill.functions.times import DAY
from clickmill.operators.metrics import daily_metrics
from clickmill.plans import catalog, compaction, incremental
from clickmill.schemas import BRONZE, DAILY_METRICS, SILVER
from clickmill.sources import deltas
from clickmill.sources.parquet import read_parquet
from clickmill.streaming import live_reports, live_shoppers
from tests.support.ahead import prefetch_results
from tests.support.awkward import write_edge_case_dataset
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    at,
    list_data_files,
    event,
    make_df,
    assign_offsets,
    collect_sorted_rows,
)
from tests.support.streams import delete_last_commit
from tests.support.verdicts import assert_correct_result
from tests.test_streaming import JOBS, StreamJobHarness, read_table_rows

JOBS_WITH_DELTAS = [
    "stream_trending_products",
    "stream_user_visits",
    "stream_open_carts",
]
REWRITE_GUARDED_JOBS = [
    *JOBS_WITH_DELTAS,
    "stream_cart_conversion",
    "stream_hourly_category_funnel",
]
INGESTED_EVENTS = assign_offsets(
    [
        event(0),
        event(1, "cart"),
        event(2, "purchase"),
        event(DAY, "cart", user_id=2),
        event(None),
    ],
    first_offset=10,
)


def rewrites(spark, path):
    """Return a callable for each operation that rewrites existing silver rows into new files."""
    bronze_df = make_df(spark, INGESTED_EVENTS, BRONZE)
    earlier_duplicate_df = make_df(
        spark, [event(2, "purchase", kafka_offset=1, price=7.0)], BRONZE
    )
    return [
        lambda: incremental.rebuild_silver(bronze_df, path),
        lambda: incremental.backfill_dates(bronze_df, path, [date(2019, 10, 1)]),
        lambda: incremental.merge_events(earlier_duplicate_df, path),
        lambda: compaction.compact_table(spark, path, SILVER),
        lambda: incremental.rebuild_silver(bronze_df.filter("user_id = 2"), path),
    ]


def test_daily_report_recomputes_rewritten_dates_and_drops_deleted_dates(
    spark, tmp_path
):
    harness = StreamJobHarness(
        spark, tmp_path / "with space", SILVER, live_reports.keep_daily_metrics
    )
    steps = rewrites(spark, str(harness.source))
    for step in [*steps, steps[0]]:
        step()
        harness.run()
        assert_same_rows(
            harness.stored(DAILY_METRICS),
            daily_metrics(read_parquet(spark, str(harness.source), SILVER)),
        )
    delete_last_commit(harness.target)
    harness.run()
    assert collect_sorted_rows(
        harness.stored(DAILY_METRICS), "unique_users", "revenue"
    ) == [(1, 0.0), (1, 0.0), (1, 1.0)]


@pytest.fixture(scope="module")
def refusal(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rewrites")

    def run(name):
        _, job, schema_or_reader = JOBS[name]
        harness = StreamJobHarness(spark, folder / name, SILVER, job)
        steps = rewrites(spark, str(harness.source))
        steps[0]()
        harness.run()
        before = collect_sorted_rows(harness.stored(schema_or_reader))
        steps[REWRITE_GUARDED_JOBS.index(name)]()
        with pytest.raises(StreamingQueryException, match="was rewritten"):
            harness.run()
        return before, collect_sorted_rows(harness.stored(schema_or_reader))

    yield from prefetch_results(request, run)


@pytest.mark.parametrize("name", REWRITE_GUARDED_JOBS)
def test_guarded_jobs_fail_on_source_rewrite_instead_of_double_counting(refusal, name):
    before, after = refusal(name)
    assert before == after != []


def history(n_users):
    steps = ("view", "cart", "purchase", "cart")
    return [
        event(n, step, user_id=user, product_id=user)
        for user in range(n_users)
        for n, step in enumerate(steps)
    ]


def count_rows_written(folder, action):
    before = list_data_files(folder)
    action()
    return sum(
        pq.read_metadata(Path(folder, file)).num_rows
        for file in list_data_files(folder) - before
    )


@pytest.fixture(scope="module")
def batch_cost(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("costs")

    def run(name, n_users):
        harness = StreamJobHarness(
            spark, folder / f"{name}-{n_users}", SILVER, JOBS[name][1]
        )
        harness.deliver(*history(n_users))
        late_events = [
            event(9, step, user_id=1, product_id=1) for step in ("view", "purchase")
        ] + [event(-49 * 365 * DAY)]
        return count_rows_written(
            harness.target.root, lambda: harness.deliver(*late_events)
        )

    yield from prefetch_results(
        request, lambda name: [run(name, n_users) for n_users in (100, 1_000)]
    )


@pytest.mark.parametrize("name", [*JOBS_WITH_DELTAS, "stream_cart_conversion"])
def test_rows_written_by_small_batch_do_not_grow_with_history(batch_cost, name):
    small_history_cost, large_history_cost = batch_cost(name)
    assert 0 < small_history_cost == large_history_cost < 50


def test_catalog_upsert_writes_only_batch_products_until_deltas_are_compacted(
    spark, tmp_path, monkeypatch
):
    def upsert(rows):
        bronze_df = make_df(spark, assign_offsets(rows), BRONZE)
        return count_rows_written(
            tmp_path, lambda: catalog.upsert_products(bronze_df, str(tmp_path))
        )

    assert (upsert(history(1_000)), upsert([event(9, price=2.0)])) == (1_000, 1)
    monkeypatch.setattr(deltas, "MIN_FOLDED_ROWS", 0)
    assert 30 < upsert([event(5, price=3.0)]) < 100
    products_df = catalog.read_products(spark, str(tmp_path))
    assert (
        products_df.count(),
        collect_sorted_rows(products_df.filter("product_id = 10"), "price"),
    ) == (1_000, [(2.0,)])


@pytest.fixture(scope="module")
def folded_at_every_batch(request, spark, tmp_path_factory):
    dataset = write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=7)
    folder = tmp_path_factory.mktemp("folds")

    def run(name):
        table, job, schema_or_reader = JOBS[name]
        harness = StreamJobHarness(spark, folder / name, SILVER, job)
        harness.deliver_with_a_crash(read_table_rows(dataset, table))
        return harness.stored(schema_or_reader).toArrow(), dataset

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(deltas, "MIN_FOLDED_ROWS", 0)
        yield from prefetch_results(request, run)


@pytest.mark.parametrize("name", JOBS_WITH_DELTAS)
def test_delta_compaction_preserves_results_even_on_replay(folded_at_every_batch, name):
    assert_correct_result(name, *folded_at_every_batch(name))


def test_late_event_is_merged_into_multi_day_visit(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SILVER, live_shoppers.keep_visits)
    harness.deliver(*map(event, range(0, 6 * DAY + 1, 1_200)))
    harness.deliver(event(1, "cart"))
    assert collect_sorted_rows(harness.stored(live_shoppers.read_visits)) == [
        (1, at(0), at(6 * DAY), 433, 1, 0, 0.0)
    ]
