"""Daily pipeline tests covering reruns, late events, failures and compaction."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmill.functions.times import DAY, Period
from clickmill.operators.quality import standard_checks
from clickmill.plans.compaction import compact_table
from clickmill.plans.daily import STAGES, DailyPipeline
from clickmill.plans.restatement import IncrementalPipeline
from clickmill.schemas import BRONZE, CATEGORY_FUNNEL, DAILY_METRICS, MESSAGES
from clickmill.sources.message_log import FolderLog
from clickmill.sources.parquet import read_parquet, replace_table
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    append_parquet_file,
    list_data_files,
    event,
    messages,
    collect_sorted_rows,
)
from tests.support.streams import delete_last_commit

TWO_DAYS = Period(date(2019, 10, 1), date(2019, 10, 2))
INITIAL_EVENTS = [event(0), event(1, "purchase"), event(DAY, user_id=2)]
LATE_AND_DUPLICATE_EVENTS = [
    event(2, "purchase", price=1.01),
    event(1, "purchase", price=9.0),
]

parametrize_chain_types = pytest.mark.parametrize(
    "kind", [DailyPipeline, IncrementalPipeline]
)


def make_chain(pipeline_cls, spark, base_dir, lake_name="lake"):
    return pipeline_cls(
        spark,
        FolderLog(str(base_dir / "log")),
        str(base_dir / lake_name),
        standard_checks(TWO_DAYS),
    )


def deliver(base_dir, events, first_offset=0):
    append_parquet_file(base_dir / "log", messages(events, first_offset), MESSAGES)


def read_daily_revenues(pipeline):
    daily_df = read_parquet(pipeline.spark, pipeline.lake.daily, DAILY_METRICS)
    return [
        revenue for _, revenue in collect_sorted_rows(daily_df, "event_date", "revenue")
    ]


def make_failing_reader(reader):
    """Wrap a table reader so that it fails lazily, when a task evaluates a positive price."""
    failing_price = F.when(F.col("price") > 0, F.raise_error("Disk on fire")).otherwise(
        F.col("price")
    )
    return lambda pipeline: reader(pipeline).withColumn("price", failing_price)


@parametrize_chain_types
@pytest.mark.parametrize(
    ("stage", "its_input"), [("clean", "bronze"), ("summarise", "silver")]
)
def test_failed_stage_preserves_reports_and_recovers_on_retry(
    spark, tmp_path, monkeypatch, kind, stage, its_input
):
    pipeline = make_chain(kind, spark, tmp_path)
    deliver(tmp_path, INITIAL_EVENTS)
    assert pipeline.run().completed == STAGES

    deliver(tmp_path, LATE_AND_DUPLICATE_EVENTS, 10)
    with monkeypatch.context() as patch:
        patch.setattr(
            DailyPipeline,
            its_input,
            make_failing_reader(getattr(DailyPipeline, its_input)),
        )
        result = pipeline.run()
    assert (result.completed, result.failed_stage) == (
        STAGES[: STAGES.index(stage)],
        stage,
    )
    assert read_daily_revenues(pipeline) == [1.0, 0.0]

    assert pipeline.run().succeeded
    assert read_daily_revenues(pipeline) == [2.01, 0.0]
    assert pipeline.bronze().count() == 5


def test_failed_quality_checks_fail_run_but_keep_output_tables(spark, tmp_path):
    pipeline = make_chain(DailyPipeline, spark, tmp_path)
    deliver(tmp_path, [*INITIAL_EVENTS, event(40 * DAY)])
    result = pipeline.run()
    assert result.failed_stage == "check"
    assert result.error.failed_checks == ("daily_day_count", "date_in_range")
    assert read_daily_revenues(pipeline) == [1.0, 0.0, 0.0]


def test_rejects_unknown_stages(spark, tmp_path):
    with pytest.raises(ValueError, match="polish"):
        make_chain(DailyPipeline, spark, tmp_path).run(["land", "polish"])


def test_incremental_runs_match_full_rebuild_and_skip_unchanged_partitions(
    spark, tmp_path
):
    pipeline = make_chain(IncrementalPipeline, spark, tmp_path)
    deliver(tmp_path, INITIAL_EVENTS)
    pipeline.refresh()
    files_before = list_data_files(pipeline.lake.silver)

    deliver(
        tmp_path,
        [
            *LATE_AND_DUPLICATE_EVENTS,
            event(None, category_code="toys"),
            event(3 * DAY, price=0.0),
        ],
        10,
    )
    pipeline.refresh()
    unchanged_files = files_before & list_data_files(pipeline.lake.silver)
    assert [Path(file).parent.name for file in unchanged_files] == [
        "event_date=2019-10-02"
    ]

    rebuilt = make_chain(DailyPipeline, spark, tmp_path, "rebuilt")
    rebuilt.refresh()
    assert_same_rows(pipeline.silver(), rebuilt.silver())
    for table, schema in (("daily", DAILY_METRICS), ("funnel", CATEGORY_FUNNEL)):
        assert_same_rows(
            *(
                read_parquet(spark, getattr(p.lake, table), schema)
                for p in (pipeline, rebuilt)
            )
        )


def test_incremental_run_restores_missing_silver_partition(spark, tmp_path):
    pipeline = make_chain(IncrementalPipeline, spark, tmp_path)
    deliver(tmp_path, INITIAL_EVENTS)
    pipeline.run(["land", "clean"])
    replace_table(pipeline.silver().filter("user_id = 1"), pipeline.lake.silver)
    assert pipeline.run().succeeded
    assert (pipeline.silver().count(), read_daily_revenues(pipeline)) == (3, [1.0, 0.0])


def test_ingestion_resumes_after_compaction_and_replay_is_idempotent(spark, tmp_path):
    pipeline = make_chain(DailyPipeline, spark, tmp_path)
    deliver(tmp_path, INITIAL_EVENTS)
    pipeline.land()
    compact_table(spark, pipeline.lake.bronze.table, BRONZE)

    deliver(tmp_path, LATE_AND_DUPLICATE_EVENTS, 10)
    pipeline.land()
    delete_last_commit(pipeline.lake.bronze)
    pipeline.land()
    assert collect_sorted_rows(pipeline.bronze(), "kafka_offset") == [
        (0,),
        (1,),
        (2,),
        (10,),
        (11,),
    ]
