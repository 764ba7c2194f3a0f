"""Test that in-place table maintenance jobs modify only the data they need to."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from clickmill.functions.times import DAY
from clickmill.operators.cleaning import clean_events, repartition_by_time
from clickmill.plans import catalog, compaction, incremental, layers
from clickmill.scaling import joins
from clickmill.schemas import BRONZE, SILVER
from clickmill.sources import parquet
from clickmill.sources.csv_files import replace_csv
from clickmill.sources.upsert import upsert
from tests.support.awkward import bronze_rows
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    at,
    list_data_files,
    event,
    make_df,
    assign_offsets,
    collect_sorted_rows,
)
from tests.support.sessions import settings


def get_partition_dates(files):
    return sorted(Path(file).parent.name.removeprefix("event_date=") for file in files)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_merging_batches_in_any_order_matches_full_rebuild(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    events = bronze_rows(seed=3, n=200)
    path = str(tmp_path / "silver")
    for batch in (2, 0, 1, 0):
        incremental.merge_events(make_df(spark, events[batch::3], BRONZE), path)
    assert_same_rows(
        parquet.read_parquet(spark, path, SILVER),
        clean_events(make_df(spark, events, BRONZE)),
    )


@pytest.mark.parametrize(
    "steps",
    ["backfill compact merge", "compact merge backfill", "merge backfill compact"],
)
def test_merge_keeps_earliest_duplicate_after_any_maintenance_job(
    spark, tmp_path, steps
):
    path = str(tmp_path / "silver")
    events = [event(0, kafka_offset=10, price=9.0), event(DAY, kafka_offset=11)]
    layers.build_silver(make_df(spark, events, BRONZE), path)
    for step in [*steps.split(), "merge"]:
        if step == "backfill":
            incremental.backfill_dates(
                make_df(spark, events, BRONZE), path, [date(2019, 10, 1)]
            )
        elif step == "compact":
            compaction.compact_table(spark, path, SILVER)
        else:
            events.append(
                event(0, kafka_offset=10 - len(events), price=float(len(events)))
            )
            incremental.merge_events(make_df(spark, events[-1:], BRONZE), path)
        assert_same_rows(
            parquet.read_parquet(spark, path, SILVER),
            clean_events(make_df(spark, events, BRONZE)),
        )


def test_rebuild_shuffles_events_once(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda writer, *_, **__: writer._df.explain()
    )
    incremental.rebuild_silver(
        make_df(spark, bronze_rows(seed=3, n=200), BRONZE), str(tmp_path)
    )
    assert capsys.readouterr().out.count("Exchange") == 1


def test_heavily_duplicated_events_are_deduplicated_before_repartitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    bronze_df = make_df(
        spark,
        assign_offsets([*[event(0)] * 20, *[event(None)] * 20, event(1), event(DAY)]),
        BRONZE,
    )
    assert collect_sorted_rows(repartition_by_time(bronze_df), "kafka_offset") == [
        (0,),
        (20,),
        (40,),
        (41,),
    ]


def test_merge_joins_only_events_for_existing_partitions(spark, tmp_path, monkeypatch):
    events = assign_offsets([event(0), event(0), event(1), event(DAY), event(None)])
    joined_offsets = []

    def join_spy(left_df, *args):
        joined_offsets.extend(collect_sorted_rows(left_df, "kafka_offset"))
        return joins.join_null_safe(left_df, *args)

    monkeypatch.setattr(incremental, "join_null_safe", join_spy)
    incremental.rebuild_silver(make_df(spark, events[:1], BRONZE), str(tmp_path))
    incremental.merge_events(make_df(spark, events[1:], BRONZE), str(tmp_path))
    assert joined_offsets == [(1,), (2,)]
    assert_same_rows(
        parquet.read_parquet(spark, str(tmp_path), SILVER),
        clean_events(make_df(spark, events, BRONZE)),
    )


def test_backfill_input_includes_duplicates_from_other_partitions(spark):
    events = assign_offsets(
        [event(0, event_date=date(2019, 10, 9)), event(0), event(DAY)]
    )
    backfill_df = incremental.select_backfill_rows(
        make_df(spark, events, BRONZE), [date(2019, 10, 1)]
    )
    assert collect_sorted_rows(backfill_df, "kafka_offset") == [(0,), (1,)]


def test_merge_rejects_target_without_log_positions(spark, tmp_path):
    parquet.replace_table(make_df(spark, [event(0)], SILVER), str(tmp_path))
    before = list_data_files(tmp_path)
    with pytest.raises(incremental.UnknownPosition):
        incremental.merge_events(
            make_df(spark, assign_offsets([event(0), event(1)]), BRONZE), str(tmp_path)
        )
    assert list_data_files(tmp_path) == before


def test_replace_table_preserves_data_on_failure_and_drops_stale_partitions_on_success(
    spark, tmp_path
):
    path = str(tmp_path)
    new_df = make_df(spark, [event(5)], SILVER)
    parquet.replace_table(
        make_df(spark, [event(0), event(DAY), event(None)], SILVER), path
    )
    # The codec is not installed, so the job fails only once its tasks begin to write.
    with settings(
        spark, {"spark.sql.parquet.compression.codec": "brotli"}
    ), pytest.raises(Exception, match="Brotli"):
        parquet.replace_table(new_df, path)
    assert parquet.read_parquet(spark, path, SILVER).count() == 3
    parquet.replace_table(new_df, path)
    assert collect_sorted_rows(
        parquet.read_parquet(spark, path, SILVER), "event_ts"
    ) == [(at(5),)]


def test_merge_rewrites_only_partitions_with_superseded_rows(spark, tmp_path):
    existing_events = assign_offsets(
        [event(0), event(DAY), event(2 * DAY)], first_offset=10
    )
    incremental.rebuild_silver(make_df(spark, existing_events, BRONZE), str(tmp_path))
    before = list_data_files(tmp_path)

    earlier_duplicate = event(0, kafka_offset=1, price=2.0)
    later_duplicate = event(DAY, kafka_offset=20, price=2.0)
    batch_df = make_df(
        spark,
        [earlier_duplicate, later_duplicate, event(2 * DAY + 1, kafka_offset=21)],
        BRONZE,
    )
    incremental.merge_events(batch_df, str(tmp_path))
    after = list_data_files(tmp_path)
    assert get_partition_dates(before - after) == ["2019-10-01"]
    assert get_partition_dates(after - before) == ["2019-10-01", "2019-10-03"]

    incremental.merge_events(batch_df, str(tmp_path))
    assert list_data_files(tmp_path) == after


def test_backfill_overwrites_requested_partitions_even_with_no_valid_rows(
    spark, tmp_path
):
    invalid_events = [event(day * DAY, price=-1.0) for day in range(3)]
    parquet.replace_table(make_df(spark, invalid_events, SILVER), str(tmp_path))
    before = list_data_files(tmp_path)

    bronze_df = make_df(
        spark, assign_offsets([event(0), event(DAY, price=0.0), event(2 * DAY)]), BRONZE
    )
    for _ in range(2):
        incremental.backfill_dates(
            bronze_df, str(tmp_path), [date(2019, 10, 1), date(2019, 10, 2)]
        )
    silver_df = parquet.read_parquet(spark, str(tmp_path), SILVER)
    assert collect_sorted_rows(silver_df, "event_ts", "price") == [
        (at(0), 1.0),
        (at(2 * DAY), -1.0),
    ]
    assert get_partition_dates(before & list_data_files(tmp_path)) == ["2019-10-03"]


def replace_report(rows, path):
    parquet.replace_report(rows, path, rows["event_date"])


@pytest.mark.parametrize(
    "replace", [parquet.replace_table, replace_report, replace_csv]
)
def test_replace_overwrites_only_previous_output(spark, tmp_path, replace):
    df = make_df(spark, [event(0)], SILVER)
    export_path = tmp_path / "export.csv"
    for _ in range(2):
        replace(df, str(tmp_path))
    export_path.write_text("user_id")
    for invalid_target in (tmp_path, export_path):
        with pytest.raises(FileExistsError, match="export.csv"):
            replace(df, str(invalid_target))
    assert export_path.read_text() == "user_id"


def test_upsert_can_empty_null_partition(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "id int, value int, part int, removed boolean"
    initial_df = spark.createDataFrame(
        [(None, 1, None, False), (1, 1, 1, False), (2, 1, 1, False)], schema
    )
    updates_df = spark.createDataFrame(
        [(None, 2, None, True), (1, 2, 1, False)], schema
    )
    for changes_df in (initial_df, updates_df, updates_df):
        upsert(changes_df, path, ["id"], by="part")
    assert collect_sorted_rows(
        parquet.read_parquet(spark, path, initial_df.drop("removed").schema)
    ) == [(1, 2, 1), (2, 1, 1)]


def test_late_events_fill_catalog_nulls_without_overwriting_newer_values(
    spark, tmp_path
):
    newer_event = event(100, kafka_offset=0, price=5.0, brand=None, category_code="")
    late_event = event(50, kafka_offset=1, price=4.0, brand="old")
    for row in (newer_event, late_event, late_event):
        catalog.upsert_products(make_df(spark, [row], BRONZE), str(tmp_path))
    assert collect_sorted_rows(catalog.read_products(spark, str(tmp_path))) == [
        (10, 5.0, 1, "", "old", at(50), at(100))
    ]


@pytest.fixture
def scattered_table(spark, tmp_path):
    """Write a bronze table with three files per partition: 90 rows on one date, 9 on another and 9 with a null date."""
    rows = assign_offsets(map(event, [*range(90), *range(DAY, DAY + 9), *[None] * 9]))
    for part in range(3):
        parquet.append_rows(
            make_df(spark, rows[part::3], BRONZE), str(tmp_path / "bronze")
        )
    return str(tmp_path / "bronze")


def test_compaction_sizes_files_per_partition_and_backs_up_originals(
    spark, scattered_table
):
    before = list_data_files(scattered_table)
    backup_path = compaction.compact_table(
        spark, scattered_table, BRONZE, rows_per_file=50
    )
    inventory_df = compaction.file_inventory(spark, scattered_table, BRONZE)
    assert [
        file_count
        for _, file_count in collect_sorted_rows(inventory_df, "event_date", "files")
    ] == [1, 2, 1]
    assert list_data_files(backup_path) == before
    assert_same_rows(
        *(
            parquet.read_parquet(spark, path, BRONZE)
            for path in (scattered_table, backup_path)
        )
    )


def test_compaction_leaves_table_unchanged_if_output_is_missing_rows(
    spark, scattered_table, monkeypatch
):
    def lossy_write(df, path, _rows_per_file):
        parquet.replace_table(df.filter("kafka_offset > 0"), path)

    monkeypatch.setattr(compaction, "write_large_files", lossy_write)
    before = list_data_files(scattered_table)
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact_table(spark, scattered_table, BRONZE)
    assert list_data_files(scattered_table) == before
