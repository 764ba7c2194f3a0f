"""Tests for erasing user data from the lake and loading the star schema."""

from pathlib import Path

import pytest

from clickmill.functions.times import DAY
from clickmill.operators import metrics
from clickmill.operators.cleaning import clean_events
from clickmill.plans import incremental
from clickmill.plans.compaction import compact_table
from clickmill.plans.erasure import ErasureFailed, erase_users
from clickmill.plans.lake import DataLake
from clickmill.plans.warehouse import ReferentialIntegrityError, Warehouse
from clickmill.schemas import BRONZE, CATEGORY_FUNNEL, DAILY_METRICS, SILVER
from clickmill.sources.parquet import read_parquet, replace_table, stream_parquet
from tests.support.comparison import assert_same_rows
from tests.support.rows import (
    list_data_files,
    event,
    make_df,
    assign_offsets,
    collect_sorted_rows,
)
from tests.support.thresholds import tiny_thresholds


def test_erasure_removes_users_from_all_layers_and_is_idempotent(spark, tmp_path):
    to_retain = assign_offsets(
        [
            event(0, user_id=2),
            event(1, user_id=None),
            event(2 * DAY, "purchase", user_id=3),
        ]
    )
    to_erase = assign_offsets(
        [event(0), event(0), event(2, price=0.0), event(DAY, "purchase"), event(None)],
        10,
    )
    lake = DataLake(str(tmp_path))
    bronze_df = make_df(spark, to_retain + to_erase, BRONZE)
    replace_table(bronze_df, lake.bronze.table)
    incremental.rebuild_silver(bronze_df, lake.silver)
    files_before = list_data_files(tmp_path)
    requests = spark.createDataFrame([(1,), (1,), (9,), (None,)], "user_id long")

    with tiny_thresholds(spark):
        assert collect_sorted_rows(
            erase_users(lake, requests).groupBy("layer").sum()
        ) == [("bronze", 5), ("silver", 3)]
    assert [Path(f).parent.name for f in files_before & list_data_files(tmp_path)] == [
        "event_date=2019-10-03"
    ] * 2
    retained_df = make_df(spark, to_retain, BRONZE)
    assert_same_rows(read_parquet(spark, lake.bronze.table, BRONZE), retained_df)
    assert_same_rows(
        read_parquet(spark, lake.silver, SILVER), clean_events(retained_df)
    )
    assert_same_rows(
        read_parquet(spark, lake.daily, DAILY_METRICS),
        metrics.daily_metrics(clean_events(retained_df)),
    )
    assert_same_rows(
        read_parquet(spark, lake.funnel, CATEGORY_FUNNEL),
        metrics.category_funnel(clean_events(retained_df)),
    )
    assert collect_sorted_rows(
        read_parquet(spark, lake.silver, incremental.TRACKED_SILVER), "kafka_offset"
    ) == [(0,), (2,)]

    files_after = list_data_files(lake.silver) | list_data_files(lake.bronze.table)
    assert erase_users(lake, requests).isEmpty()
    assert (
        list_data_files(lake.silver) | list_data_files(lake.bronze.table) == files_after
    )


def test_erasure_fails_when_pre_compaction_files_contain_user(spark, tmp_path):
    lake = DataLake(str(tmp_path / "lake"))
    source_path = str(tmp_path / "arrivals")
    bronze_df = make_df(
        spark,
        assign_offsets([event(0, user_id=1, price=0.0), event(0, user_id=2)]),
        BRONZE,
    )
    bronze_df.write.parquet(source_path)
    writer = (
        stream_parquet(spark, source_path, BRONZE)
        .writeStream.partitionBy("event_date")
        .trigger(availableNow=True)
    )
    writer.start(
        lake.bronze.table, checkpointLocation=lake.bronze.checkpoint
    ).awaitTermination()
    incremental.rebuild_silver(bronze_df, lake.silver)
    known_user_df, unknown_user_df = (
        spark.createDataFrame([(user_id,)], "user_id long") for user_id in (1, 9)
    )
    with pytest.raises(ErasureFailed, match="Compact"):
        erase_users(lake, known_user_df)

    old_bronze = compact_table(spark, lake.bronze.table, BRONZE)
    old_silver = compact_table(spark, lake.silver, SILVER)
    with pytest.raises(ErasureFailed) as exc_info:
        erase_users(lake, known_user_df)
    assert old_bronze in str(exc_info.value) and old_silver not in str(exc_info.value)
    assert collect_sorted_rows(
        read_parquet(spark, lake.bronze.table, BRONZE), "user_id"
    ) == [(2,)]
    assert erase_users(lake, unknown_user_df).isEmpty()


def test_surrogate_keys_and_facts_are_stable_across_new_and_replayed_batches(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    columns = ("date_key", "user_id", "user_key", "brand", "product_key")
    first_batch = make_df(
        spark, [event(DAY, user_id=5, brand=None), event(DAY, user_id=7)], SILVER
    )
    second_batch = make_df(
        spark,
        [event(None, user_id=1, brand=None), event(0, user_id=7, brand="ACME")],
        SILVER,
    )
    warehouse.load(first_batch)
    initial_files = list_data_files(tmp_path / "facts")
    for batch in (second_batch, first_batch):
        warehouse.load(batch)
    warehouse.check()
    assert initial_files < list_data_files(tmp_path / "facts")
    assert collect_sorted_rows(warehouse.events(), *columns) == [
        (0, 1, 3, None, 1),
        (20191001, 7, 2, "ACME", 3),
        (20191002, 5, 1, None, 1),
        (20191002, 7, 2, "acme", 2),
    ]

    warehouse.dimensions()["product_key"].write.parquet(
        str(tmp_path / "products"), mode="append"
    )
    with pytest.raises(ReferentialIntegrityError, match="product_key"):
        warehouse.check()
