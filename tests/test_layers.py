"""Test cleaning and the gold tables on a dataset small enough to verify by hand."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from clickmill.functions.times import DAY
from clickmill.functions.validity import has_allowed_type
from clickmill.operators import cleaning, metrics
from clickmill.plans import layers
from clickmill.schemas import BRONZE, LOG_POSITION
from clickmill.sources.tables import read_bronze, read_silver
from tests.support.rows import (
    list_data_files,
    event,
    make_df,
    assign_offsets,
    collect_sorted_rows,
)

KETTLE = {"category_code": "home.kitchen.kettle"}
TOY = {"product_id": 12, "category_code": "toys", "user_id": 3, "user_session": None}
TYRE = {"product_id": 13, "category_code": "sport.bike.road.tyre", "user_id": 4}

# Each entry is (expected cleaning outcome, bronze row).
EVENTS_WITH_OUTCOMES = [
    ("kept", event(0, "view", **KETTLE)),
    ("kept", event(60, "cart", **KETTLE)),
    ("kept", event(120, "purchase", **KETTLE)),
    ("duplicate", event(120, "purchase", **KETTLE, price=9.0)),
    ("kept", event(DAY - 1, "purchase", category_code=None, price=1.01, user_id=2)),
    ("kept", event(DAY, **TOY)),
    ("duplicate", event(DAY, **TOY)),
    ("kept", event(DAY, **TOY, event_time="2019-10-02 00:00:00")),
    ("bad_price", event(2 * DAY, "purchase", **TYRE, price=0.0)),
    ("kept", event(2 * DAY, "purchase", **TYRE, price=20.0)),
    ("missing_user", event(5, user_id=None, price=None)),
    ("missing_product", event(6, product_id=None)),
    ("bad_type", event(7, "VIEW")),
    ("bad_price", event(8, price=math.nan)),
    ("kept", event(None, user_id=5)),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return make_df(
        spark, assign_offsets(row for _, row in EVENTS_WITH_OUTCOMES), BRONZE
    )


def test_every_row_is_kept_or_rejected_with_reason(bronze):
    valid_rows = collect_sorted_rows(
        cleaning.clean_events(bronze, keep=LOG_POSITION), "kafka_offset"
    )
    rejected_rows = collect_sorted_rows(
        cleaning.get_rejected_rows(bronze), "kafka_offset", "reason"
    )
    actual = sorted([*rejected_rows, *((offset, "kept") for (offset,) in valid_rows)])
    assert actual == [
        (offset, outcome) for offset, (outcome, _) in enumerate(EVENTS_WITH_OUTCOMES)
    ]
    assert collect_sorted_rows(cleaning.audit_cleaning(bronze)) == [(15, 5, 2, 8, 7)]


def test_deduplication_prefers_lowest_partition_then_lowest_offset(spark):
    duplicates = [
        event(0, kafka_partition=1, kafka_offset=0),
        event(0, kafka_offset=9, price=2.0),
    ]
    assert collect_sorted_rows(
        cleaning.clean_events(make_df(spark, duplicates, BRONZE)), "price"
    ) == [(2.0,)]


@pytest.mark.parametrize(
    ("code", "levels"),
    [
        (None, (None, None, None)),
        ("", ("", None, None)),
        ("a.b", ("a", "b", None)),
        ("a..c.d", ("a", "", "c")),
    ],
)
def test_category_levels(spark, code, levels):
    categories_df = spark.createDataFrame([(code,)], "category_code string")
    assert collect_sorted_rows(cleaning.with_category_levels(categories_df)) == [
        (code, *levels)
    ]


def test_silver_rebuild_overwrites_all_partitions_and_reports_dropped_rows(
    bronze, tmp_path, capsys
):
    layers.build_silver(bronze, str(tmp_path))
    output = capsys.readouterr().out
    assert "15 rows read, 8 kept, 7 dropped" in output
    assert "view 4, purchase 3, cart 1" in output
    assert (
        layers.build_silver(bronze.filter("kafka_offset = 0"), str(tmp_path)).count()
        == 1
    )


def read_stored_rows(folder):
    (file,) = list_data_files(folder)
    return [tuple(row.values()) for row in pq.read_table(folder / file).to_pylist()]


def test_daily_table_is_single_file_sorted_by_date(bronze, tmp_path):
    layers.publish_daily_metrics(cleaning.clean_events(bronze), str(tmp_path))
    assert read_stored_rows(tmp_path) == [
        (None, 1, 1, 0, 0, 0.0, None, 0.0, None),
        (date(2019, 10, 1), 2, 1, 1, 2, 2.01, 1.01, 100.0, 200.0),
        (date(2019, 10, 2), 1, 2, 0, 0, 0.0, None, 0.0, None),
        (date(2019, 10, 3), 1, 0, 0, 1, 20.0, 20.0, None, None),
    ]


def test_funnel_table_is_single_file_sorted_by_revenue(bronze, tmp_path):
    layers.publish_category_funnel(cleaning.clean_events(bronze), str(tmp_path))
    assert read_stored_rows(tmp_path) == [
        ("sport", 0, 0, 1, 20.0, None, None),
        ("home", 2, 1, 1, 1.0, 50.0, 100.0),
        ("toys", 2, 0, 0, 0.0, 0.0, None),
    ]


def test_funnel_keeps_categories_shallower_than_requested_level(bronze):
    funnel_df = metrics.category_funnel(cleaning.clean_events(bronze), level=2)
    expected = [("home", "kitchen", 2), ("sport", "bike", 0), ("toys", None, 2)]
    assert (
        collect_sorted_rows(funnel_df, "category_l1", "category_l2", "views")
        == expected
    )
    with pytest.raises(ValueError, match="level"):
        metrics.category_funnel(bronze, level=4)


def test_allowed_event_types_are_configurable(bronze):
    assert collect_sorted_rows(
        bronze.filter(has_allowed_type(["VIEW", "cart"])), "kafka_offset"
    ) == [(1,), (12,)]


def test_reports_duplicates_with_different_time_formats(bronze):
    assert collect_sorted_rows(
        cleaning.measure_time_format_duplicates(cleaning.clean_events(bronze))
    ) == [(date(2019, 10, 2), 1, 0, 0.0)]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, data_root, capsys
):
    plan = get_query_plan(
        cleaning.clean_events(read_bronze(spark, data_root / "sf0.001")), capsys
    )
    assert (
        "In(event_type, [cart,purchase,view])" in plan
        and "GreaterThan(price,0.0)" in plan
    )
    assert plan.count(") Exchange") == 1
    assert plan.index(") WindowGroupLimit") < plan.index(") Exchange")


def test_daily_metrics_read_four_columns(spark, data_root, capsys):
    plan = get_query_plan(
        metrics.daily_metrics(read_silver(spark, data_root / "sf0.001")), capsys
    )
    assert (
        "ReadSchema: struct<event_type:string,price:double,user_id:bigint,event_date:date>"
        in plan
    )
