"""Test that each data quality check passes on valid tables and fails on the violation it targets."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickmill.functions.times import DAY, Period
from clickmill.operators import cleaning, metrics, quality
from clickmill.plans import gates
from clickmill.schemas import SILVER
from clickmill.session import materialize
from clickmill.sources.parquet import read_parquet
from tests.support.comparison import assert_same_rows
from tests.support.rows import event, make_df, collect_sorted_rows

TWO_DAYS = Period(date(2019, 10, 1), date(2019, 10, 2))
VALID_EVENTS = [event(0), event(1, "purchase"), event(DAY)]


@pytest.fixture(scope="module")
def sound_tables(spark):
    silver = make_df(spark, VALID_EVENTS, SILVER)
    daily = metrics.daily_metrics(silver)
    funnel = metrics.category_funnel(silver)
    return {
        "silver": silver,
        "daily": materialize(daily),
        "funnel": materialize(funnel),
    }


def run_quality_checks(tables, expected_days=None):
    checks = quality.standard_checks(TWO_DAYS, expected_days)
    return quality.evaluate_checks(quality.build_table_factories(**tables), checks)


def test_valid_tables_pass_all_checks(sound_tables):
    assert collect_sorted_rows(
        quality.summarise_checks(run_quality_checks(sound_tables))
    ) == [(13, 0, "", True)]
    gates.enforce_quality(run_quality_checks(sound_tables))


@pytest.mark.parametrize(
    ("extra_rows", "failures"),
    [
        ([event(5, user_id=None)], ["user_not_null"]),
        ([event(5, product_id=None)], ["product_not_null"]),
        ([event(5, price=0.0)], ["price_positive"]),
        ([event(5, "refund")], ["event_type_allowed"]),
        ([event(0, price=3.0)], ["no_duplicates"]),
        ([event(2 * DAY)], ["date_in_range"]),
        ([event(5, "purchase")], ["purchases_reconcile"]),
        (
            [
                event(5, price=None),
                event(6, price=math.nan),
                event(7, None),
                event(None),
            ],
            [],
        ),
    ],
)
def test_detects_silver_violations(spark, sound_tables, extra_rows, failures):
    silver = make_df(spark, VALID_EVENTS + extra_rows, SILVER)
    assert (
        gates.failed_checks(run_quality_checks(sound_tables | {"silver": silver}))
        == failures
    )


@pytest.mark.parametrize("listed", [2, 100])
def test_finds_all_duplicates_regardless_of_hash_list_limit(spark, monkeypatch, listed):
    monkeypatch.setattr(cleaning, "_LISTED_HASHES", listed)
    # These two distinct rows have the same hash because Spark skips nulls when hashing.
    colliding_rows = [
        event(9, user_id=None, user_session=None, product_id=1),
        event(9, user_session=None, product_id=None),
    ]
    silver = make_df(spark, VALID_EVENTS * 2 + colliding_rows, SILVER)
    assert (
        collect_sorted_rows(cleaning.find_rare_duplicate_groups(silver), "n_copies")
        == [(2,)] * 3
    )


@pytest.mark.parametrize(
    ("table", "column", "value", "failure"),
    [
        ("daily", "revenue", -1.0, "daily_revenue_nonnegative"),
        ("daily", "unique_users", 0, "daily_users_positive"),
        ("funnel", "revenue", -1.0, "funnel_revenue_nonnegative"),
    ],
)
def test_detects_gold_violations(sound_tables, table, column, value, failure):
    invalid_df = sound_tables[table].withColumn(column, F.lit(value))
    assert gates.failed_checks(
        run_quality_checks(sound_tables | {table: invalid_df})
    ) == [failure]


def test_expected_day_count_is_configurable(sound_tables):
    assert gates.failed_checks(run_quality_checks(sound_tables, expected_days=3)) == [
        "daily_day_count"
    ]


def test_quality_gate_reports_all_failed_checks_for_empty_tables(sound_tables):
    with pytest.raises(gates.QualityFailure) as exc_info:
        gates.enforce_quality(
            run_quality_checks(
                {name: table.limit(0) for name, table in sound_tables.items()}
            )
        )
    expected = (
        "daily_day_count",
        "funnel_has_rows",
        "purchases_reconcile",
        "silver_has_rows",
    )
    assert exc_info.value.failed_checks == expected


def test_quarantines_all_rows_for_dates_that_fail_validation(spark, tmp_path):
    published_path = str(tmp_path / "published")
    quarantine_path = str(tmp_path / "held")
    quarantined_rows = [
        event(DAY),
        event(DAY + 1, price=-1.0),
        event(2 * DAY),
        event(None),
    ]
    gates.publish_valid_dates(
        make_df(spark, [event(0), *quarantined_rows], SILVER),
        published_path,
        quarantine_path,
        TWO_DAYS,
    )
    assert_same_rows(
        read_parquet(spark, published_path, SILVER), make_df(spark, [event(0)], SILVER)
    )
    assert_same_rows(
        read_parquet(spark, quarantine_path, SILVER),
        make_df(spark, quarantined_rows, SILVER),
    )
