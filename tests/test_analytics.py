"""Analytics tests on small, hand-verifiable inputs. The query tests cover the reference SQL."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from clickmill.analytics import (
    affinity,
    delivery,
    products,
    purchases,
    sessions,
    traffic,
    users,
)
from clickmill.functions.times import DAY, Period
from clickmill.schemas import BRONZE, SILVER
from tests.support.rows import at, event, make_df, collect_sorted_rows


@pytest.fixture
def story(spark):
    return lambda *events: make_df(spark, events, SILVER)


def test_ordered_funnel_ignores_cart_before_first_view(story):
    events = story(
        event(0, "cart"), event(10), event(20, "purchase"), event(30, "cart")
    )
    assert collect_sorted_rows(
        sessions.ordered_funnel(events), "viewed", "carted", "bought"
    ) == [(1, 1, 0)]


def test_abandoned_cart_is_recovered_by_next_purchase_in_another_session(story):
    other_purchases = [
        event(second, "purchase", user_session="other")
        for second in (5, 2 * DAY, 3 * DAY)
    ]
    events = story(event(0, "purchase"), event(10, "cart", price=4.0), *other_purchases)
    actual = collect_sorted_rows(
        purchases.abandoned_carts(events), "last_cart_ts", "price", "recovered_ts"
    )
    assert actual == [(at(10), 4.0, at(2 * DAY))]


def test_attribution_credits_last_other_product_in_seven_day_lookback(story):
    views = [(-1, 1), (0, 2), (DAY, 4), (DAY, 3), (2 * DAY, 10), (7 * DAY, 5)]
    purchase = event(7 * DAY, "purchase", product_id=10)
    events = story(
        *(event(second, product_id=product) for second, product in views), purchase
    )
    actual = collect_sorted_rows(
        purchases.purchase_attribution(events),
        "n_touches",
        "source_product",
        "source_ts",
    )
    assert actual == [(3, 3, at(DAY))]


def test_price_history_starts_new_period_when_price_reverts(story):
    events = story(event(0), event(1), event(2, price=2.0), event(2, "cart"), event(3))
    assert collect_sorted_rows(products.price_history(events).drop("product_id")) == [
        (1, 1.0, at(0), at(2), 2),
        (2, 2.0, at(2), at(3), 2),
        (3, 1.0, at(3), None, 1),
    ]


def test_bot_detection_requires_burst_under_one_minute(story):
    events = story(
        *map(event, (0, 30, 60)), *(event(second, user_id=2) for second in (0, 30, 59))
    )
    assert collect_sorted_rows(
        traffic.detect_bots(events, min_burst=3), "user_id", "peak_ts"
    ) == [(2, at(59))]


def test_session_stays_open_across_day_without_events(story):
    events = story(event(10), event(2 * DAY), event(10, user_session="brief"))
    daily_df = traffic.concurrent_sessions(
        events, Period(date(2019, 10, 1), date(2019, 10, 4))
    )
    expected = [(2, 2, at(10)), (1, 1, at(DAY)), (1, 1, at(2 * DAY)), (0, 0, None)]
    assert [row[1:] for row in collect_sorted_rows(daily_df)] == expected


def test_rolling_weekly_count_excludes_user_on_eighth_day(story):
    events = story(event(0), event(6 * DAY, user_id=2), event(7 * DAY, user_id=2))
    actual = collect_sorted_rows(
        users.rolling_active_users(events),
        "event_date",
        "new_users",
        "users_7d",
        "users_28d",
    )
    assert [row[1:] for row in actual] == [(1, 1, 1), (1, 2, 2), (0, 1, 2)]


def test_detects_offset_gaps_within_and_across_bitmap_words(spark):
    bronze_df = make_df(
        spark,
        (event(0, kafka_offset=offset) for offset in (60, 62, 63, 64, 300)),
        BRONZE,
    )
    assert collect_sorted_rows(delivery.offset_gaps(bronze_df)) == [
        (0, 61, 61, 1),
        (0, 65, 299, 235),
    ]


def test_co_viewed_products_avoids_pair_explosion_for_large_session(story):
    """Generating all five billion product pairs for this session would take hours."""
    views = story(event(0)).withColumn(
        "product_id", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    co_viewed_df = affinity.co_viewed_products(views).filter(
        F.col("product_id").isin(3, 100_000)
    )
    assert [
        other
        for *_, other in collect_sorted_rows(
            co_viewed_df, "product_id", "place", "other_product"
        )
    ] == [
        *(1, 2, 4, 5, 6),
        *(1, 2, 3, 4, 5),
    ]
