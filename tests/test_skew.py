"""Test that the code paths for hot keys and oversized sessions do not change query results."""

import random

import pytest

from clickmill.menu import get_all_queries
from clickmill.scaling import pairs
from tests.support.ahead import prefetch_results
from tests.support.awkward import write_edge_case_dataset
from tests.support.rows import write_dataset, event
from tests.support.thresholds import tiny_thresholds
from tests.support.verdicts import assert_correct_result

LARGE_GROUP_QUERIES = ["frequent_basket_sets", "co_viewed_products"]
HOT_KEY_QUERIES = [
    "product_browse_communities",
    "product_browse_rank",
    "abandoned_carts",
    "csv_scan",
    "daily_metrics_without_bots",
    "duplicate_event_groups",
    "inactivity_visits",
    "linked_user_groups",
    "ordered_session_funnel",
    "product_price_history",
    "product_recommendations",
    "product_session_vectors",
    "purchase_attribution",
    "purchase_chain_probability",
    "sample_export_by_user",
    "silver_rejects_quarantine",
    "stream_price_check",
    "suspect_bot_users",
    "user_order_audit",
]
CASES = [
    *((name, "giants") for name in LARGE_GROUP_QUERIES),
    *((name, "awkward") for name in HOT_KEY_QUERIES),
]
CASES += [
    (name, "stuck clock")
    for name in (
        "abandoned_carts",
        "purchase_attribution",
        "purchase_chain_probability",
    )
]


@pytest.fixture(scope="module", autouse=True)
def as_if_huge(spark):
    with tiny_thresholds(spark):
        yield


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    rng = random.Random(5)
    skewed_session_events = [
        event(0, event_type, user_session=f"s{session}", product_id=product)
        for session, size in enumerate([40, 35, 30, 20, 9, 7, 5, 4, *[3, 2, 1] * 10])
        for product in rng.sample(range(50), size)
        for event_type in ("view", "cart")
    ]
    tied_timestamp_events = [
        event(
            rng.choice([50, 50, rng.randrange(100)]),
            event_type,
            user_session=f"s{session}",
            product_id=product,
        )
        for session in range(12)
        for product in range(8)
        for event_type in rng.sample(["view", "cart", "purchase"], rng.randint(1, 2))
    ]
    return {
        "stuck clock": write_dataset(
            tmp_path_factory.mktemp("stuck"), silver_events=tied_timestamp_events
        ),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=4),
        "giants": write_dataset(
            tmp_path_factory.mktemp("giants"), silver_events=skewed_session_events
        ),
    }


@pytest.fixture(scope="module")
def result(request, spark, folders):
    yield from prefetch_results(
        request,
        lambda name, data: get_all_queries()[name](spark, folders[data]).toArrow(),
    )


@pytest.mark.parametrize(("name", "data"), CASES)
def test_skew_handling_preserves_query_results(result, folders, name, data):
    assert_correct_result(name, result(name, data), folders[data])


@pytest.mark.parametrize(("n_giants", "unrolled_words"), [(150, 16), (70, 1), (3, 16)])
def test_co_viewed_products_are_correct_for_any_oversized_session_count(
    spark, tmp_path, monkeypatch, n_giants, unrolled_words
):
    rng = random.Random(6)
    views = [
        event(0, user_session=f"s{session}", product_id=product)
        for session in range(150)
        for product in rng.sample(range(rng.choice([12, 90])), rng.randint(4, 12))
    ]
    monkeypatch.setattr(pairs, "cheapest_giant_count", lambda *_: n_giants)
    monkeypatch.setattr(pairs, "_UNROLLED_WORDS", unrolled_words)
    data_dir = write_dataset(tmp_path, silver_events=views)
    assert_correct_result(
        "co_viewed_products",
        get_all_queries()["co_viewed_products"](spark, data_dir).toArrow(),
        data_dir,
    )


def test_excludes_all_scraper_sessions_from_pair_expansion(spark):
    members = (
        spark.range(100 * 4_000)
        .selectExpr("id % 100 AS session", "id div 100 AS item")
        .filter("hash(id) > 0")
    )
    assert (
        pairs.cheapest_giant_count(
            members,
            pairs.find_oversized_sets(members, ["session"]),
            ["session"],
            "item",
        )
        == 100
    )
