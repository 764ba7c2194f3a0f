"""Check the models for data leakage. Model accuracy is covered by the query tests."""

import pytest
from pyspark.sql import functions as F

from clickmill.functions.times import REPORTING_MONTH, midnight
from clickmill.models import (
    DEFAULT_CUTOFF,
    anomalies,
    categories,
    forecast,
    propensity,
    vectors,
)
from clickmill.models.recommendations import recommend
from clickmill.schemas import SESSION_KEY, SILVER
from clickmill.sources.tables import read_silver
from tests.support.comparison import assert_same_rows
from tests.support.rows import event, make_df


@pytest.fixture(scope="module")
def events(spark, data_root):
    return read_silver(spark, data_root / "sf0.01")


@pytest.mark.parametrize(
    ("model", "hindsight"),
    [
        (recommend, []),
        (propensity.return_propensity, ["returned"]),
        (forecast.forecast_views, ["actual_views"]),
    ],
)
def test_predictions_ignore_events_after_cutoff(events, model, hindsight):
    history = events.filter(F.col("event_date") < DEFAULT_CUTOFF)
    assert_same_rows(model(events).drop(*hindsight), model(history).drop(*hindsight))


def test_session_propensity_uses_only_early_events(spark, events):
    start = 25 * 86_400
    history = events.filter(F.col("event_ts") < midnight(DEFAULT_CUTOFF))
    abandoned_events = [
        event(start, user_session="leaves"),
        event(start + 120, "cart", user_session="leaves"),
    ]
    converted_events = [
        {**row, "user_session": "buys"}
        for row in [*abandoned_events, event(start + 121, "purchase")]
    ]
    scored = propensity.predict_session_propensity(
        history.union(make_df(spark, abandoned_events + converted_events, SILVER))
    )
    first, second = scored.collect()
    assert (
        first["purchased"] != second["purchased"] and first["score"] == second["score"]
    )


def test_category_predictions_ignore_holdout_labels(events):
    is_holdout = (F.col("product_id") % 5 == 0) & F.col("category_l1").isNotNull()
    masked_events = events.withColumn(
        "category_l1", F.when(is_holdout, "secret").otherwise(F.col("category_l1"))
    )
    masked_predictions = categories.predict_categories(
        masked_events.drop("category_id", "category_code", "category_l2")
    )
    assert_same_rows(
        categories.predict_categories(events).drop("known_l1"),
        masked_predictions.drop("known_l1"),
    )


def test_product_embeddings_require_only_session_sequences(events):
    sequences = events.select(*SESSION_KEY, "event_ts", "event_type", "product_id")
    assert not vectors.build_product_embeddings(sequences).isEmpty()


@pytest.mark.parametrize(
    ("seconds", "trait"),
    [(range(3_000), "repetition"), ([-1_500_000_000, 0], "pace")],
    ids=["stuck client", "wrong clock"],
)
def test_session_with_tracking_error_has_highest_anomaly_score(
    spark, events, seconds, trait
):
    in_period_events = events.filter(REPORTING_MONTH.has_instant(F.col("event_ts")))
    faulty_events = make_df(
        spark, (event(second, user_session="faulty") for second in seconds), SILVER
    )
    top_anomaly = (
        anomalies.score_sessions(in_period_events.union(faulty_events))
        .orderBy(F.desc("anomaly_score"))
        .first()
    )
    assert (top_anomaly["user_session"], top_anomaly["oddest_trait"]) == (
        "faulty",
        trait,
    )
