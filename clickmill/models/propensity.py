"""Propensity models for session conversion and user retention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.analytics.sessions import session_events
from clickmill.functions.funnel import is_cart, is_purchase, is_view
from clickmill.functions.times import MICROS, midnight
from clickmill.models import DEFAULT_CUTOFF
from clickmill.models.logistic import fit_logistic_regression
from clickmill.scaling.joins import salted_join
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize

# Half-life of the exponential decay applied to active days when predicting return visits.
_HALF_LIFE_DAYS = 7


def _build_early_session_features(
    events: DataFrame, cutoff: date, observation_seconds: int
) -> DataFrame:
    """Build features from each session's first ``observation_seconds``, truncating training sessions at the cutoff."""
    event_rows = session_events(events).select(
        *SESSION_KEY, "event_ts", "event_type", "price"
    )
    session_starts = event_rows.groupBy(*SESSION_KEY).agg(
        F.min("event_ts").alias("start")
    )
    is_train = F.col("start") < midnight(cutoff)
    elapsed_seconds = (F.unix_micros("event_ts") - F.unix_micros("start")) / MICROS
    in_window = elapsed_seconds <= observation_seconds
    return (
        salted_join(event_rows, session_starts, SESSION_KEY)
        .filter(~is_train | (F.col("event_ts") < midnight(cutoff)))
        .groupBy(*SESSION_KEY, is_train.alias("trains"))
        .agg(
            F.count_if(in_window & is_view()).alias("opening_views"),
            F.count_if(in_window & is_cart()).alias("opening_carts"),
            F.bool_or(in_window & is_purchase()).alias("bought_at_once"),
            F.max(F.when(in_window, elapsed_seconds)).alias("active_seconds"),
            F.max(F.when(in_window, F.log1p("price"))).alias("price_level"),
            F.bool_or(is_purchase()).alias("purchased"),
        )
    )


def predict_session_propensity(
    events: DataFrame, cutoff: date = DEFAULT_CUTOFF, observation_seconds: int = 120
) -> DataFrame:
    """Predict the purchase probability of sessions starting on or after ``cutoff``.

    Features cover the session's first ``observation_seconds`` and the user's conversion history in the
    training set. Sessions that convert within the observation window need no prediction and are excluded.
    """
    sessions = materialize(
        _build_early_session_features(events, cutoff, observation_seconds)
    )
    is_train = F.col("trains")
    purchased = F.col("purchased")
    user_history = sessions.groupBy("user_id").agg(
        F.count_if(is_train & purchased).alias("bought"),
        F.count_if(is_train & ~purchased).alias("left"),
    )
    # Exclude a training session's own outcome from the user's history to prevent target leakage.
    n_converted = F.col("bought") - (is_train & purchased).cast("int")
    n_unconverted = F.col("left") - (is_train & ~purchased).cast("int")
    features = [
        F.signum("opening_carts"),
        F.log1p("opening_carts"),
        F.log1p("opening_views"),
        F.col("active_seconds"),
        F.col("price_level"),
        F.log((n_converted + 1) / (n_unconverted + 5)),
    ]
    eligible_sessions = salted_join(
        sessions.filter(~F.col("bought_at_once")), user_history, ["user_id"]
    )
    score = fit_logistic_regression(
        eligible_sessions.filter(is_train), features, purchased
    ).alias("score")
    return eligible_sessions.filter(~is_train).select(
        *SESSION_KEY, "opening_carts", "purchased", score
    )


def _build_user_history_features(
    user_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate each user's activity before ``cutoff`` and label whether they ``returned`` within the horizon."""
    age_days = F.datediff(F.lit(cutoff), "event_date")
    is_before_cutoff = age_days > 0
    return (
        user_days.groupBy("user_id")
        .agg(
            F.count_if(is_before_cutoff).alias("active_days"),
            F.min(F.when(is_before_cutoff, age_days)).alias("idle_days"),
            F.sum(
                F.when(is_before_cutoff, F.pow(0.5, age_days / _HALF_LIFE_DAYS))
            ).alias("recent_days"),
            F.sum(F.when(is_before_cutoff, F.col("n_events"))).alias("n_events"),
            F.count_if(is_before_cutoff & F.col("bought")).alias("buying_days"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(F.col("active_days") > 0)
    )


def return_propensity(
    events: DataFrame, cutoff: date = DEFAULT_CUTOFF, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` returns within ``horizon_days``.

    The model is trained with the cutoff shifted back by one horizon, so its labels are fully observed.
    """
    user_days = materialize(
        events.filter(F.col("event_date") < cutoff + timedelta(horizon_days))
        .groupBy("user_id", "event_date")
        .agg(F.count("*").alias("n_events"), F.bool_or(is_purchase()).alias("bought"))
    )
    feature_names = (
        "active_days",
        "idle_days",
        "recent_days",
        "n_events",
        "buying_days",
    )
    training_data = _build_user_history_features(
        user_days, cutoff - timedelta(horizon_days), horizon_days
    )
    score = fit_logistic_regression(
        training_data, [F.log1p(name) for name in feature_names], F.col("returned")
    )
    scoring_data = _build_user_history_features(user_days, cutoff, horizon_days)
    return scoring_data.select(
        "user_id", "active_days", "returned", score.alias("score")
    )
