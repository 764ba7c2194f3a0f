"""Session anomaly detection for scrapers, stuck clients and tracking errors.

Normal sessions are modelled as a multivariate Gaussian over a few features. The anomaly score is the
Mahalanobis distance, which also detects unusual combinations of individually common values, such as
a high event count at a rate normally seen only in short sessions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.analytics.sessions import session_events
from clickmill.functions.funnel import is_view
from clickmill.functions.times import seconds_between
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize

SESSION_FEATURES = ("length", "pace", "repetition", "unviewed_products", "price_spread")

# The 99.9th percentile of the Mahalanobis distance for a five-dimensional Gaussian.
ANOMALY_THRESHOLD = 4.53

# Variance floor that prevents near-constant features from inflating the score.
_MIN_VARIANCE = 0.05


@dataclass(frozen=True)
class _Gaussian:
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, sessions: DataFrame) -> "_Gaussian":
        means = F.array(*(F.avg(feature) for feature in SESSION_FEATURES))
        second_moments = F.array(
            *(
                F.avg(F.col(x) * F.col(y))
                for x in SESSION_FEATURES
                for y in SESSION_FEATURES
            )
        )
        moments = (
            sessions.dropna(subset=SESSION_FEATURES).agg(means, second_moments).first()
        )
        mean, mean_products = (
            np.nan_to_num(np.array(values, dtype=float)) for values in moments
        )
        covariance = mean_products.reshape(len(SESSION_FEATURES), -1) - np.outer(
            mean, mean
        )
        return cls(mean, covariance + _MIN_VARIANCE * np.eye(len(SESSION_FEATURES)))

    def _offsets(self) -> list[Column]:
        return [
            F.coalesce(F.col(feature) - mean, F.lit(0.0))
            for feature, mean in zip(SESSION_FEATURES, self.mean.tolist())
        ]

    def distance(self) -> Column:
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        offsets = self._offsets()
        return F.sqrt(
            sum(
                sum(w * offset for w, offset in zip(row, offsets) if w) ** 2
                for row in whitening
            )
        )

    def oddest_trait(self) -> Column:
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        z_scores = (
            F.struct(
                (F.abs(offset) / stddev).alias("size"), F.lit(feature).alias("trait")
            )
            for feature, offset, stddev in zip(
                SESSION_FEATURES, self._offsets(), stddevs
            )
        )
        return F.greatest(*z_scores)["trait"]


def _build_session_features(events: DataFrame) -> DataFrame:
    sessions = (
        session_events(events)
        .groupBy(*SESSION_KEY, "product_id")
        .agg(
            F.count("*").alias("n_events"),
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
            F.bool_or(is_view()).alias("viewed"),
            (F.log(F.max("price")) - F.log(F.min("price"))).alias("price_spread"),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("n_events").alias("n_events"),
            F.count("*").alias("n_products"),
            seconds_between(F.min("first"), F.max("last")).alias("duration_seconds"),
            F.log1p(F.count_if(~F.col("viewed"))).alias("unviewed_products"),
            F.max("price_spread").alias("price_spread"),
        )
    )
    return sessions.withColumns(
        {
            "length": F.log("n_events"),
            "pace": F.log1p(F.try_divide("duration_seconds", F.col("n_events") - 1)),
            "repetition": F.log(F.col("n_events") / F.col("n_products")),
        }
    )


def score_sessions(events: DataFrame, n_refits: int = 2) -> DataFrame:
    """Return each session's ``anomaly_score``, ``is_unusual`` flag and most anomalous feature (``oddest_trait``).

    Outliers inflate the covariance and mask themselves, so the model is refitted without them.
    """
    sessions = materialize(_build_session_features(events))
    model = _Gaussian.fit(sessions)
    for _ in range(n_refits):
        model = _Gaussian.fit(sessions.filter(model.distance() <= ANOMALY_THRESHOLD))
    return (
        sessions.withColumn("anomaly_score", model.distance())
        .withColumn("is_unusual", F.col("anomaly_score") > ANOMALY_THRESHOLD)
        .withColumn("oddest_trait", model.oddest_trait())
        .drop(*SESSION_FEATURES)
    )
