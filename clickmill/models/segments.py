"""Segment users by their view, cart and purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.functions.funnel import STAGE_COUNTS, stage_counts
from clickmill.models import UNLIMITED_ITERATIONS
from clickmill.session import materialize

SEGMENT_FEATURES = (*STAGE_COUNTS, "active_days")


def _standardise_features(users: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed feature, or 0 for a feature with no variance."""
    log_features = [F.log1p(name) for name in SEGMENT_FEATURES]
    moments = users.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_centroids(points: DataFrame, k: int, n_init: int) -> list[list[float]]:
    """Fit weighted k-means and return the lowest-cost run's centroids, from least to most active."""
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return sorted((row["point"] for row in first_rows), key=sum)
    vectors = points.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(k=k, weightCol="users", maxIter=UNLIMITED_ITERATIONS, tol=5e-3)
    models = (kmeans.setSeed(seed).fit(vectors) for seed in range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def assign_behaviour_segments(
    events: DataFrame, k: int = 5, n_init: int = 3
) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, numbered from least to most active.

    Most users share a few feature vectors, so only distinct points are clustered, weighted by user
    count. K-means can converge to a local minimum, so the best of ``n_init`` runs is kept.
    """
    active_days = F.count_distinct("event_date").alias("active_days")
    users = materialize(events.groupBy("user_id").agg(*stage_counts(), active_days))
    scaled_features = _standardise_features(users)
    distinct_features = users.groupBy(*SEGMENT_FEATURES).agg(
        F.count("*").alias("users")
    )
    points = materialize(
        distinct_features.select(F.array(*scaled_features).alias("point"), "users")
    )
    distances = F.array(
        *(
            sum(
                (feature - coord) * (feature - coord)
                for feature, coord in zip(scaled_features, centroid)
            )
            for centroid in _fit_centroids(points, k, n_init)
        )
    ).cast("array<double>")
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return users.withColumn("segment", nearest_index.cast("int"))
