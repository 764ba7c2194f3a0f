"""Entry points that train and apply each model on the silver events with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.models import (
    anomalies,
    categories,
    elasticity,
    forecast,
    propensity,
    recommendations,
    segments,
    vectors,
)
from clickmill.sources.tables import read_silver


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a session's first two minutes whether it will lead to a purchase."""
    return propensity.predict_session_propensity(read_silver(spark, data_dir))


def user_return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which known users will be active again in the coming week."""
    return propensity.return_propensity(read_silver(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user ten products that they have not interacted with."""
    return recommendations.recommend(read_silver(spark, data_dir))


def user_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their view, cart and purchase activity."""
    return segments.assign_behaviour_segments(read_silver(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily views for the coming week."""
    return forecast.forecast_views(read_silver(spark, data_dir))


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top-level category of uncategorised products from co-occurring products."""
    return categories.predict_categories(read_silver(spark, data_dir))


def product_session_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn product embeddings from sessions, so that substitutes have similar vectors."""
    return vectors.build_product_embeddings(read_silver(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session to detect scrapers and tracking errors."""
    return anomalies.score_sessions(read_silver(spark, data_dir))


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of carts per view for each top-level category."""
    return elasticity.price_elasticity(read_silver(spark, data_dir))
