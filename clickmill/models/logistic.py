"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.models import UNLIMITED_ITERATIONS
from clickmill.session import materialize

_L2_PENALTY = 1e-3


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as an expression over ``features``.

    If either class is missing from the examples, return the Laplace-smoothed positive rate as a constant.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features))
    training_data = materialize(
        examples.select(feature_array.alias("x"), label.cast("int").alias("label"))
    )
    n_total, n_positive = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_total):
        return F.lit((n_positive + 1) / (n_total + 2))
    estimator = LogisticRegression(
        regParam=_L2_PENALTY, tol=1e-5, maxIter=UNLIMITED_ITERATIONS, family="binomial"
    )
    model = estimator.fit(training_data.withColumn("features", array_to_vector("x")))
    weighted_features = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))
