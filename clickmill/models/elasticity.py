"""Own-price elasticity of the add-to-cart rate (carts per view)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.funnel import is_cart, is_view
from clickmill.operators.metrics import filter_categorised
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.quantiles import exact_percentiles
from clickmill.session import snapshot

_PRODUCT_KEY = ["category_l1", "product_id"]
_TOLERANCE = 1e-9


def _aggregate_price_points(events: DataFrame) -> DataFrame:
    """Count views and carts per non-outlier price, for products with multiple prices and at least one cart event."""
    median_prices = exact_percentiles(
        events, ["product_id"], "price", {"usual_price": 50}
    )
    price_points = (
        filter_categorised(events)
        .groupBy(*_PRODUCT_KEY, "price")
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_cart()).alias("carts"))
    )
    price = F.col("price")
    median_price = F.col("usual_price")
    product_window = Window.partitionBy(*_PRODUCT_KEY)
    return (
        price_points.join(median_prices, "product_id")
        .filter(
            (F.col("views") > 0) & price.between(median_price / 2, median_price * 2)
        )
        .withColumn(
            "counts",
            (F.count("*").over(product_window) > 1)
            & (F.sum("carts").over(product_window) > 0),
        )
        .filter("counts")
        .select(
            *_PRODUCT_KEY, "views", "carts", F.log(price / median_price).alias("markup")
        )
    )


def _newton_step(price_points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply one Newton step to each category's ``elasticity``, using bisection if the step leaves the bracket."""
    markup = F.col("markup")
    elasticity = F.col("elasticity")
    exponent = elasticity * markup - F.max(elasticity * markup).over(
        Window.partitionBy(*_PRODUCT_KEY)
    )
    mean, second_moment = (
        F.sum(F.col("weight") * markup**power) / F.sum("weight") for power in (1, 2)
    )
    derivatives = (
        lookup_join(price_points, estimates.drop("step"), ["category_l1"])
        .withColumn("weight", F.col("views") * F.exp(exponent))
        .groupBy(*_PRODUCT_KEY, "elasticity", "low", "high")
        .agg(
            (F.sum(F.col("carts") * markup) - F.sum("carts") * mean).alias("slope"),
            (F.sum("carts") * (second_moment - mean * mean)).alias("bend"),
        )
        .groupBy("category_l1", "elasticity", "low", "high")
        .agg(
            (F.sum("slope") - elasticity).alias("slope"),
            (F.sum("bend") + 1).alias("bend"),
        )
    )
    # The slope decreases by at least 1 per unit, so the optimum lies between elasticity and elasticity + slope.
    low = F.greatest("low", F.least(elasticity, elasticity + F.col("slope")))
    high = F.least("high", F.greatest(elasticity, elasticity + F.col("slope")))
    newton_estimate = elasticity + F.col("slope") / F.col("bend")
    next_estimate = F.when(
        newton_estimate.between(low, high), newton_estimate
    ).otherwise((low + high) / 2)
    return derivatives.select(
        "category_l1", next_estimate, low, high, F.abs(next_estimate - elasticity)
    ).toDF(*estimates.columns)


def price_elasticity(events: DataFrame) -> DataFrame:
    """Estimate elasticity per top-level category, with carts per view proportional to ``price ** elasticity``.

    Only within-product price variation is used, so differences between products do not confound the estimate.
    Prices above twice or below half the product's median are dropped as errors. A standard normal prior shrinks
    sparse categories towards 0. ``cart_factor`` is the multiplier on carts per view for a 10% price cut.
    """
    price_points = snapshot(_aggregate_price_points(events))
    category_counts = price_points.groupBy("category_l1").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.sum("carts").alias("n_carts"),
    )
    initial_state = {
        "elasticity": 0.0,
        "low": float("-inf"),
        "high": float("inf"),
        "step": 1.0,
    }
    estimates = category_counts.select(
        "category_l1",
        *(F.lit(value).alias(name) for name, value in initial_state.items())
    )
    while not estimates.filter(F.col("step") > _TOLERANCE).isEmpty():
        estimates = snapshot(_newton_step(price_points, estimates))
    elasticities = category_counts.join(
        estimates.select("category_l1", "elasticity"), "category_l1"
    )
    return elasticities.withColumn("cart_factor", F.pow(0.9, "elasticity"))
