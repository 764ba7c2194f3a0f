"""View, cart and purchase funnel metrics shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.numbers import exact_sum, rounded_quotient

STAGE_COUNTS = ("views", "carts", "purchases")
FUNNEL_TOTALS = (*STAGE_COUNTS, "revenue")


def is_view() -> Column:
    return F.col("event_type") == "view"


def is_cart() -> Column:
    return F.col("event_type") == "cart"


def is_purchase() -> Column:
    return F.col("event_type") == "purchase"


def stage_counts() -> list[Column]:
    """Return aggregate expressions that count the events in each funnel stage."""
    return [
        F.count_if(is_view()).alias("views"),
        F.count_if(is_cart()).alias("carts"),
        F.count_if(is_purchase()).alias("purchases"),
    ]


def revenue() -> Column:
    """Sum purchase prices, returning 0 if there are no purchases."""
    return exact_sum(F.when(is_purchase(), F.col("price"))).alias("revenue")


def funnel_totals() -> list[Column]:
    """Return aggregate expressions that compute stage counts and revenue from events."""
    return [*stage_counts(), revenue()]


def summed_funnel_totals() -> list[Column]:
    """Return aggregate expressions that roll up :func:`funnel_totals` to a coarser grain."""
    counts = [F.sum(name).alias(name) for name in STAGE_COUNTS]
    return [*counts, exact_sum("revenue").alias("revenue")]


def avg_order_value() -> Column:
    """Compute revenue per purchase event. Events have no order ID, so each counts as one order."""
    return rounded_quotient(F.col("revenue"), F.col("purchases")).alias(
        "avg_order_value"
    )


def conversion_rates() -> list[Column]:
    """Compute each stage's count as a percentage of the previous stage's count.

    Users can purchase without a cart event, so a rate may exceed 100.
    """
    views, carts, purchases = map(F.col, STAGE_COUNTS)
    return [
        rounded_quotient(carts * 100, views).alias("view_to_cart_rate"),
        rounded_quotient(purchases * 100, carts).alias("cart_to_purchase_rate"),
    ]
