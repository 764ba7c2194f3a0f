"""The rules that a landed row must meet to count as an event. None of them is ever null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.schemas import EVENT_TYPES


def has_required_keys() -> Column:
    return F.col("user_id").isNotNull() & F.col("product_id").isNotNull()


def has_allowed_type(allowed: Sequence[str] = EVENT_TYPES) -> Column:
    """Spelt exactly like one of ``allowed``; case and padding matter."""
    return F.col("event_type").isNotNull() & F.col("event_type").isin(*allowed)


def has_usable_price() -> Column:
    """Finite and above 0. NaN compares above everything, so the upper bound rejects it."""
    price = F.col("price")
    return price.isNotNull() & (price > 0) & (price < float("inf"))


def is_valid() -> Column:
    """All rules at once. An unreadable time is no fault."""
    return has_required_keys() & has_allowed_type() & has_usable_price()


def first_validation_error() -> Column:
    """The name of the first rule that a row breaks; null for a valid row."""
    return (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("product_id").isNull(), "missing_product")
        .when(~has_allowed_type(), "bad_type")
        .when(~has_usable_price(), "bad_price")
    )
