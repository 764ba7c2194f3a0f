"""Strict numeric parsing and monetary arithmetic without floating-point drift."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_INTEGER = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_NUMBER = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"

# Whole-cent amounts below this limit are summed as integers, which is much faster than as decimals.
_FAST_PATH_MAX_AMOUNT = 1e6

# _AMOUNT preserves every digit of any double from 0.1 up to 1e15, beyond which doubles lack cent precision.
_AMOUNT = "decimal(32,17)"
_TOTAL = "decimal(37,17)"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with optional sign and padding; null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_price(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point, exponent and padding; null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)


def exact_sum(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts with exact decimal precision and return a double, or 0 if there are none.

    Floating-point sums depend on row order, so equal revenues could rank differently between runs.
    Only values that do not fit the decimal type (1e15 or larger, more than 17 decimal places,
    infinite or NaN) are summed as doubles. The job fails if the exact total overflows.
    """
    value = F.col(amount) if isinstance(amount, str) else amount
    cents = F.rint(value * 100)
    is_fast_path = (F.abs(value) < _FAST_PATH_MAX_AMOUNT) & (cents / 100 == value)
    decimal = F.when(~is_fast_path, value.try_cast(_AMOUNT))
    fits_decimal = decimal.cast("double").eqNullSafe(value)

    def sum_if(condition: Column, column: Column) -> Column:
        total = F.sum(F.when(condition, column))
        return F.coalesce(total if over is None else total.over(over), F.lit(0))

    cents_sum = sum_if(is_fast_path, cents.cast("long"))
    decimal_sum = sum_if(fits_decimal, decimal)
    exact_total = F.when(
        (decimal_sum == 0) & (F.abs(cents_sum) < 2**53), cents_sum / 100
    ).otherwise(
        (cents_sum.cast("decimal(19,0)") / 100 + decimal_sum.cast(_TOTAL)).cast(
            "double"
        )
    )
    return exact_total + sum_if(~is_fast_path & ~fits_decimal, value)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of two non-negative numbers."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_quotient(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded half up to two decimal places, or null if ``count`` is 0.

    The division is exact, so 2.01 / 2 gives 1.01 although the nearest double lies below 1.005.
    """
    divisor = F.nullif(count, F.lit(0))
    hundredths = floor_div(
        F.abs(amount).try_cast("decimal(31,15)") * 200 + divisor, divisor * 2
    )
    return F.coalesce(F.signum(amount) * hundredths / 100, F.round(amount / divisor, 2))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` unrounded, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100
