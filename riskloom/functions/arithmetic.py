"""Exact ratio arithmetic that avoids floating-point error in reported metrics."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_cents(amount_col: str) -> Column:
    """Convert an amount to integer cents, which sum several times faster than high-precision decimals."""
    return (F.col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents * F.lit(Decimal("0.01"))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round once, half away from zero. Return null if the denominator is 0 or null.

    The numerator may have up to three decimal places and the denominator must be an integer.
    """
    divisor = F.abs(F.nullif(denominator, F.lit(0))).cast("decimal(20,0)")
    scaled_numerator = F.abs(numerator).cast("decimal(28,3)") * (2 * 10**scale)
    quotient = F.call_function("div", scaled_numerator + divisor, divisor * 2)
    return F.when((numerator < 0) != (denominator < 0), -quotient).otherwise(
        quotient
    ) * F.lit(Decimal(1).scaleb(-scale))


def rounded_mean(value: Column | str, scale: int) -> Column:
    """Return an aggregate expression for the mean of the non-null values, rounded half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def rounded_stddev(value: Column, scale: int) -> Column:
    """Aggregate values with `scale` decimal places into their sample standard deviation, using exact sums."""
    scaled_value = (value * 10**scale).cast("bigint")
    count = F.count(value)
    variance = F.try_divide(
        count * F.sum(scaled_value * scaled_value)
        - F.sum(scaled_value) * F.sum(scaled_value),
        count * (count - 1),
    )
    return F.round(F.sqrt(variance)) / 10**scale


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(part * 100, total, 2)


def share_of(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows matching `condition`, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def saturate(value: Column, half_saturation: Column | float = 1.0) -> Column:
    """Map a value to [0, 1) on a saturation curve that is 0 for non-positive values and 0.5 at `half_saturation`."""
    return F.when(value > 0, 1 - half_saturation / (value + half_saturation)).otherwise(
        0.0
    )


def classify_trend(
    total: Column, count: Column, previous_total: Column, previous_count: Column
) -> Column:
    """Compare two means as exact fractions: IMPROVING, DECLINING, or STABLE if equal or either is missing."""
    current = total.cast("decimal(20,3)") * previous_count.cast("decimal(17,0)")
    previous = previous_total.cast("decimal(20,3)") * count.cast("decimal(17,0)")
    return (
        F.when(current > previous, "IMPROVING")
        .when(current < previous, "DECLINING")
        .otherwise("STABLE")
    )
