"""Numeric expressions for ratings, ratios and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    isnan,
    regexp_extract,
    rint,
    try_divide,
    when,
)

STAR_RATINGS = (1, 2, 3, 4, 5)


def is_star_rating(rating: Column) -> Column:
    """Return true for ratings of 1 to 5 stars."""
    return rating.between(STAR_RATINGS[0], STAR_RATINGS[-1])


def is_low_rating(rating: Column) -> Column:
    """Return true for ratings of 1 or 2 stars."""
    return rating.between(1, 2)


def parse_rating(text: Column) -> Column:
    """Parse a plain decimal and truncate toward zero (``4.0`` and ``4.9`` give 4). Return null for other input."""
    return regexp_extract(text, r"\A(-?\d{1,9})(?:\.\d+)?\z", 1).try_cast("int")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it does not propagate through aggregations."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 to remove floating-point cancellation error."""
    return when(F.abs(value) <= 1e-12, 0.0).otherwise(value)


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products of counts stay exact and cannot overflow."""
    return count.cast("decimal(18,0)")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part, total) * 100


def round_half_even(value: Column, digits: int) -> Column:
    """Round like NumPy and pandas: scale, round half to even, then scale back. Never returns ``-0.0``."""
    scale = float(10**digits)
    return rint(value * scale) / scale + 0.0


def exact_mean(total: Column, count: Column) -> Column:
    """Return the mean of integers as a two-place decimal, rounded half away from zero, or null if ``count`` is 0.

    Integer division determines the last digit, because decimal division would cause double rounding.
    """
    twice_scaled = F.abs(total.cast("decimal(20,0)")) * 200
    hundredths = call_function("div", twice_scaled + count, when(count > 0, count * 2))
    signed_hundredths = when(total < 0, -hundredths).otherwise(hundredths)
    return (signed_hundredths.cast("decimal(14,0)") / 100).cast("decimal(12,2)")
