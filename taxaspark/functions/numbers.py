"""Column functions for numeric parsing and deterministic rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_NOISE_DECIMALS = 6


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinity, null for null. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign, exponent and surrounding spaces. Overflow returns infinity.

    Spark's cast alone would also accept ``NaN``, ``inf``, ``2d`` and hexadecimal. Negative zero is normalized to zero.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double") + 0.0)


def lenient_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid or not finite."""
    return nullif(nullif(parse_decimal(text), lit(math.inf)), lit(-math.inf))


def lenient_long(text: Column) -> Column:
    """Parse a string as a long, returning null for non-integers. ``12``, ``12.0`` and ``1.2e1`` all parse to 12."""
    parsed = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(38,18)"))
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("long")).when(
        parsed % 1 == 0, parsed.try_cast("long")
    )


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round to six decimal places, then to ``decimals`` places using half-even rounding.

    The first step removes floating-point summation error, so the result does not depend on partitioning.
    """
    millionths = rint(value * 10.0**_NOISE_DECIMALS)
    return (
        rint(millionths / 10.0 ** (_NOISE_DECIMALS - decimals)) / 10.0**decimals + 0.0
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded to two decimal places, or 0 if ``denominator`` is 0."""
    return coalesce(
        round_half_even(try_divide(numerator * 100.0, denominator)), lit(0.0)
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def total(counts: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no rows."""
    return coalesce(F.sum(counts), lit(0))
