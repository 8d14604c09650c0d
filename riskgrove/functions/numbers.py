"""Numeric checks and conversions that return null where ANSI mode would raise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    format_string,
    lit,
    rint,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def cast_lossless(value: Column, type_name: str) -> Column:
    """Cast a double to ``int`` or ``double``; return null for non-finite values or lossy casts.

    For any other target type, the value is returned unchanged.
    """
    if type_name == "int":
        int_value = value.try_cast("int")
        return when(int_value == value, int_value)
    return when(is_finite(value), value) if type_name == "double" else value


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals with scale 18, so the result is independent of aggregation order."""
    return F.sum(value.cast("decimal(38, 18)")).cast("double")


def format_three_decimals(value: Column) -> Column:
    """Format a double to three decimal places, rounding its exact binary value.

    Java's ``%.3f`` rounds the shortest decimal representation instead, while ``DecimalFormat``
    patterns are exact except for values smaller than their last decimal place.
    """
    formatted = call_function("format_number", value, lit("0.000"))
    return when(F.abs(value) < 0.001, format_string("%.3f", value)).otherwise(formatted)


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round down to a multiple of ``width``, returning a double."""
    quotient = value / width
    # floor() returns a bigint, and every double beyond 2**52 is already an integer.
    return when(F.abs(quotient) < 2.0**52, floor(quotient)).otherwise(quotient) * width


def count_grid_points_below(
    fraction: Column, num_steps: int, inclusive: bool
) -> Column:
    """Count the points 0, 1/num_steps, ..., 1 below ``fraction``, including ties if ``inclusive``.

    The fraction is compared directly with the nearest point, because floating-point scaling is
    inexact: ``0.29 * 100`` is less than 29.
    """
    nearest = rint(fraction * num_steps)
    is_counted = (
        fraction >= nearest / num_steps if inclusive else fraction > nearest / num_steps
    )
    return nearest.cast("int") + is_counted.cast("int")
