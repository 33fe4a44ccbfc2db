"""Numeric helpers for missing values, rounding and temperature conversion."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
ABSOLUTE_ZERO = -KELVIN_OFFSET

# Doubles at or above this magnitude have no fractional part to round.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite, using comparisons that allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_number(value: Column) -> Column:
    """Check that the value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite_above(value: Column, bound: float) -> Column:
    """Check that the value is finite and strictly above the bound. In Spark, ``>`` alone would also match NaN."""
    return (value > bound) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round half to even using a scaled ``rint``, which is much cheaper per row than decimal arithmetic.

    Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**decimals
    return F.when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, F.rint(value * scale) / scale + 0.0
    ).otherwise(value)


def round_mean(mean: Column) -> Column:
    """Round a mean half-even to 2 decimal places, independently of summation order.

    Floating-point summation error is removed first so that it cannot affect tie-breaking.
    """
    return F.bround(F.round(mean, 10), 2)


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to Celsius, rounded to 2 decimal places."""
    return round_half_even(kelvin - KELVIN_OFFSET)
