"""String and number formatting for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One required decimal place, plus enough optional ones for the smallest double.
_PLAIN_DECIMAL = "0.0" + "#" * 339


def sentence(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, returning null if any part is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, using locale-independent Unicode rules."""
    collated = F.collate(text, "UNICODE")
    return F.concat(
        F.upper(F.substring(collated, 1, 1)), F.lower(F.substr(collated, F.lit(2)))
    ).cast("string")


def decimal_text(value: Column) -> Column:
    """Format the value as its shortest round-trip decimal, with a decimal point and no exponent: 41.0, 23.45."""
    return F.replace(
        F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL)),
        F.lit("∞"),
        F.lit("inf"),
    )


def format_fixed_point(value: Column, decimals: int = 2) -> Column:
    """Format a finite value to exactly ``decimals`` places (1 to 4), rounding its exact binary value half-even.

    For example, 2.675 is stored slightly lower and formats as 2.67. From 2**63 up, digits after the 17th are zeros.
    """
    scale, magnitude = 10**decimals, F.abs(value)
    fraction = magnitude % 1
    # Scaling the fraction directly could round it to a false tie. Its high and low bits each scale exactly.
    low_bits = fraction % 2.0**-26
    scaled_floor = F.floor(fraction * scale)
    midpoint_delta = (
        (fraction - low_bits) * scale - (scaled_floor + 0.5)
    ) + low_bits * scale
    rounded_fraction = scaled_floor + (
        (midpoint_delta > 0) | (midpoint_delta == 0) & (scaled_floor % 2 == 1)
    ).cast("long")
    integer_part = F.when(
        magnitude < 2.0**63,
        (magnitude.cast("long") + (rounded_fraction == scale).cast("long")).cast(
            "string"
        ),
    )
    return F.concat(
        F.when(value < 0, "-").otherwise(""),
        integer_part.otherwise(F.call_function("format_number", magnitude, F.lit("0"))),
        F.lit("."),
        F.lpad((rounded_fraction % scale).cast("string"), decimals, "0"),
    )
