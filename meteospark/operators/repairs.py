"""Repair data quality issues from earlier loads. Each operator preserves all columns and reports what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import (
    ABSOLUTE_ZERO,
    is_finite_above,
    is_finite,
    kelvin_to_celsius,
)
from meteospark.operators.selection import normalize_input, filter_valid_time
from meteospark.operators.star import to_facts, to_records
from meteospark.scaling.joins import lookup_join
from meteospark.schemas import TEMPERATURE_COLUMNS, WIDE_SCHEMA

# Real air temperatures are always below this value in Celsius and above it in Kelvin.
KELVIN_THRESHOLD = 150.0


def repair_temperatures(wide: DataFrame) -> DataFrame:
    """Convert Kelvin temperatures to Celsius, null out sentinel and non-finite values, and count both fixes per row."""
    repaired = {}
    converted_count = F.lit(0)
    cleared_count = F.lit(0)
    for name in TEMPERATURE_COLUMNS:
        value = F.col(name)
        is_kelvin = is_finite_above(value, KELVIN_THRESHOLD)
        is_valid = is_finite_above(value, ABSOLUTE_ZERO)
        repaired[name] = F.when(is_kelvin, kelvin_to_celsius(value)).when(
            is_valid, value
        )
        converted_count += F.when(is_kelvin, 1).otherwise(0)
        cleared_count += F.when(~is_valid, 1).otherwise(0)
    return wide.withColumns(
        {**repaired, "converted": converted_count, "cleared": cleared_count}
    )


def repair_coordinates(landing: DataFrame, cities: DataFrame) -> DataFrame:
    """Fix rows whose latitude and longitude are swapped relative to their city's, and flag them as ``swapped``."""
    swapped_coords = cities.filter(
        is_finite(F.col("latitude")) & is_finite(F.col("longitude"))
    ).filter("latitude <> longitude")
    swapped_coords = swapped_coords.selectExpr(
        "city_id", "longitude AS mirrored_latitude", "latitude AS mirrored_longitude"
    )
    swapped_flag = "coalesce(latitude = mirrored_latitude AND longitude = mirrored_longitude, false) AS swapped"
    return (
        lookup_join(landing, swapped_coords, "city_id", how="left")
        .selectExpr(*landing.columns, swapped_flag)
        .withColumns(
            {
                "latitude": F.expr("IF(swapped, longitude, latitude)"),
                "longitude": F.expr("IF(swapped, latitude, longitude)"),
            }
        )
    )


def find_missing_facts(
    landing: DataFrame, facts: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Return one fact for each convertible landing reading that is missing from the fact table.

    Both sides are deduplicated before the anti join, so heavily duplicated rows do not cause skew.
    """
    expected_facts = to_facts(to_records(landing, zone)).dropDuplicates(["ingest_seq"])
    return expected_facts.join(
        facts.select("ingest_seq").distinct(), "ingest_seq", "left_anti"
    )


def distinct_readings(wide: DataFrame) -> DataFrame:
    """Keep the last ingested row per city and time, count its ``copies`` and flag conflicting temperatures."""
    keys = ("city_id", "observation_time")
    non_key_columns = ", ".join(name for name in WIDE_SCHEMA.names if name not in keys)
    return (
        filter_valid_time(normalize_input(wide))
        .groupBy(*keys)
        .agg(
            F.expr(f"max_by(struct({non_key_columns}), ingest_seq) AS kept"),
            F.count("*").alias("copies"),
            F.expr("NOT min(temperature) <=> max(temperature) AS conflicting"),
        )
        .select("*", "kept.*")
        .selectExpr(*WIDE_SCHEMA.names, "copies", "conflicting")
    )
