"""Presentation outputs: sorted results, current conditions, condition cards and report headlines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import (
    is_finite_above,
    finite_or_null,
    kelvin_to_celsius,
    round_half_even,
)
from meteospark.functions.text import capitalize, decimal_text, sentence
from meteospark.functions.times import epoch_to_time
from meteospark.operators.payloads import raw_value_sql, with_typed_values
from meteospark.operators.selection import filter_valid_epoch
from meteospark.schemas import TEMPERATURE_COLUMNS

ICON_BASE_URL = "https://icons.example/"

# The measures by which results are ranked.
RANKING_MEASURES = ("count", "max_wind_speed", "avg_cloud_coverage")

# Format strings for the report's headlines.
HEADLINES = {
    "distinct_conditions": "The number of distinct weather conditions observed is **%s**",
    "hottest_observation": "The city with the highest temperature is **%s** with a temperature of **%s** °C.",
    "windiest_observation": "The city with the strongest wind is **%s** with a wind speed of **%s** m/s.",
}

# Maps each output column of the current conditions to its source landing column.
_CURRENT_CONDITIONS = {
    "city": "city_name",
    "temperature": "temperature",
    "weather_condition": "weather_main",
    "description": "weather_description",
    "wind_speed": "wind_speed",
    "humidity": "humidity",
    "high": "temp_max",
    "low": "temp_min",
    "icon": "weather_icon",
}


def sort_for_display(df: DataFrame) -> DataFrame:
    """Sort by any ranking measures (descending, nulls last), then by all columns in ascending order."""
    return df.orderBy(
        *(F.desc_nulls_last(name) for name in df.columns if name in RANKING_MEASURES),
        *df.columns,
    )


def current_conditions(responses: DataFrame) -> DataFrame:
    """Return the conditions from each request's latest response, with temperatures in Celsius.

    A failed or incomplete response yields no row; there is no fallback to defaults or older responses. Map-side
    aggregation shuffles only the latest body per request, and only that body is parsed.
    """
    latest = _newest(responses, "request_id", "ingest_seq", "status", "body")
    columns = _CURRENT_CONDITIONS.values()
    is_complete = " AND ".join(map(_is_present, columns))
    values = {
        name: F.col(f"typed.{column}") for name, column in _CURRENT_CONDITIONS.items()
    }
    values |= {
        name: kelvin_to_celsius(values[name]) for name in ("temperature", "high", "low")
    }
    return (
        with_typed_values(latest, columns)
        .filter(is_complete)
        .withColumns(values)
        .select("request_id", *values)
    )


def latest_conditions(landing: DataFrame) -> DataFrame:
    """Return each city's latest valid reading by event time, even with late data. Supports batch and streaming."""
    valid_readings = filter_valid_epoch(landing).filter(
        F.col("city_id").isNotNull() & is_finite_above(F.col("temperature"), 0)
    )
    columns = (
        "ingest_seq",
        "city_name",
        "observation_time",
        "temperature",
        "weather_main",
        "humidity",
        "wind_speed",
    )
    return _newest(
        valid_readings, "city_id", "struct(observation_time, ingest_seq)", *columns
    ).select(
        "city_id",
        "ingest_seq",
        "city_name",
        epoch_to_time(F.col("observation_time")).alias("observed_at"),
        kelvin_to_celsius(F.col("temperature")).alias("temperature"),
        F.col("weather_main").alias("weather_condition"),
        "humidity",
        "wind_speed",
    )


def condition_cards(
    landing: DataFrame, icon_base_url: str = ICON_BASE_URL
) -> DataFrame:
    """Format each city's card from its last ingested response. A field is null if any of its inputs is missing."""
    card_columns = (
        "weather_description",
        "weather_icon",
        "temperature",
        "temp_min",
        "temp_max",
        "humidity",
        "wind_speed",
    )
    latest = _newest(
        landing.filter("city_id IS NOT NULL"), "city_id", "ingest_seq", *card_columns
    )
    temperature, high, low = map(_celsius_text, ("temperature", "temp_max", "temp_min"))
    wind_speed = decimal_text(round_half_even(finite_or_null(F.col("wind_speed"))))
    return latest.select(
        "city_id",
        capitalize(F.col("weather_description")).alias("description_text"),
        sentence(temperature, " °C").alias("temperature_text"),
        sentence("High: ", high, "°C | Low: ", low, "°C").alias("range_text"),
        sentence(F.col("humidity"), "%").alias("humidity_text"),
        sentence(wind_speed, " m/s").alias("wind_text"),
        sentence(icon_base_url, F.col("weather_icon"), ".png").alias("icon_url"),
    )


def headlines(
    distinct_conditions: DataFrame, hottest: DataFrame, windiest: DataFrame
) -> DataFrame:
    """Format the report's three single-value results as Markdown sentences; an empty result yields no sentence."""
    city = F.coalesce("city_name", F.lit("None"))
    results = {
        "distinct_conditions": (distinct_conditions, [F.col("condition_count")]),
        "hottest_observation": (hottest, [city, decimal_text(F.col("temperature"))]),
        "windiest_observation": (windiest, [city, decimal_text(F.col("wind_speed"))]),
    }
    sentences = (
        df.select(
            F.lit(name).alias("analysis"),
            F.format_string(HEADLINES[name], *values).alias("sentence"),
        )
        for name, (df, values) in results.items()
    )
    return reduce(DataFrame.unionByName, sentences)


def _is_present(column: str) -> str:
    """Build a SQL predicate for field presence. An explicit JSON null counts as present, except for temperatures."""
    has_value = f"typed.{column} IS NOT NULL"
    return (
        has_value
        if column in TEMPERATURE_COLUMNS
        else f"({has_value} OR is_variant_null({raw_value_sql(column)}))"
    )


def _newest(df: DataFrame, key: str, order_by: str, *columns: str) -> DataFrame:
    latest_record = F.expr(
        f"max_by(struct({', '.join(columns)}), {order_by}) AS newest"
    )
    return df.groupBy(key).agg(latest_record).select(key, "newest.*")


def _celsius_text(column: str) -> Column:
    return decimal_text(kelvin_to_celsius(finite_or_null(F.col(column))))
