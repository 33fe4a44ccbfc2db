"""Extreme readings: temperature spikes and the hottest and windiest observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.numbers import is_number
from meteospark.operators.selection import filter_valid_readings
from meteospark.session import materialize

# A temperature strictly above this many °C is a spike.
SPIKE_THRESHOLD = 40.0


def is_spike(threshold: float = SPIKE_THRESHOLD) -> Column:
    """Return a predicate for temperatures strictly above the threshold, excluding NaN."""
    return (F.col("temperature") > threshold) & ~F.isnan("temperature")


def temperature_spikes(
    wide: DataFrame, threshold: float = SPIKE_THRESHOLD
) -> DataFrame:
    """Return every reading above the threshold, including duplicates."""
    return wide.filter(is_spike(threshold)).select(
        "city_name", "observation_time", "temperature"
    )


def hottest_observation(wide: DataFrame) -> DataFrame:
    """Return the highest temperature and its city, breaking ties by earliest ingestion."""
    return _get_max_reading(wide, "temperature")


def windiest_observation(wide: DataFrame) -> DataFrame:
    """Return the highest wind speed and its city, breaking ties by earliest ingestion."""
    return _get_max_reading(wide, "wind_speed")


def materialize_extremes(wide: DataFrame) -> DataFrame:
    """Materialize the hottest and windiest readings so that both analyses share one scan."""
    reading = F.struct("ingest_seq", "city_name", "temperature", "wind_speed")
    measures = F.col("temperature"), F.col("wind_speed")
    max_readings = (
        F.min_by(reading, F.when(is_number(measure), F.struct(-measure, "ingest_seq")))
        for measure in measures
    )
    return materialize(
        wide.agg(F.array(*max_readings).alias("records")).select(F.inline("records"))
    )


def materialize_extremes_and_spikes(
    wide: DataFrame, max_temperature: float | None, max_wind_speed: float | None
) -> DataFrame:
    """Materialize the spikes and the rows matching either maximum so that all three analyses share one scan."""
    is_max = (F.col("temperature") == F.lit(max_temperature)) | (
        F.col("wind_speed") == F.lit(max_wind_speed)
    )
    extremes = wide.filter((F.col("temperature") > SPIKE_THRESHOLD) | is_max)
    return materialize(
        extremes.select(
            "ingest_seq", "city_name", "observation_time", "temperature", "wind_speed"
        )
    )


def daily_hottest_cities(wide: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` hottest cities per country and day, each with its peak reading.

    Spark applies the rank limit within each task before the shuffle, so a large country does not cause skew.
    """
    peak_sql = "min_by(struct(city_name, observation_time, temperature, ingest_seq), struct(-temperature, ingest_seq))"
    rank_window = Window.partitionBy("country", "day").orderBy(
        F.desc("temperature"), "ingest_seq"
    )
    return (
        filter_valid_readings(wide)
        .filter("country IS NOT NULL")
        .groupBy("country", F.expr("date(observation_time) AS day"), "city_id")
        .agg(F.expr(f"{peak_sql} AS peak"))
        .select("country", "day", "city_id", "peak.*")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "country",
            "day",
            "place",
            "city_id",
            "city_name",
            "observation_time",
            "temperature",
        )
    )


def _get_max_reading(wide: DataFrame, measure: str) -> DataFrame:
    valid_readings = wide.filter(is_number(F.col(measure)))
    return (
        valid_readings.orderBy(F.desc(measure), "ingest_seq")
        .limit(1)
        .select("city_name", measure)
    )
