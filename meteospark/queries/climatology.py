"""Periodic summaries, time series and spatial analyses of historical observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import (
    clipping,
    coverage,
    distributions,
    extremes,
    regions,
    series,
    summaries,
)
from meteospark.plans import maintenance
from meteospark.schemas import OBS_DATE
from meteospark.session import new_scratch_path
from meteospark.sources.extracts import read_extract, read_wide


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily weather summary per city and return the stored rows."""
    table = maintenance.update_daily_summary(
        read_wide(spark, data_dir), new_scratch_path(spark, "daily_summary")
    )
    return table.read().drop(OBS_DATE)


def monthly_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate key metrics by country and month, with subtotals and a grand total."""
    return summaries.monthly_country_rollup(read_wide(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct cities and readings per day, per month and overall."""
    table = maintenance.update_daily_coverage(
        read_wide(spark, data_dir), new_scratch_path(spark, "daily_coverage")
    )
    return coverage.coverage_by_period(table.read())


def daily_hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest cities per country and day."""
    return extremes.daily_hottest_cities(read_wide(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency and speed per city and compass sector."""
    return summaries.wind_rose(read_wide(spark, data_dir))


def solar_day_night_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daytime and nighttime temperatures based on each city's sunrise and sunset."""
    return summaries.solar_day_night_temperature(
        read_extract(spark, data_dir, "raw_data")
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature and humidity per city and local hour."""
    return summaries.local_hour_profile(read_extract(spark, data_dir, "raw_data"))


def clipped_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per city after removing outliers by iterative sigma clipping."""
    return clipping.clipped_avg_temperature(read_wide(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that deviate strongly from the median temperature for their city and hour of day."""
    return distributions.hourly_anomalies(read_wide(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours between a city's consecutive readings."""
    return series.reading_gaps(read_wide(spark, data_dir))


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sudden temperature changes between a city's consecutive readings."""
    return series.temperature_jumps(read_wide(spark, data_dir))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's readings to an hourly grid."""
    return series.hourly_grid(read_wide(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the mean, minimum and maximum temperature over a trailing 24-hour window."""
    return series.rolling_temperature(read_wide(spark, data_dir))


def daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rainfall per city and day without double-counting overlapping intervals."""
    return series.daily_rainfall(read_wide(spark, data_dir))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive rainy days per city."""
    return series.rain_spells(read_wide(spark, data_dir))


def nearby_city_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby cities whose IDs may refer to the same area."""
    return regions.nearby_city_groups(read_extract(spark, data_dir, "cities"))


def heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings above 40 degrees Celsius into events spanning neighbouring cities and consecutive days."""
    return regions.heat_events(
        read_wide(spark, data_dir), read_extract(spark, data_dir, "cities")
    )


def neighbour_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's temperature bias relative to its nearest neighbours."""
    return regions.neighbour_bias(
        read_wide(spark, data_dir), read_extract(spark, data_dir, "cities")
    )
