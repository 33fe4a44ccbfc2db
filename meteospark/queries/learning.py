"""Machine learning queries that fit models to historical observations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meteospark.models import climate, conditions, forecasts
from meteospark.sources.extracts import read_extract, read_wide

# The models are trained only on observations before these dates.
FORECAST_CUTOFF = date(2024, 1, 21)
CONDITION_CUTOFF = date(2024, 1, 26)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cities into four climate clusters."""
    return climate.cluster_cities_by_climate(read_wide(spark, data_dir))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sinusoid to each city's daily temperature cycle."""
    return climate.fit_daily_cycle(read_wide(spark, data_dir))


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's temperature six hours ahead and return predictions with actuals."""
    return forecasts.forecast_temperature(read_wide(spark, data_dir), FORECAST_CUTOFF)


def forecast_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's rain probability three hours ahead and return predictions with actuals."""
    return forecasts.forecast_rain(read_wide(spark, data_dir), FORECAST_CUTOFF)


def infer_missing_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weather condition for every fact outside the training set."""
    facts = read_extract(spark, data_dir, "weather_observations")
    dim_weather = read_extract(spark, data_dir, "weather")
    return conditions.infer_conditions(facts, dim_weather, CONDITION_CUTOFF)
