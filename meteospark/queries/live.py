"""Streaming queries. Each replays a stored table in micro-batches, with a restart, and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.queries.ingestion import create_scratch_warehouse
from meteospark.schemas import OBS_DATE
from meteospark.session import new_scratch_path
from meteospark.sources.extracts import read_extract, read_wide
from meteospark.streaming import per_city, per_day
from meteospark.streaming.inbox import replay
from meteospark.streaming.loading import load_stream


def hourly_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses into copies of the stored tables and return the wide table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay(
        read_extract(spark, data_dir, "api_responses"),
        lambda stream: load_stream(stream, warehouse.root),
    )
    return warehouse.read_wide().drop(OBS_DATE)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing rows and return the latest reading for each city."""
    path = new_scratch_path(spark, "latest_conditions")
    replay(
        read_extract(spark, data_dir, "raw_data"),
        lambda stream: per_city.keep_latest_conditions(stream, path),
    )
    return per_city.latest_conditions_table(spark, path).read()


def stream_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return the report metrics for each city."""
    path = new_scratch_path(spark, "city_report")
    dimensions = read_extract(spark, data_dir, "cities"), read_extract(
        spark, data_dir, "weather"
    )
    facts = read_extract(spark, data_dir, "weather_observations")
    replay(facts, lambda stream: per_city.keep_city_report(stream, path, *dimensions))
    return per_city.city_report_table(spark, path).read()


def stream_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wide table and return temperature aggregates by country and hour."""
    path = new_scratch_path(spark, "hourly_trend")
    replay(
        read_wide(spark, data_dir),
        lambda stream: per_day.keep_hourly_trend(stream, path),
    )
    return per_day.hourly_trend_table(spark, path).read().drop(OBS_DATE)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses and return one alert per reading above 40 degrees Celsius."""
    path = new_scratch_path(spark, "spike_alerts")
    replay(
        read_extract(spark, data_dir, "api_responses"),
        lambda stream: per_day.raise_spike_alerts(stream, path),
    )
    return per_day.alerts_table(spark, path).read().drop(OBS_DATE)


def stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts and return the rain episodes for each city."""
    path = new_scratch_path(spark, "rain_episodes")
    replay(
        read_extract(spark, data_dir, "weather_observations"),
        lambda stream: per_day.keep_rain_episodes(stream, path),
    )
    return per_day.episodes_table(spark, path).read().drop(OBS_DATE)
