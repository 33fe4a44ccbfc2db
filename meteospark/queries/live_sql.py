"""DuckDB reference SQL for the final output of the ``live`` streaming queries."""

from __future__ import annotations

from meteospark.queries.ingestion_sql import HOURLY_LOAD
from meteospark.queries.shared_sql import (
    LANDED_RESPONSES,
    OBSERVED_AT,
    HAS_VALID_EPOCH,
    VALID_READINGS,
    HAS_VALID_TIME,
    celsius,
    number,
    records,
    rounded_mean,
)

HOURLY_LOAD_STREAM = HOURLY_LOAD

STREAM_LATEST_CONDITIONS = f"""
    SELECT city_id, ingest_seq, city_name, {OBSERVED_AT} AS observed_at, {celsius("temperature")} AS temperature,
        weather_main AS weather_condition, humidity, wind_speed
    FROM raw_data WHERE city_id IS NOT NULL AND {HAS_VALID_EPOCH} AND isfinite(temperature) AND temperature > 0
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY observation_time DESC, ingest_seq DESC) = 1"""

STREAM_CITY_REPORT = f"""
    SELECT city_name, count(*) AS readings, {rounded_mean("temperature")} AS avg_temperature,
        {rounded_mean("clouds")} AS avg_cloud_coverage, max({number("wind_speed")}) AS max_wind_speed,
        count(DISTINCT observation_time::DATE) FILTER ({number("rain")} > 0) AS rainy_days
    FROM weather_observations JOIN cities USING (city_id) JOIN weather USING (weather_id)
    WHERE city_name IS NOT NULL AND observation_time >= TIMESTAMP '2024-01-01' GROUP BY city_name"""

STREAM_HOURLY_TREND = f"""
    SELECT country, date_trunc('hour', observation_time) AS hour_start, count(*) AS readings,
        avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM {VALID_READINGS} WHERE country IS NOT NULL GROUP BY ALL"""

STREAM_SPIKE_ALERTS = f"""
    WITH landed AS MATERIALIZED {LANDED_RESPONSES}
    SELECT DISTINCT city_id, observation_time, temperature
    FROM {records("landed")} WHERE city_id IS NOT NULL AND {HAS_VALID_TIME} AND temperature > 40"""

STREAM_RAIN_EPISODES = f"""
    WITH rainy AS (
        SELECT *, observation_time >= lag(observation_time) OVER earlier + INTERVAL 3 HOURS AS after_pause
        FROM weather_observations WHERE city_id IS NOT NULL AND {HAS_VALID_TIME} AND isfinite(rain) AND rain > 0
        WINDOW earlier AS (PARTITION BY city_id ORDER BY observation_time)),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY city_id ORDER BY observation_time) AS episode
        FROM rainy)
    SELECT city_id, min(observation_time) AS started_at, max(observation_time) AS ended_at, count(*) AS readings,
        max(rain) AS peak_rain
    FROM numbered GROUP BY city_id, episode"""
