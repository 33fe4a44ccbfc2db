"""DuckDB reference SQL for the ``dashboard`` queries."""

from __future__ import annotations

from meteospark.queries.shared_sql import (
    PARSED_RESPONSES,
    celsius,
    field,
    kind,
    latest,
    number,
    rounded,
    rounded_mean,
)

_ROWS_WITH_CITY_NAME = "(SELECT * FROM wide_observations WHERE city_name IS NOT NULL)"

CONDITION_DISTRIBUTION = f"""
    SELECT weather_condition, count(*) AS count, {rounded("100 * count(*) / sum(count(*)) OVER ()", 1)} AS share_pct
    FROM wide_observations WHERE weather_condition IS NOT NULL GROUP BY weather_condition"""

TEMPERATURE_SERIES = f"""
    SELECT row_number() OVER (ORDER BY observation_time NULLS LAST, ingest_seq) AS position,
        observation_time, {number("temperature")} AS temperature
    FROM wide_observations"""

TEMPERATURE_TREND = """
    SELECT observation_time, count(*) AS readings, avg(temperature) AS mean_temperature,
        mean_temperature - 1.96 * stddev_samp(temperature) / sqrt(readings) AS band_low,
        mean_temperature + 1.96 * stddev_samp(temperature) / sqrt(readings) AS band_high
    FROM wide_observations WHERE observation_time IS NOT NULL AND NOT isnan(temperature) GROUP BY observation_time"""

METRICS_MATRIX = " UNION ALL ".join(
    f"SELECT 'avg_{name}' AS metric, city_name, {rounded_mean(name)} AS value FROM {_ROWS_WITH_CITY_NAME} GROUP BY city_name"
    for name in ("temperature", "humidity", "wind_speed")
)

_READINGS_WITH_FENCES = f"""(
    WITH measured AS (SELECT * FROM {_ROWS_WITH_CITY_NAME} WHERE NOT isnan(temperature)),
    boxes AS (
        SELECT city_name, quantile_cont(temperature, 0.25) AS q1, median(temperature) AS median,
            quantile_cont(temperature, 0.75) AS q3
        FROM measured GROUP BY city_name)
    SELECT *, CASE WHEN temperature < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN temperature > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM measured JOIN boxes USING (city_name))"""

TEMPERATURE_BOX_STATS = f"""
    SELECT city_name, count(*) AS readings, q1, median, q3,
        least(q1, min(temperature) FILTER (side IS NULL)) AS whisker_low,
        greatest(q3, max(temperature) FILTER (side IS NULL)) AS whisker_high,
        count(side) AS outliers
    FROM {_READINGS_WITH_FENCES} GROUP BY city_name, q1, median, q3"""

TEMPERATURE_OUTLIERS = f"""
    SELECT ingest_seq, city_name, observation_time, temperature, side FROM {_READINGS_WITH_FENCES} WHERE side IS NOT NULL"""


def _unpivot_measures(chart: str, label_expr: str, sql: str, *measures: str) -> str:
    return f"""
        SELECT '{chart}', {label_expr}, unnest({list(measures)}), unnest([{", ".join(measures)}]::DOUBLE[]) FROM ({sql})"""


_PRECISE_TIME = "strftime(observation_time, '%Y-%m-%d %H:%M:%S.%f')"
_TREND_MEASURES = ("readings", "mean_temperature", "band_low", "band_high")
_BOX_MEASURES = (
    "readings",
    "q1",
    "median",
    "q3",
    "whisker_low",
    "whisker_high",
    "outliers",
)

CHART_DATASETS = f"""
    SELECT 'metrics_matrix' AS chart, city_name AS label, metric AS measure, value FROM ({METRICS_MATRIX})
    UNION ALL SELECT metric, city_name, metric, value FROM ({METRICS_MATRIX}) WHERE metric = 'avg_temperature'
    UNION ALL SELECT 'max_wind_per_city', city_name, 'max_wind_speed', max({number("wind_speed")})
        FROM {_ROWS_WITH_CITY_NAME} GROUP BY city_name
    UNION ALL {_unpivot_measures("condition_distribution", "weather_condition", CONDITION_DISTRIBUTION, "count", "share_pct")}
    UNION ALL {_unpivot_measures("temperature_trend", _PRECISE_TIME, TEMPERATURE_TREND, *_TREND_MEASURES)}
    UNION ALL {_unpivot_measures("temperature_box_stats", "city_name", TEMPERATURE_BOX_STATS, *_BOX_MEASURES)}"""

CHART_LABELS = f"""
    SELECT *, printf(if(measure = 'share_pct', '%.1f%%', '%.2f'), value + 0) AS value_text
    FROM ({CHART_DATASETS})
    WHERE chart NOT IN ('temperature_trend', 'temperature_box_stats') AND measure <> 'count' AND isfinite(value)"""

CURRENT_CONDITIONS = f"""
    SELECT * EXCLUDE (doc) FROM (
        SELECT request_id, doc,
            {field("name", "VARCHAR")} AS city,
            {celsius(field("main.temp", "DOUBLE"))} AS temperature,
            {field("weather[0].main", "VARCHAR")} AS weather_condition,
            {field("weather[0].description", "VARCHAR")} AS description,
            {field("wind.speed", "DOUBLE")} AS wind_speed,
            {field("main.humidity", "INTEGER")} AS humidity,
            {celsius(field("main.temp_max", "DOUBLE"))} AS high,
            {celsius(field("main.temp_min", "DOUBLE"))} AS low,
            {field("weather[0].icon", "VARCHAR")} AS icon
        FROM {latest(PARSED_RESPONSES, "request_id")})
    WHERE temperature IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
        AND (city IS NOT NULL OR {kind("name")} = 'NULL')
        AND (weather_condition IS NOT NULL OR {kind("weather[0].main")} = 'NULL')
        AND (description IS NOT NULL OR {kind("weather[0].description")} = 'NULL')
        AND (wind_speed IS NOT NULL OR {kind("wind.speed")} = 'NULL')
        AND (humidity IS NOT NULL OR {kind("main.humidity")} = 'NULL')
        AND (icon IS NOT NULL OR {kind("weather[0].icon")} = 'NULL')"""

CONDITION_CARDS = f"""
    SELECT city_id,
        upper(weather_description[:1]) || lower(weather_description[2:]) AS description_text,
        CASE WHEN isfinite(temperature) THEN {celsius("temperature")} || ' °C' END AS temperature_text,
        CASE WHEN isfinite(temp_max) AND isfinite(temp_min)
            THEN 'High: ' || {celsius("temp_max")} || '°C | Low: ' || {celsius("temp_min")} || '°C' END AS range_text,
        humidity || '%' AS humidity_text,
        CASE WHEN isfinite(wind_speed) THEN {rounded("wind_speed")} || ' m/s' END AS wind_text,
        'https://icons.example/' || weather_icon || '.png' AS icon_url
    FROM {latest("raw_data", "city_id")}"""
