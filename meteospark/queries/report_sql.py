"""DuckDB reference SQL for the ``report`` queries."""

from __future__ import annotations

from meteospark.queries.shared_sql import (
    HAS_VALID_TEMPERATURE,
    REPORT_ROWS,
    TEMPERATURES,
    number,
    rounded_mean,
    rows_between,
)

_ROWS_WITH_CITY_NAME = f"(SELECT * FROM {REPORT_ROWS} WHERE city_name IS NOT NULL)"

_DOUBLE_COLUMNS = (
    "latitude",
    "longitude",
    *TEMPERATURES,
    "wind_speed",
    "rain",
    "clouds",
)

FILTER_DATE_RANGE = f"""
    SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in _DOUBLE_COLUMNS)}) FROM {REPORT_ROWS}"""

DISTINCT_CONDITIONS = f"""
    SELECT count(DISTINCT weather_condition) AS condition_count FROM {REPORT_ROWS} HAVING condition_count > 0"""

CONDITION_COUNTS = f"""
    SELECT city_name, weather_condition, count(*) AS count
    FROM {_ROWS_WITH_CITY_NAME} WHERE weather_condition IS NOT NULL GROUP BY ALL"""

MOST_COMMON_CONDITION = f"SELECT * FROM ({CONDITION_COUNTS}) QUALIFY count = max(count) OVER (PARTITION BY city_name)"

AVG_TEMPERATURE = f"SELECT city_name, {rounded_mean('temperature')} AS avg_temperature FROM {_ROWS_WITH_CITY_NAME} GROUP BY ALL"

HOTTEST_OBSERVATION = f"""
    SELECT city_name, temperature FROM {REPORT_ROWS}
    WHERE NOT isnan(temperature) ORDER BY temperature DESC, ingest_seq LIMIT 1"""

AVG_TEMP_VARIATION = f"""
    SELECT city_name, avg({number("temp_max - temp_min")}) AS temp_variation FROM {_ROWS_WITH_CITY_NAME} GROUP BY ALL"""

HIGHEST_TEMP_VARIATION = f"""
    WITH spreads AS MATERIALIZED (SELECT * FROM ({AVG_TEMP_VARIATION}) WHERE NOT isnan(temp_variation))
    SELECT * FROM spreads AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM spreads AS other
        WHERE other.city_name <> own.city_name AND other.temp_variation >= own.temp_variation - 1e-9)"""

WINDIEST_OBSERVATION = f"""
    SELECT city_name, wind_speed FROM {REPORT_ROWS}
    WHERE NOT isnan(wind_speed) ORDER BY wind_speed DESC, ingest_seq LIMIT 1"""

METRICS_COMPARISON = f"""
    SELECT city_name,
        {rounded_mean("temperature")} AS avg_temperature,
        {rounded_mean("humidity")} AS avg_humidity,
        {rounded_mean("wind_speed")} AS avg_wind_speed
    FROM {_ROWS_WITH_CITY_NAME} GROUP BY ALL"""

RAINY_DAYS = f"""
    SELECT city_name, count(DISTINCT observation_time::DATE) AS rainy_days
    FROM {_ROWS_WITH_CITY_NAME} WHERE {number("rain")} > 0 GROUP BY ALL"""

MAX_WIND_PER_CITY = f"SELECT city_name, max({number('wind_speed')}) AS max_wind_speed FROM {_ROWS_WITH_CITY_NAME} GROUP BY ALL"

DAY_NIGHT_TEMPERATURE = f"""
    SELECT city_name,
        CASE WHEN hour(observation_time) BETWEEN 6 AND 18 THEN 'Day' ELSE 'Night' END AS day_night,
        {rounded_mean("temperature")} AS avg_temperature
    FROM {_ROWS_WITH_CITY_NAME} GROUP BY ALL"""

TEMPERATURE_SPIKES = f"""
    SELECT city_name, observation_time, temperature FROM {REPORT_ROWS} WHERE {number("temperature")} > 40"""

AVG_CLOUD_COVERAGE = f"SELECT city_name, {rounded_mean('clouds')} AS avg_cloud_coverage FROM {_ROWS_WITH_CITY_NAME} GROUP BY ALL"

# Each entry is (section number, analysis name, SQL, city expression, detail expression, value expression).
_SECTIONS = (
    (1, "distinct_conditions", DISTINCT_CONDITIONS, "NULL", "NULL", "condition_count"),
    (
        2,
        "most_common_condition",
        MOST_COMMON_CONDITION,
        "city_name",
        "weather_condition",
        "count",
    ),
    (3, "avg_temperature", AVG_TEMPERATURE, "city_name", "NULL", "avg_temperature"),
    (4, "hottest_observation", HOTTEST_OBSERVATION, "city_name", "NULL", "temperature"),
    (
        5,
        "highest_temp_variation",
        HIGHEST_TEMP_VARIATION,
        "city_name",
        "NULL",
        "temp_variation",
    ),
    (
        6,
        "windiest_observation",
        WINDIEST_OBSERVATION,
        "city_name",
        "NULL",
        "wind_speed",
    ),
    (
        7,
        "metrics_comparison",
        METRICS_COMPARISON,
        "city_name",
        "'avg_temperature'",
        "avg_temperature",
    ),
    (
        7,
        "metrics_comparison",
        METRICS_COMPARISON,
        "city_name",
        "'avg_humidity'",
        "avg_humidity",
    ),
    (
        7,
        "metrics_comparison",
        METRICS_COMPARISON,
        "city_name",
        "'avg_wind_speed'",
        "avg_wind_speed",
    ),
    (8, "rainy_days", RAINY_DAYS, "city_name", "NULL", "rainy_days"),
    (9, "max_wind_per_city", MAX_WIND_PER_CITY, "city_name", "NULL", "max_wind_speed"),
    (
        10,
        "day_night_temperature",
        DAY_NIGHT_TEMPERATURE,
        "city_name",
        "day_night",
        "avg_temperature",
    ),
    (
        11,
        "temperature_spikes",
        TEMPERATURE_SPIKES,
        "city_name",
        "date_trunc('second', observation_time)",
        "temperature",
    ),
    (
        12,
        "avg_cloud_coverage",
        AVG_CLOUD_COVERAGE,
        "city_name",
        "NULL",
        "avg_cloud_coverage",
    ),
)

ANALYSIS_REPORT = " UNION ALL ".join(f"""
    SELECT {section} AS section, '{name}' AS analysis, {city}::VARCHAR AS city_name, {detail}::VARCHAR AS detail,
        {value}::DOUBLE AS value
    FROM ({sql})""" for section, name, sql, city, detail, value in _SECTIONS)

INPUT_CHECKS = f"""
    WITH ranges(start_date, end_date) AS (VALUES
        (DATE '2024-01-01', DATE '2024-01-25'),
        (DATE '2024-01-25', DATE '2024-01-25'),
        (DATE '2023-01-01', DATE '2023-06-30')),
    counts AS (
        SELECT start_date, end_date, (SELECT count(*) FROM wide_observations) AS table_rows,
            count(ingest_seq) AS range_rows, count(weather_condition) AS condition_rows,
            count({number("wind_speed")}) AS wind_rows
        FROM ranges
        LEFT JOIN wide_observations ON observation_time BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP
        GROUP BY start_date, end_date)
    SELECT *, CASE WHEN table_rows = 0 THEN 'empty_table' WHEN range_rows = 0 THEN 'empty_range'
        WHEN condition_rows = 0 THEN 'no_conditions' WHEN wind_rows = 0 THEN 'no_wind' ELSE 'ok' END AS status
    FROM counts"""

_RESULT_SIZES = " UNION ALL ".join(
    f"""
    SELECT DATE '{start}' AS start_date, DATE '{end}' AS end_date, {section} AS section, '{name}' AS analysis,
        count(*) AS result_rows
    FROM ({sql.replace(REPORT_ROWS, rows_between(start, end))})"""
    for start, end in (
        ("2024-01-01", "2024-01-25"),
        ("2024-01-25", "2024-01-25"),
        ("2023-01-01", "2023-06-30"),
    )
    for section, name, sql in dict.fromkeys(entry[:3] for entry in _SECTIONS)
)

REPORT_NOTICES = f"""
    SELECT sizes.*, replace(CASE
        WHEN result_rows > 0 THEN NULL
        WHEN table_rows = 0 THEN 'No data available to analyze.'
        WHEN range_rows = 0 OR section = 8 THEN 'No data available ~'
        WHEN section = 1 THEN 'No distinct weather conditions found ~'
        WHEN section = 2 THEN 'No weather conditions found ~'
        WHEN section = 5 THEN 'No daily temperature variation found ~'
        WHEN section = 6 THEN 'No valid wind speed data available.'
        WHEN section = 7 THEN 'No weather metrics available for the given period.'
        WHEN section = 11 THEN 'No temperature spikes found above 40 degrees.'
        WHEN section = 12 THEN 'No cloud coverage data found.'
        ELSE 'No valid data to display for this analysis.' END, '~', 'for the selected date range') AS notice
    FROM ({_RESULT_SIZES}) AS sizes JOIN ({INPUT_CHECKS}) USING (start_date, end_date)"""

REPORT_HEADLINES = f"""
    SELECT 'distinct_conditions' AS analysis,
        'The number of distinct weather conditions observed is **' || condition_count || '**' AS sentence
    FROM ({DISTINCT_CONDITIONS})
    UNION ALL
    SELECT 'hottest_observation', 'The city with the highest temperature is **' || coalesce(city_name, 'None')
        || '** with a temperature of **' || temperature || '** °C.'
    FROM ({HOTTEST_OBSERVATION})
    UNION ALL
    SELECT 'windiest_observation', 'The city with the strongest wind is **' || coalesce(city_name, 'None')
        || '** with a wind speed of **' || wind_speed || '** m/s.'
    FROM ({WINDIEST_OBSERVATION})"""

CONDITION_MIX_BY_CITY = f"""
    SELECT *, count / sum(count) OVER (PARTITION BY city_name) AS share,
        (dense_rank() OVER (PARTITION BY city_name ORDER BY count DESC))::INTEGER AS condition_rank
    FROM ({CONDITION_COUNTS})"""

TEMP_VARIATION_BY_CITY = f"""
    SELECT city_name, temp_variation, count(daily_range) AS days, avg(daily_range) AS avg_daily_range
    FROM ({AVG_TEMP_VARIATION}) LEFT JOIN (
        SELECT city_name, max(temperature) - min(temperature) AS daily_range
        FROM {_ROWS_WITH_CITY_NAME} WHERE {HAS_VALID_TEMPERATURE} GROUP BY city_name, observation_time::DATE) USING (city_name)
    GROUP BY ALL"""
