"""DuckDB reference SQL for the ``ingestion`` queries."""

from __future__ import annotations

from meteospark.queries.shared_sql import (
    FACT_COLUMNS,
    FIRST_RESPONSES,
    LANDED_RESPONSES,
    MEASURE_COLUMNS,
    PARSED_RESPONSES,
    VALIDATED_RESPONSES,
    WIDE_COLUMNS,
    latest,
    records,
    rounded_mean,
)


def _upsert_cities_sql(source: str) -> str:
    return f"""
        SELECT city_id, city_name, country, latitude, longitude FROM {latest(source, "city_id")}
        UNION ALL SELECT * FROM cities ANTI JOIN {source} USING (city_id)"""


def _upsert_conditions_sql(source: str) -> str:
    return f"""
        SELECT weather_id, weather_main AS weather_condition, weather_description FROM {latest(source, "weather_id")}
        UNION ALL SELECT * FROM weather ANTI JOIN {source} USING (weather_id)"""


POLL_CITIES = f"""
    SELECT polled_at, request_id, request.city || coalesce(',' || country_code, '') AS place, ingest_seq, body
    FROM city_requests AS request JOIN {FIRST_RESPONSES} USING (request_id)
    WHERE request.city IS NOT NULL AND status = 200"""

VALIDATE_PAYLOADS = f"SELECT ingest_seq, request_id, outcome FROM {VALIDATED_RESPONSES}"

FLATTEN_PAYLOAD = LAND_RAW_DATA = f"SELECT * FROM {LANDED_RESPONSES}"

TRANSFORM_OBSERVATIONS = f"SELECT {WIDE_COLUMNS} FROM {records('raw_data')}"

UPSERT_CITIES = _upsert_cities_sql("raw_data")

UPSERT_CONDITIONS = _upsert_conditions_sql("raw_data")

APPEND_FACTS = f"""
    WITH landed AS MATERIALIZED {LANDED_RESPONSES}
    SELECT * FROM weather_observations UNION ALL SELECT {FACT_COLUMNS} FROM {records("landed")}"""

STAR_JOIN = (
    REBUILD_WIDE_TABLE
) = f"""
    SELECT {WIDE_COLUMNS} FROM weather_observations JOIN cities USING (city_id) JOIN weather USING (weather_id)"""

HOURLY_LOAD = f"""
    WITH landed AS MATERIALIZED {LANDED_RESPONSES}
    SELECT {WIDE_COLUMNS}
    FROM (SELECT * FROM weather_observations UNION ALL SELECT {FACT_COLUMNS} FROM {records("landed")})
    JOIN ({_upsert_cities_sql("landed")}) USING (city_id)
    JOIN ({_upsert_conditions_sql("landed")}) USING (weather_id)"""

# Apply the three parse corrections as regex replacements. Assumes these keys never appear in unknown JSON sections.
_CORRECTED_REJECTS = r"""(
    SELECT ingest_seq, polled_at, status,
        regexp_replace(regexp_replace(
            if(TRY_CAST(doc ->> 'dt' AS BIGINT) > epoch(TIMESTAMP '9999-12-31 23:59:59'),
                regexp_replace(doc, '("dt"\s*:\s*\d+)\d{3}', '\1'), doc),
            '("(?:coord|sys|rain|clouds)"\s*:\s*)null', '\1{}', 'g'),
            '("(?:temp|feels_like|temp_min|temp_max)"\s*:\s*)"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"',
            '\1\2', 'g') AS doc
    FROM rejected)"""

RELOAD_REJECTS = f"""
    WITH rejected AS MATERIALIZED (
        SELECT DISTINCT * FROM {VALIDATED_RESPONSES} WHERE outcome NOT IN ('accepted', 'not_fetched')),
    recovered AS MATERIALIZED {LANDED_RESPONSES.replace(PARSED_RESPONSES, _CORRECTED_REJECTS)},
    landed AS MATERIALIZED (SELECT * FROM {LANDED_RESPONSES} UNION ALL SELECT * FROM recovered)
    SELECT ingest_seq, outcome AS old_reason, observation_id, observation_time, city_id, city_name, weather_id,
        weather_condition, {MEASURE_COLUMNS}
    FROM (SELECT {FACT_COLUMNS} FROM {records("recovered")})
    JOIN rejected USING (ingest_seq)
    LEFT JOIN ({_upsert_cities_sql("landed")}) USING (city_id)
    LEFT JOIN ({_upsert_conditions_sql("landed")}) USING (weather_id)"""

PAYLOADS_TO_METRICS = f"""
    WITH landed AS MATERIALIZED {LANDED_RESPONSES}
    SELECT city.city_name,
        {rounded_mean("fact.temperature")} AS avg_temperature,
        {rounded_mean("fact.humidity")} AS avg_humidity,
        {rounded_mean("fact.wind_speed")} AS avg_wind_speed
    FROM {records("landed")} AS fact JOIN {latest("landed", "city_id")} AS city USING (city_id)
    WHERE fact.weather_id IS NOT NULL AND city.city_name IS NOT NULL
        AND fact.observation_time BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-02-01'
    GROUP BY city.city_name"""
