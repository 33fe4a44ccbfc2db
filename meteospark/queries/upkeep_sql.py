"""DuckDB SQL equivalents of the queries in ``upkeep``."""

from __future__ import annotations

from meteospark.queries.shared_sql import (
    FACT_COLUMNS,
    FIRST_RESPONSES,
    LOADED_PATHS,
    OBSERVED_AT,
    PARSED_RESPONSES,
    HAS_VALID_EPOCH,
    HAS_VALID_TIME,
    TEMPERATURES,
    celsius,
    field,
    latest,
    number,
    records,
)

LATE_READINGS_AUDIT = f"""
    SELECT observed_at::DATE AS day, count(*) AS row_count, count(*) FILTER (missed) AS missed_rows,
        count(DISTINCT city_id) FILTER (missed) AS missed_cities,
        max(epoch_us(polled_at) // 1000000 - observation_time) FILTER (missed) AS max_delay_seconds
    FROM (
        SELECT *, {OBSERVED_AT} AS observed_at, polled_at > observed_at::DATE + INTERVAL '24 hours 30 minutes' AS missed
        FROM raw_data WHERE {HAS_VALID_EPOCH})
    GROUP BY day"""

RECONCILE_LAYERS = f"""
    WITH landed AS (SELECT ingest_seq, {OBSERVED_AT}::DATE AS raw_day, count(*) AS raw_rows FROM raw_data GROUP BY ALL),
    loaded AS (
        SELECT ingest_seq, observation_time::DATE AS fact_day, count(*) AS fact_rows
        FROM weather_observations GROUP BY ALL)
    SELECT CASE WHEN raw_rows IS NULL THEN fact_day ELSE raw_day END AS day,
        count(raw_rows + fact_rows) AS in_both,
        count(*) FILTER (fact_rows IS NULL) AS only_raw,
        count(*) FILTER (raw_rows IS NULL) AS only_facts,
        count(*) FILTER (raw_rows > 1 OR fact_rows > 1) AS written_twice
    FROM landed FULL JOIN loaded USING (ingest_seq) WHERE year(day) BETWEEN 1 AND 9999 GROUP BY day"""

ORPHAN_FACTS = """
    SELECT * FROM (
        SELECT ingest_seq, city_id, weather_id, observation_time,
            CASE WHEN city_id IS NULL THEN 'null' WHEN city_id IN (SELECT city_id FROM cities) THEN 'ok'
                ELSE 'unknown' END AS city_status,
            CASE WHEN weather_id IS NULL THEN 'null' WHEN weather_id IN (SELECT weather_id FROM weather) THEN 'ok'
                ELSE 'unknown' END AS condition_status
        FROM weather_observations)
    WHERE city_status <> 'ok' OR condition_status <> 'ok'"""

_PLAUSIBLE_RANGES = {
    **dict.fromkeys(TEMPERATURES, "BETWEEN -90 AND 60"),
    **dict.fromkeys(("humidity", "clouds"), "BETWEEN 0 AND 100"),
    **dict.fromkeys(("wind_speed", "rain"), ">= 0"),
    "wind_deg": "BETWEEN 0 AND 360",
}
_MEASURED_VALUES = " UNION ALL ".join(
    f"""
    SELECT observation_time::DATE AS day, '{name}' AS measure, {number(f"{name}::DOUBLE")} AS value,
        isfinite(value) AND value {bounds} AS fits
    FROM wide_observations WHERE observation_time IS NOT NULL"""
    for name, bounds in _PLAUSIBLE_RANGES.items()
)

QUALITY_PROFILE = f"""
    SELECT day, measure, count(*) - count(value) AS missing, count(*) FILTER (NOT fits) AS implausible,
        count(*) FILTER (fits) AS plausible,
        min(value) FILTER (fits) AS min_value, max(value) FILTER (fits) AS max_value
    FROM ({_MEASURED_VALUES}) GROUP BY day, measure"""

POLL_HEALTH = f"""
    SELECT polled_at, count(request_id) AS expected,
        count(*) FILTER (status = 200) AS succeeded,
        count(*) FILTER (status = 404) AS not_found,
        count(*) FILTER (status = 429) AS throttled,
        count(*) FILTER (status NOT IN (200, 404, 429)) AS other_errors,
        count(request_id) FILTER (status IS NULL) AS unanswered,
        succeeded / nullif(expected, 0) AS success_share
    FROM (SELECT DISTINCT polled_at FROM api_responses)
    LEFT JOIN city_requests ON true
    LEFT JOIN {FIRST_RESPONSES} USING (polled_at, request_id)
    GROUP BY polled_at"""

REQUEST_RESOLUTION = f"""
    WITH answers AS (
        SELECT DISTINCT request_id, ingest_seq,
            {field("id", "BIGINT")} AS city_id, {field("name", "VARCHAR")} AS city_name
        FROM {PARSED_RESPONSES} WHERE city_id IS NOT NULL)
    SELECT request_id, city AS requested,
        (SELECT count(*) FROM answers WHERE answers.request_id = city_requests.request_id) AS replies,
        city_id, city_name, city <> city_name AS name_differs,
        count(city_id) OVER (PARTITION BY city_id) AS sharing_requests
    FROM city_requests LEFT JOIN {latest("answers", "request_id")} USING (request_id)"""

REPLY_FIELD_PROFILE = f"""
    WITH RECURSIVE nodes AS (
        SELECT polled_at, '' AS path, doc::JSON AS content, 'OBJECT' AS type
        FROM {PARSED_RESPONSES} WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT polled_at,
            nodes.path || CASE
                WHEN nodes.type = 'ARRAY' THEN '[' || member.key || ']'
                WHEN regexp_full_match(member.key, '[A-Za-z0-9_]+') THEN if(nodes.path = '', '', '.') || member.key
                ELSE '["' || member.key || '"]' END,
            member.value, member.type
        FROM nodes, json_each(content) AS member WHERE nodes.type IN ('OBJECT', 'ARRAY')),
    fields AS (
        SELECT * FROM nodes WHERE path <> '' AND (type NOT IN ('OBJECT', 'ARRAY') OR length(content::VARCHAR) = 2))
    SELECT path,
        CASE WHEN type IN ('OBJECT', 'BOOLEAN', 'NULL') THEN lower(type) WHEN type = 'ARRAY' THEN 'list'
            WHEN type = 'VARCHAR' THEN 'text' ELSE 'number' END AS kind,
        count(*) AS replies, min(polled_at) AS first_seen, max(polled_at) AS last_seen, path IN {LOADED_PATHS} AS loaded
    FROM fields GROUP BY ALL"""

CITY_HISTORY = """
    WITH arrivals AS (
        SELECT DISTINCT city_id, ingest_seq, polled_at, city_name, country, latitude, longitude
        FROM raw_data WHERE city_id IS NOT NULL),
    changes AS (
        SELECT *, row_number() OVER earlier = 1
            OR city_name IS DISTINCT FROM lag(city_name) OVER earlier
            OR country IS DISTINCT FROM lag(country) OVER earlier
            OR latitude IS DISTINCT FROM lag(latitude) OVER earlier
            OR longitude IS DISTINCT FROM lag(longitude) OVER earlier
            AS changed
        FROM arrivals WINDOW earlier AS (PARTITION BY city_id ORDER BY ingest_seq)),
    numbered AS (
        SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY city_id ORDER BY ingest_seq))::INTEGER AS version
        FROM changes)
    SELECT city_id, version, city_name, country, latitude, longitude, arg_min(polled_at, ingest_seq) AS valid_from,
        lead(valid_from) OVER (PARTITION BY city_id ORDER BY version) AS valid_to, count(*) AS readings
    FROM numbered GROUP BY city_id, version, city_name, country, latitude, longitude"""

BACKFILL_MISSING_FACTS = f"""
    SELECT DISTINCT {FACT_COLUMNS} FROM {records("raw_data")} ANTI JOIN weather_observations USING (ingest_seq)"""

_CITY_LABELS = ("city_name", "country", "latitude", "longitude")
_CONDITION_LABELS = ("weather_condition", "weather_description")
_LANDING = "(SELECT *, weather_main AS weather_condition FROM raw_data)"


def _new_labels(source: str, columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"if({source}.ingest_seq IS NULL, wide.{name}, {source}.{name}) AS {name}"
        for name in columns
    )


def _labels_differ(source: str, columns: tuple[str, ...]) -> str:
    any_changed = " OR ".join(
        f"wide.{name} IS DISTINCT FROM {source}.{name}" for name in columns
    )
    return f"{source}.ingest_seq IS NOT NULL AND ({any_changed})"


RELABEL_WIDE_TABLE = f"""
    SELECT wide.ingest_seq, wide.city_id, {_new_labels("city", _CITY_LABELS)},
        wide.weather_id, {_new_labels("condition", _CONDITION_LABELS)},
        {_labels_differ("city", _CITY_LABELS)} AS city_changed,
        {_labels_differ("condition", _CONDITION_LABELS)} AS condition_changed
    FROM wide_observations AS wide
    LEFT JOIN {latest(_LANDING, "city_id")} AS city ON wide.city_id = city.city_id
    LEFT JOIN {latest(_LANDING, "weather_id")} AS condition ON wide.weather_id = condition.weather_id
    WHERE city_changed OR condition_changed"""

DISTINCT_READINGS = f"""
    SELECT city_id, observation_time, ingest_seq, weather_id, {number("temperature")} AS temperature, humidity,
        {number("wind_speed")} AS wind_speed, {number("rain")} AS rain, count(*) OVER reading AS copies,
        count(DISTINCT {number("temperature")}) OVER reading > 1 AS conflicting
    FROM wide_observations WHERE {HAS_VALID_TIME}
    WINDOW reading AS (PARTITION BY city_id, observation_time)
    QUALIFY row_number() OVER (reading ORDER BY ingest_seq DESC) = 1"""

_REPAIRED_TEMPERATURES = ", ".join(
    f"""CASE WHEN NOT isfinite({name}) OR {name} <= -273.15 THEN NULL WHEN {name} > 150 THEN {celsius(name)}
        ELSE {name} END AS {name}"""
    for name in TEMPERATURES
)

REPAIR_TEMPERATURES = f"""
    SELECT ingest_seq, city_id, observation_time, {_REPAIRED_TEMPERATURES},
        len([t FOR t IN stored IF isfinite(t) AND t > 150])::INTEGER AS converted,
        len([t FOR t IN stored IF NOT isfinite(t) OR t <= -273.15])::INTEGER AS cleared
    FROM (SELECT *, [{", ".join(TEMPERATURES)}] AS stored FROM wide_observations)"""

REPAIR_SWAPPED_COORDINATES = """
    SELECT ingest_seq, polled_at, city_id, city.latitude, city.longitude
    FROM raw_data AS landed JOIN cities AS city USING (city_id)
    WHERE landed.latitude = city.longitude AND landed.longitude = city.latitude AND city.latitude <> city.longitude
        AND isfinite(city.latitude) AND isfinite(city.longitude)"""

COMPACT_BATCHES = f"""
    SELECT coalesce({OBSERVED_AT}::DATE::VARCHAR, 'undated') AS day,
        count(*) FILTER (is_old) AS compacted_rows,
        count(*) FILTER (NOT is_old) AS waiting_rows,
        count(DISTINCT ingest_seq) AS records,
        count(DISTINCT date_trunc('hour', polled_at)) FILTER (is_old) AS merged_batches,
        ceil(compacted_rows / 2e6)::BIGINT AS files
    FROM (SELECT *, polled_at < TIMESTAMP '2024-01-29' AS is_old FROM raw_data) GROUP BY day"""
