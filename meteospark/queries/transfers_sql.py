"""DuckDB SQL equivalents of the queries in ``transfers``."""

from __future__ import annotations

from meteospark.queries.shared_sql import (
    FACT_COLUMNS,
    LANDED_RESPONSES,
    OBSERVED_AT,
    REPORT_ROWS,
    WIDE_COLUMNS,
    latest,
    number,
    records,
)

_ARCHIVABLE_ROWS = f"""(
    SELECT * REPLACE (folder || observed_at::DATE AS folder) FROM (
        SELECT 'raw_data/rd_' AS folder, ingest_seq, city_id, city_name, {OBSERVED_AT} AS observed_at, temperature
        FROM raw_data
        UNION ALL
        SELECT 'analysis_data/ad_', ingest_seq, city_id, city_name, observation_time, temperature
        FROM wide_observations))"""

DAILY_ARCHIVE = (
    f"SELECT * FROM {_ARCHIVABLE_ROWS} WHERE observed_at::DATE = DATE '2024-01-26'"
)

ARCHIVE_CATCH_UP = f"""
    SELECT folder, observed_at::DATE AS day, count(*) AS row_count, count(DISTINCT city_id) AS city_count,
        max(ingest_seq) AS last_ingest_seq
    FROM {_ARCHIVABLE_ROWS} WHERE observed_at::DATE BETWEEN DATE '1970-01-01' AND DATE '2024-01-29' GROUP BY ALL"""

SCHEDULED_LOAD_AND_ARCHIVE = f"""
    WITH landed AS MATERIALIZED (SELECT *, {OBSERVED_AT} AS observed_at FROM {LANDED_RESPONSES}),
    nightly AS (
        SELECT *, first_value(city_name) OVER (PARTITION BY day, city_id ORDER BY ingest_seq DESC) AS name_that_night
        FROM (SELECT DISTINCT polled_at::DATE AS day FROM api_responses)
        JOIN landed ON polled_at <= day + INTERVAL '24 hours 30 minutes'
        QUALIFY observed_at::DATE = day)
    SELECT 'raw_data/rd_' || day AS folder, ingest_seq, city_id, city_name, observed_at FROM nightly
    UNION ALL
    SELECT 'analysis_data/ad_' || day, ingest_seq, city_id, name_that_night, observed_at
    FROM nightly WHERE city_id IS NOT NULL AND weather_id IS NOT NULL"""

RESTORE_FROM_ARCHIVE = f"""
    WITH usable AS {records("raw_data")}
    SELECT {WIDE_COLUMNS}
    FROM (SELECT {FACT_COLUMNS} FROM usable)
    JOIN (SELECT city_id, city_name, country, latitude, longitude FROM {latest("usable", "city_id")}) USING (city_id)
    JOIN (SELECT weather_id, weather_condition, weather_description FROM {latest("usable", "weather_id")})
        USING (weather_id)"""

_RECOVERED_DATES = "BETWEEN DATE '1970-01-01' AND DATE '2024-01-31'"

RECOVER_AND_RESUME = f"""
    WITH landed AS MATERIALIZED (
        SELECT * FROM raw_data WHERE {OBSERVED_AT}::DATE {_RECOVERED_DATES}
        UNION ALL BY NAME SELECT * FROM {LANDED_RESPONSES}),
    usable AS {records("landed")},
    archived AS (
        SELECT 'raw_data/rd_' AS folder, ingest_seq, city_id, city_name, {OBSERVED_AT} AS observed_at, temperature
        FROM landed
        UNION ALL
        SELECT 'analysis_data/ad_', fact.ingest_seq, city_id, city.city_name, fact.observation_time, fact.temperature
        FROM usable AS fact JOIN {latest("usable", "city_id")} AS city USING (city_id)
        WHERE fact.weather_id IS NOT NULL)
    SELECT * REPLACE (folder || observed_at::DATE AS folder) FROM archived WHERE observed_at::DATE {_RECOVERED_DATES}"""


def _browse_table_sql(title: str, table: str, columns: str) -> str:
    return f"""
        SELECT '{title}' AS title,
            if(size = 0, 'No data available to display for {title}.', '**{title} table** (' || size || ' rows)')
                AS caption,
            {columns}
        FROM (SELECT count(*) AS size FROM {table}) LEFT JOIN {table} ON true"""


_COORDINATES = f"{number('latitude')} AS latitude, {number('longitude')} AS longitude"
_TEMPERATURE = f"{number('temperature')} AS temperature"

BROWSE_TABLES = " UNION ALL BY NAME ".join(
    _browse_table_sql(*view)
    for view in (
        ("Cities", "cities", f"city_id, city_name, country, {_COORDINATES}"),
        ("Weather", "weather", "weather_id, weather_condition"),
        (
            "Weather Observations",
            "weather_observations",
            f"observation_time, city_id, weather_id, {_TEMPERATURE}",
        ),
        (
            "Weather Analysis",
            "wide_observations",
            f"observation_time, city_name, weather_condition, {_TEMPERATURE}",
        ),
    )
)


def _export_summary(table: str, prefix: str, columns: str) -> str:
    header = "".join(columns.split()).removeprefix("ingest_seq,").upper()
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
            CASE WHEN row_count > 0 THEN '{prefix}_20240201_093000' END AS export_name,
            CASE WHEN row_count > 0 THEN '{header}' END AS header,
            row_count AS exported_rows
        FROM {table}"""


EXPORT_TABLES_CSV = f"""
    {_export_summary("cities", "cities_data", "city_id, city_name, country, latitude, longitude")}
    UNION ALL {_export_summary("weather", "weather_data", "weather_id, weather_condition, weather_description")}
    UNION ALL {_export_summary("weather_observations", "weather_observations", FACT_COLUMNS)}
    UNION ALL {_export_summary("wide_observations", "weather_analysis", WIDE_COLUMNS)}"""

TABLE_ROW_COUNTS = f"SELECT table_name, row_count FROM ({EXPORT_TABLES_CSV})"

EXPORT_DATE_RANGE = f"""
    SELECT date_trunc('second', observation_time) AS observation_time, nullif(city_name, '') AS city_name,
        nullif(weather_description, '') AS weather_description, {number("temperature")} AS temperature, humidity,
        {number("wind_speed")} AS wind_speed
    FROM {REPORT_ROWS}"""

_RECORD_COLUMNS = "".join(WIDE_COLUMNS.split()).split(",")[1:]
_RECORD_TYPES = {
    "observation_time": "TIMESTAMP",
    **dict.fromkeys(("observation_id", "city_id", "weather_id"), "BIGINT"),
    **dict.fromkeys(("humidity", "wind_deg"), "INTEGER"),
    **dict.fromkeys(
        ("city_name", "country", "weather_condition", "weather_description"), "VARCHAR"
    ),
}
_TYPE_PATTERNS = {
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "BIGINT": r"[+-]?\d+(\.0)?",
    "INTEGER": r"[+-]?\d+(\.0)?",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}
_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * len(_RECORD_COLUMNS))


def _cast_field_sql(name: str) -> str:
    raw = f"fields.{name}"
    sql_type = _RECORD_TYPES.get(name, "DOUBLE")
    text = f"""nullif(CASE WHEN starts_with({raw}, '"') THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END, '')"""
    if sql_type == "VARCHAR":
        return f"{text} AS {name}"
    value = f"TRY_CAST(trim({text}) AS {sql_type})"
    is_valid = f"regexp_full_match({text}, ' *{_TYPE_PATTERNS[sql_type]} *') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END AS {name}"


_ALL_FIELDS_VALID = " AND ".join(
    f"""({name} IS NOT NULL OR fields.{name} IN ('', '""'))"""
    for name in _RECORD_COLUMNS
)

IMPORT_CSV_EXPORTS = f"""
    WITH split AS (
        SELECT line_id, regexp_extract(line_text, '^{_RECORD_PATTERN}$', {_RECORD_COLUMNS}) AS fields
        FROM export_lines WHERE line_no > 1 AND regexp_full_match(line_text, '{_RECORD_PATTERN}'))
    SELECT * EXCLUDE (fields) FROM (SELECT *, {", ".join(map(_cast_field_sql, _RECORD_COLUMNS))} FROM split)
    WHERE {_ALL_FIELDS_VALID}"""
