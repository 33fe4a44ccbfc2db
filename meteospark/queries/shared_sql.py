"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The reference SQL favors simplicity over scalability and avoids the library's constants, so that it validates the
Spark queries independently.
"""

from __future__ import annotations

HAS_VALID_TIME = "observation_time > TIMESTAMP '1970-01-01'"
HAS_VALID_TEMPERATURE = "isfinite(temperature) AND temperature > -273.15"
VALID_READINGS = f"(SELECT * FROM wide_observations WHERE {HAS_VALID_TIME} AND {HAS_VALID_TEMPERATURE})"

YEARS_1_TO_9999 = (
    "BETWEEN epoch(TIMESTAMP '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')"
)
HAS_VALID_EPOCH = (
    "observation_time > 0 AND observation_time < epoch(TIMESTAMP '9999-01-01')"
)
OBSERVED_AT = f"make_timestamp(CASE WHEN observation_time {YEARS_1_TO_9999} THEN observation_time END * 1000000)"

TEMPERATURES = ("temperature", "temp_feels_like", "temp_min", "temp_max")
MEASURE_COLUMNS = (
    f"{', '.join(TEMPERATURES)}, humidity, wind_speed, wind_deg, rain, clouds"
)
FACT_COLUMNS = f"ingest_seq, observation_id, city_id, weather_id, {MEASURE_COLUMNS}, observation_time"
WIDE_COLUMNS = f"""ingest_seq, observation_id, observation_time, city_id, city_name, country, latitude, longitude,
    weather_id, weather_condition, weather_description, {MEASURE_COLUMNS}"""

# Each entry is (landing column, JSON path in the response, SQL type, default if the path is absent).
_FIELDS = (
    ("city_id", "id", "BIGINT", "NULL"),
    ("city_name", "name", "VARCHAR", "NULL"),
    ("country", "sys.country", "VARCHAR", "NULL"),
    ("latitude", "coord.lat", "DOUBLE", "NULL"),
    ("longitude", "coord.lon", "DOUBLE", "NULL"),
    ("weather_id", "weather[0].id", "BIGINT", "NULL"),
    ("weather_main", "weather[0].main", "VARCHAR", "NULL"),
    ("weather_description", "weather[0].description", "VARCHAR", "NULL"),
    ("weather_icon", "weather[0].icon", "VARCHAR", "NULL"),
    ("base", "base", "VARCHAR", "NULL"),
    ("temperature", "main.temp", "DOUBLE", "0"),
    ("temp_feels_like", "main.feels_like", "DOUBLE", "0"),
    ("temp_min", "main.temp_min", "DOUBLE", "0"),
    ("temp_max", "main.temp_max", "DOUBLE", "0"),
    ("pressure", "main.pressure", "INTEGER", "NULL"),
    ("humidity", "main.humidity", "INTEGER", "NULL"),
    ("sea_level", "main.sea_level", "INTEGER", "NULL"),
    ("grnd_level", "main.grnd_level", "INTEGER", "NULL"),
    ("visibility", "visibility", "INTEGER", "NULL"),
    ("wind_speed", "wind.speed", "DOUBLE", "NULL"),
    ("wind_deg", "wind.deg", "INTEGER", "NULL"),
    ("wind_gust", "wind.gust", "DOUBLE", "0"),
    ("rain", "rain.1h", "DOUBLE", "0"),
    ("clouds", "clouds.all", "DOUBLE", "0"),
    ("observation_time", "dt", "BIGINT", "0"),
    ("sys_type", "sys.type", "INTEGER", "NULL"),
    ("id", "sys.id", "BIGINT", "NULL"),
    ("sunrise", "sys.sunrise", "BIGINT", "NULL"),
    ("sunset", "sys.sunset", "BIGINT", "NULL"),
    ("timezone", "timezone", "INTEGER", "NULL"),
    ("observation_id", "id", "BIGINT", "NULL"),
    ("observation_cod", "cod", "INTEGER", "NULL"),
)
LOADED_PATHS = tuple(path for _, path, _, _ in _FIELDS)
_JSON_TYPES = {"VARCHAR": "'VARCHAR'", "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'"}


def rows_between(start: str, end: str) -> str:
    """Build a subquery for wide table rows from midnight on ``start`` to midnight on ``end``, inclusive."""
    return f"""(
        SELECT * FROM wide_observations WHERE observation_time BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}')"""


def number(expr: str) -> str:
    """Build an expression that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def rounded_mean(expr: str) -> str:
    """Build a mean that ignores NaN and rounds half-even to 2 decimals after removing floating-point error."""
    return f"round_even(round(avg({number(expr)}) * 100, 8), 0) / 100 + 0"


def rounded(expr: str, decimals: int = 2) -> str:
    """Build an expression that rounds half-even to ``decimals`` places."""
    return f"(round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals} + 0)"


def celsius(kelvin: str) -> str:
    """Build an expression that converts Kelvin to Celsius, rounded to 2 decimals."""
    return rounded(f"{kelvin} - 273.15")


def kind(path: str) -> str:
    """Build an expression for the JSON type at ``path`` in ``doc``, or 'ABSENT' if the path is missing."""
    return f"coalesce(json_type(doc, '$.{path}'), 'ABSENT')"


def field(path: str, sql_type: str) -> str:
    """Build an expression that extracts ``path`` from ``doc`` if it matches ``sql_type``, and is otherwise null."""
    json_types = _JSON_TYPES.get(sql_type, "'BIGINT', 'UBIGINT'")
    cast_expr = f"TRY_CAST(json_extract_string(doc, '$.{path}') AS {sql_type})"
    return f"CASE WHEN {kind(path)} IN ({json_types}) THEN {cast_expr} END"


def latest(source: str, key: str) -> str:
    """Build a subquery for the most recently ingested row per non-null key."""
    return f"""(
        SELECT * FROM {source} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingest_seq DESC) = 1)"""


def records(landing_table: str) -> str:
    """Build a subquery that converts landing rows to Celsius and UTC, dropping rows that cannot be converted."""
    return f"""(
        SELECT * REPLACE ({", ".join(f"{celsius(name)} AS {name}" for name in TEMPERATURES)},
                {OBSERVED_AT} AS observation_time),
            weather_main AS weather_condition
        FROM {landing_table}
        WHERE {" AND ".join(f"isfinite({name})" for name in TEMPERATURES)} AND observation_time {YEARS_1_TO_9999})"""


def distance_km(left: str, right: str) -> str:
    """Build an expression for the haversine distance in km between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
            * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2))))"""


REPORT_ROWS = rows_between("2024-01-01", "2024-01-25")

PARSED_RESPONSES = "(SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc FROM api_responses)"

_NOT_AN_OBJECT = " OR ".join(
    f"{kind(path)} NOT IN ('ABSENT', 'OBJECT')"
    for path in ("main", "wind", "coord", "sys", "rain", "clouds", "weather[0]")
)
_REQUIRED_FIELD_TYPES = ", ".join(
    map(kind, ("dt", "main.temp", "main.feels_like", "main.temp_min", "main.temp_max"))
)
_TYPE_MISMATCH = " OR ".join(
    f"({kind(path)} NOT IN ('ABSENT', 'NULL') AND {field(path, sql_type)} IS NULL)"
    for _, path, sql_type, _ in _FIELDS
)
_FLATTENED = ", ".join(
    f"CASE WHEN {kind(path)} = 'ABSENT' THEN {default} ELSE {field(path, sql_type)} END AS {name}"
    for name, path, sql_type, default in _FIELDS
)

VALIDATED_RESPONSES = f"""(
    SELECT *, CASE
        WHEN status IS DISTINCT FROM 200 THEN 'not_fetched'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN 'ABSENT' IN ({kind("main")}, {kind("wind")}) THEN 'missing_section'
        WHEN {_NOT_AN_OBJECT} OR {kind("weather")} NOT IN ('ABSENT', 'NULL', 'ARRAY') THEN 'bad_section'
        WHEN 'NULL' IN ({_REQUIRED_FIELD_TYPES}) THEN 'null_value'
        WHEN {_TYPE_MISMATCH} THEN 'wrong_type'
        WHEN {field("dt", "BIGINT")} NOT {YEARS_1_TO_9999} THEN 'bad_time'
        ELSE 'accepted' END AS outcome
    FROM {PARSED_RESPONSES})"""

LANDED_RESPONSES = f"(SELECT ingest_seq, polled_at, {_FLATTENED} FROM {VALIDATED_RESPONSES} WHERE outcome = 'accepted')"

FIRST_RESPONSES = """(
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY polled_at, request_id ORDER BY ingest_seq) = 1)"""
