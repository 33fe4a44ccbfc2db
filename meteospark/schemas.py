"""Explicit schemas for all tables. This package does not use schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns. Matching is case-insensitive."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CITY_ATTRIBUTE_TYPES = {
    "city_name": STRING,
    "country": STRING,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
}
_CONDITION_ATTRIBUTE_TYPES = {
    "weather_condition": STRING,
    "weather_description": STRING,
}
_TEMPERATURE_TYPES = {
    "temperature": DOUBLE,
    "temp_feels_like": DOUBLE,
    "temp_min": DOUBLE,
    "temp_max": DOUBLE,
}
_MEASURE_TYPES = {
    **_TEMPERATURE_TYPES,
    "humidity": INT,
    "wind_speed": DOUBLE,
    "wind_deg": INT,
    "rain": DOUBLE,
    "clouds": DOUBLE,
}

CITY_ATTRIBUTE_COLUMNS = tuple(_CITY_ATTRIBUTE_TYPES)
TEMPERATURE_COLUMNS = tuple(_TEMPERATURE_TYPES)

# Locations to poll.
REQUESTS_SCHEMA = schema_of(request_id=BIGINT, city=STRING, country_code=STRING)

# Raw API responses. Here and below, ingest_seq is the ingestion order; rows that share a value are duplicates.
RESPONSES_SCHEMA = schema_of(
    ingest_seq=BIGINT,
    polled_at=TIMESTAMP,
    request_id=BIGINT,
    city=STRING,
    status=INT,
    body=STRING,
)

# HTTP 200 responses that could not be loaded.
REJECTS_SCHEMA = schema_of(
    ingest_seq=BIGINT,
    polled_at=TIMESTAMP,
    request_id=BIGINT,
    body=STRING,
    reject_reason=STRING,
)

# Flattened responses in the API's native units: Kelvin and epoch seconds.
LANDING_SCHEMA = schema_of(
    ingest_seq=BIGINT,
    polled_at=TIMESTAMP,
    city_id=BIGINT,
    **_CITY_ATTRIBUTE_TYPES,
    weather_id=BIGINT,
    weather_main=STRING,
    weather_description=STRING,
    weather_icon=STRING,
    base=STRING,
    **_TEMPERATURE_TYPES,
    pressure=INT,
    humidity=INT,
    sea_level=INT,
    grnd_level=INT,
    visibility=INT,
    wind_speed=DOUBLE,
    wind_deg=INT,
    wind_gust=DOUBLE,
    rain=DOUBLE,
    clouds=DOUBLE,
    observation_time=BIGINT,
    sys_type=INT,
    id=BIGINT,
    sunrise=BIGINT,
    sunset=BIGINT,
    timezone=INT,
    observation_id=BIGINT,
    observation_cod=INT,
)

# The star schema, in Celsius and wall-clock time.
CITIES_SCHEMA = schema_of(city_id=BIGINT, **_CITY_ATTRIBUTE_TYPES)
CONDITIONS_SCHEMA = schema_of(weather_id=BIGINT, **_CONDITION_ATTRIBUTE_TYPES)
FACTS_SCHEMA = schema_of(
    ingest_seq=BIGINT,
    observation_id=BIGINT,
    city_id=BIGINT,
    weather_id=BIGINT,
    **_MEASURE_TYPES,
    observation_time=TIMESTAMP,
)

# Denormalized reporting table: facts with the attributes of both dimensions.
WIDE_SCHEMA = schema_of(
    ingest_seq=BIGINT,
    observation_id=BIGINT,
    observation_time=TIMESTAMP,
    city_id=BIGINT,
    **_CITY_ATTRIBUTE_TYPES,
    weather_id=BIGINT,
    **_CONDITION_ATTRIBUTE_TYPES,
    **_MEASURE_TYPES,
)

# Raw lines from CSV exports of the wide table; line_no starts at 1 in each file.
EXPORT_LINES_SCHEMA = schema_of(
    line_id=BIGINT, file_name=STRING, line_no=INT, line_text=STRING
)

# Partition column for stored tables, holding each row's calendar date.
OBS_DATE = "obs_date"
