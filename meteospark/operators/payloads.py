"""Validate and flatten JSON responses from the weather API.

Bodies are parsed by Spark's JSON reader with an explicit schema. It is fast, but returns the same null for a missing
key (which takes a default), an explicit null (which stays null) and a type mismatch (which is rejected). The few
ambiguous bodies are reparsed as variants to distinguish these cases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from meteospark.functions.parsing import (
    evaluate_once,
    is_not_json_type,
    is_single_object,
    cast_json_value,
    may_be_non_string,
    parse_wrapped_json,
    parse_quoted_number,
    parse_json_object,
)
from meteospark.functions.times import FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND
from meteospark.scaling.partitions import spread
from meteospark.schemas import (
    DOUBLE,
    LANDING_SCHEMA,
    REJECTS_SCHEMA,
    STRING,
    TEMPERATURE_COLUMNS,
    schema_of,
)

HTTP_OK = 200
ACCEPTED = "accepted"
NOT_FETCHED = "not_fetched"
_IS_REJECTED = f"outcome NOT IN ('{ACCEPTED}', '{NOT_FETCHED}')"

# The JSON path of each landing column in a response body.
JSON_PATHS = {
    "city_id": "id",
    "city_name": "name",
    "country": "sys.country",
    "latitude": "coord.lat",
    "longitude": "coord.lon",
    "weather_id": "weather[0].id",
    "weather_main": "weather[0].main",
    "weather_description": "weather[0].description",
    "weather_icon": "weather[0].icon",
    "base": "base",
    "temperature": "main.temp",
    "temp_feels_like": "main.feels_like",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "pressure": "main.pressure",
    "humidity": "main.humidity",
    "sea_level": "main.sea_level",
    "grnd_level": "main.grnd_level",
    "visibility": "visibility",
    "wind_speed": "wind.speed",
    "wind_deg": "wind.deg",
    "wind_gust": "wind.gust",
    "rain": "rain.1h",
    "clouds": "clouds.all",
    "observation_time": "dt",
    "sys_type": "sys.type",
    "id": "sys.id",
    "sunrise": "sys.sunrise",
    "sunset": "sys.sunset",
    "timezone": "timezone",
    "observation_id": "id",
    "observation_cod": "cod",
}

# Columns that default to 0 when their path is missing; all others default to null.
ZERO_DEFAULT_COLUMNS = (
    *TEMPERATURE_COLUMNS,
    "wind_gust",
    "rain",
    "clouds",
    "observation_time",
)

# Columns that the star schema load converts, so an explicit null is invalid.
NON_NULLABLE_COLUMNS = (*TEMPERATURE_COLUMNS, "observation_time")

REQUIRED_SECTIONS = ("main", "wind")
OPTIONAL_SECTIONS = ("coord", "sys", "rain", "clouds")
FIRST_CONDITION = "weather[0]"


@dataclass(frozen=True)
class ParseOptions:
    """Opt-in corrections for known defects in API responses.

    ``null_sections`` treats a null coord, sys, rain or clouds as missing. ``quoted_temperatures`` accepts temperatures
    sent as numeric strings. ``millisecond_times`` interprets a timestamp beyond the year 9999 as epoch milliseconds.
    """

    null_sections: bool = False
    quoted_temperatures: bool = False
    millisecond_times: bool = False


STRICT = ParseOptions()


def payload_schema(columns: Iterable[str] = JSON_PATHS) -> StructType:
    """Build the nested payload schema for the given landing columns."""
    sections = defaultdict(dict)
    for column in columns:
        section, _, key = JSON_PATHS[column].rpartition(".")
        sections[section][key] = LANDING_SCHEMA[column].dataType
    fields = sections.pop("", {})
    if FIRST_CONDITION in sections:
        fields["weather"] = ArrayType(schema_of(**sections.pop(FIRST_CONDITION)))
    return schema_of(
        **fields,
        **{
            name: schema_of(**nested_fields) for name, nested_fields in sections.items()
        },
    )


def with_document(responses: DataFrame, predicate: str = "true") -> DataFrame:
    """Parse HTTP 200 bodies matching ``predicate`` into a variant ``document``; ``is_object`` flags a single object.

    JSON allows duplicate keys, with the last value taking precedence. Spark supports this only through a session
    config, which this function enables.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    parsed = responses.selectExpr(
        "*",
        f"IF(status = {HTTP_OK} AND {predicate}, {parse_wrapped_json('body')}, NULL) AS document",
    )
    return parsed.selectExpr(
        "*", f"{is_single_object('body', 'document')} AS is_object"
    )


def with_typed_values(
    responses: DataFrame,
    columns: Collection[str] = JSON_PATHS,
    corrections: ParseOptions = STRICT,
) -> DataFrame:
    """Add a ``typed`` struct of the given landing columns for each JSON object; type mismatches become null."""

    def build_struct_sql(build_value_sql: Callable[[str], str]) -> str:
        values = (
            f"'{column}', {_coerce_value_sql(column, build_value_sql(column), corrections)}"
            for column in columns
        )
        return f"named_struct({', '.join(values)})"

    strict_sql = build_struct_sql(
        lambda column: cast_json_value(
            raw_value_sql(column), LANDING_SCHEMA[column].dataType
        )
    )
    typed_sql = f"CASE WHEN is_plain THEN {build_struct_sql(_payload_field_sql)} WHEN is_object THEN {strict_sql} END"
    payload_sql = parse_json_object(
        f"IF(status = {HTTP_OK}, body, NULL)", payload_schema(columns)
    )
    parsed = responses.selectExpr("*", f"{payload_sql} AS payload").selectExpr(
        "*", evaluate_once(is_plain=_is_cleanly_parsed(columns))
    )
    return with_document(parsed, "NOT is_plain").selectExpr(
        "*", evaluate_once(typed=typed_sql)
    )


def raw_value_sql(column: str) -> str:
    """Build SQL for the raw JSON value of a field that is null in ``typed``; it is null if the path is missing."""
    return _variant_get_sql(JSON_PATHS[column])


def validate_responses(
    responses: DataFrame, corrections: ParseOptions = STRICT
) -> DataFrame:
    """Return one row per response with its ``outcome``, its landing columns and, if it was rejected, its ``body``.

    Each response is validated independently, so one bad payload never fails the whole batch.
    """
    typed = with_typed_values(spread(responses), corrections=corrections)
    validated = typed.selectExpr("*", evaluate_once(outcome=_outcome_sql(corrections)))
    body_sql = f"IF({_IS_REJECTED}, body, NULL) AS body"
    return validated.selectExpr(
        "ingest_seq",
        "polled_at",
        "request_id",
        "outcome",
        body_sql,
        *map(_with_default, JSON_PATHS),
    )


def to_landing_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted responses as landing table rows."""
    return validated.filter(f"outcome = '{ACCEPTED}'").selectExpr(*LANDING_SCHEMA.names)


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the responses that were fetched but failed validation, with their body and reject reason."""
    return (
        validated.filter(_IS_REJECTED)
        .withColumnRenamed("outcome", "reject_reason")
        .selectExpr(*REJECTS_SCHEMA.names)
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Validate responses and flatten the accepted ones into landing rows."""
    return to_landing_rows(validate_responses(responses))


def _payload_field_sql(column: str) -> str:
    return f"payload.{JSON_PATHS[column]}".replace(
        f"payload.{FIRST_CONDITION}", "get(payload.weather, 0)"
    )


def _coerce_value_sql(column: str, value: str, corrections: ParseOptions) -> str:
    if column in TEMPERATURE_COLUMNS and corrections.quoted_temperatures:
        return f"coalesce({value}, {parse_quoted_number(raw_value_sql(column))})"
    if column == "observation_time" and corrections.millisecond_times:
        return f"{value} DIV IF({value} > {LAST_EPOCH_SECOND}, 1000, 1)"
    return value


def _is_cleanly_parsed(columns: Collection[str]) -> str:
    """Build a SQL predicate for an unambiguous parse: all values are reliable and every null is a missing key.

    Spark's JSON reader lets doubles overflow to infinity and accepts any JSON value as a string.
    """
    ambiguity_checks = ["contains(body, 'null')"]
    for column in columns:
        if LANDING_SCHEMA[column].dataType == DOUBLE:
            ambiguity_checks.append(
                f"abs({_payload_field_sql(column)}) = double('inf')"
            )
        elif LANDING_SCHEMA[column].dataType == STRING:
            ambiguity_checks.append(may_be_non_string(_payload_field_sql(column)))
    return f"payload IS NOT NULL AND ({_any_of(ambiguity_checks)}) IS NOT TRUE"


def _outcome_sql(corrections: ParseOptions) -> str:
    """Build SQL that returns a response's first failed validation check, or 'accepted'."""
    has_missing_section = _any_of(
        f"payload.{name} IS NULL AND {_variant_get_sql(name)} IS NULL"
        for name in REQUIRED_SECTIONS
    )
    optional_section_types = (
        ("OBJECT", "VOID") if corrections.null_sections else ("OBJECT",)
    )
    non_object_checks = [
        is_not_json_type(_variant_get_sql(path), "OBJECT")
        for path in (*REQUIRED_SECTIONS, FIRST_CONDITION)
    ]
    non_object_checks += [
        is_not_json_type(_variant_get_sql(path), *optional_section_types)
        for path in OPTIONAL_SECTIONS
    ]
    has_malformed_section = _any_of(
        [
            *non_object_checks,
            is_not_json_type(_variant_get_sql("weather"), "ARRAY", "VOID"),
        ]
    )
    has_explicit_null = _any_of(
        f"is_variant_null({raw_value_sql(column)})" for column in NON_NULLABLE_COLUMNS
    )
    has_type_mismatch = _any_of(
        f"typed.{column} IS NULL AND {is_not_json_type(raw_value_sql(column), 'VOID')}"
        for column in JSON_PATHS
    )
    return f"""
        CASE
            WHEN NOT status <=> {HTTP_OK} THEN '{NOT_FETCHED}'
            WHEN typed IS NULL THEN 'not_json'
            WHEN {has_missing_section} THEN 'missing_section'
            WHEN NOT is_plain AND ({has_malformed_section}) THEN 'bad_section'
            WHEN NOT is_plain AND ({has_explicit_null}) THEN 'null_value'
            WHEN NOT is_plain AND ({has_type_mismatch}) THEN 'wrong_type'
            WHEN typed.observation_time NOT BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND} THEN 'bad_time'
            ELSE '{ACCEPTED}'
        END"""


def _with_default(column: str) -> str:
    default = (
        f"IF({raw_value_sql(column)} IS NULL, 0, NULL)"
        if column in ZERO_DEFAULT_COLUMNS
        else "NULL"
    )
    return f"coalesce(typed.{column}, {default}) AS {column}"


def _variant_get_sql(path: str) -> str:
    return f"try_variant_get(document, '$[0].{path}')"


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)
