"""Read a directory of plain Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meteospark import schemas

EXTRACT_SCHEMAS = {
    "city_requests": schemas.REQUESTS_SCHEMA,
    "api_responses": schemas.RESPONSES_SCHEMA,
    "raw_data": schemas.LANDING_SCHEMA,
    "cities": schemas.CITIES_SCHEMA,
    "weather": schemas.CONDITIONS_SCHEMA,
    "weather_observations": schemas.FACTS_SCHEMA,
    "wide_observations": schemas.WIDE_SCHEMA,
    "export_lines": schemas.EXPORT_LINES_SCHEMA,
}


def extract_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_extract(
    spark: SparkSession, data_dir: str, table_name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    Spark fills missing columns with nulls, so ``required`` columns are validated against the files' own schema.
    """
    path = extract_path(data_dir, table_name)
    if required:
        schemas.require_columns(spark.read.parquet(path).columns, required)
    return spark.read.schema(EXTRACT_SCHEMAS[table_name]).parquet(path)


def read_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide table."""
    return read_extract(spark, data_dir, "wide_observations")


def read_star_schema(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the star schema tables, keyed by the operators' parameter names."""
    table_names = {
        "facts": "weather_observations",
        "cities": "cities",
        "conditions": "weather",
    }
    return {
        param_name: read_extract(spark, data_dir, table_name)
        for param_name, table_name in table_names.items()
    }
