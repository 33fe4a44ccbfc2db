"""Ingestion queries from API polling to the wide table, both end to end and as individual steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import payloads, star
from meteospark.operators.selection import DateRange
from meteospark.plans import loading, polling, reports
from meteospark.scaling.joins import lookup_join
from meteospark.schemas import OBS_DATE, WIDE_SCHEMA
from meteospark.session import materialize, new_scratch_path
from meteospark.sources.extracts import extract_path, read_extract, read_star_schema
from meteospark.sources.service import RecordedService
from meteospark.sources.warehouse import Warehouse

REPLY_RANGE = DateRange(date(2024, 1, 1), date(2024, 2, 1))
BATCH = "replies"


def poll_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded poll for the requested cities and return the landed responses."""
    inbox_path = new_scratch_path(spark, "inbox")
    service = RecordedService(read_extract(spark, data_dir, "api_responses"))
    polling.poll(
        read_extract(spark, data_dir, "city_requests"),
        service,
        "unused by a recording",
        inbox_path,
    )
    return polling.read_landed_responses(spark, inbox_path).select(
        "polled_at", "request_id", "place", "ingest_seq", "body"
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the API responses, store the rejects and return each response's outcome."""
    validated = payloads.validate_responses(
        read_extract(spark, data_dir, "api_responses")
    )
    outcomes = materialize(validated.drop(*payloads.JSON_PATHS))
    Warehouse.scratch(spark).rejects.append(
        payloads.get_rejected_responses(outcomes), BATCH
    )
    return outcomes.select("ingest_seq", "request_id", "outcome")


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the API responses into landing rows without writing them."""
    return payloads.flatten_responses(read_extract(spark, data_dir, "api_responses"))


def land_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the flattened responses to a copy of the landing table and return the appended rows."""
    warehouse = Warehouse.scratch(spark).import_tables(
        landing=read_extract(spark, data_dir, "raw_data")
    )
    loading.land_replies(
        warehouse, read_extract(spark, data_dir, "api_responses"), BATCH
    )
    return warehouse.landing.read([BATCH]).drop(OBS_DATE)


def transform_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the landing rows to records with Celsius temperatures and wall-clock timestamps."""
    return star.to_records(read_extract(spark, data_dir, "raw_data"))


def upsert_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing rows into a copy of the city dimension and return the updated dimension."""
    warehouse = Warehouse.scratch(spark).import_tables(
        cities=read_extract(spark, data_dir, "cities")
    )
    loading.upsert(
        warehouse.cities, star.CITY, read_extract(spark, data_dir, "raw_data")
    )
    return warehouse.cities.read().drop("ingest_seq")


def upsert_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing rows into a copy of the condition dimension and return the updated dimension."""
    warehouse = Warehouse.scratch(spark).import_tables(
        conditions=read_extract(spark, data_dir, "weather")
    )
    loading.upsert(
        warehouse.conditions, star.CONDITION, read_extract(spark, data_dir, "raw_data")
    )
    return warehouse.conditions.read().drop("ingest_seq")


def append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts from the responses to a copy of the fact table without deduplicating, and return the table."""
    warehouse = Warehouse.scratch(spark).import_tables(
        facts=read_extract(spark, data_dir, "weather_observations")
    )
    warehouse.facts.append(
        star.to_facts(star.to_records(flatten_payload(spark, data_dir))), BATCH
    )
    return warehouse.facts.read().drop(OBS_DATE)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all facts to the current dimensions without writing the result."""
    return star.star_join(**read_star_schema(spark, data_dir))


def rebuild_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the wide table by joining all facts to the current dimensions."""
    wide_table = Warehouse.scratch(spark).wide
    wide_table.replace(star_join(spark, data_dir))
    return wide_table.read().drop(OBS_DATE)


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses as one batch into copies of the stored tables and return the wide table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loading.hourly_load(warehouse, extract_path(data_dir, "api_responses"), BATCH)
    return warehouse.wide.read().drop(OBS_DATE)


def reload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses, reprocess the rejects with all parse corrections enabled and return the recovered facts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loading.load_batch(warehouse, read_extract(spark, data_dir, "api_responses"), BATCH)
    reject_reasons = (
        warehouse.rejects.read()
        .selectExpr("ingest_seq", "reject_reason AS old_reason")
        .distinct()
    )
    parse_options = payloads.ParseOptions(
        null_sections=True, quoted_temperatures=True, millisecond_times=True
    )
    facts = loading.reload_rejects(warehouse, parse_options).join(
        reject_reasons, "ingest_seq"
    )
    for dimension, join_key in (
        (warehouse.cities, "city_id"),
        (warehouse.conditions, "weather_id"),
    ):
        facts = lookup_join(
            facts, dimension.read().drop("ingest_seq"), join_key, how="left"
        )
    excluded = ("country", "latitude", "longitude", "weather_description")
    return facts.select(
        "ingest_seq",
        "old_reason",
        *(name for name in WIDE_SCHEMA.names[1:] if name not in excluded),
    )


def payloads_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average temperature, humidity and wind speed per city from the responses, without writing tables."""
    return reports.metrics_from_responses(
        read_extract(spark, data_dir, "api_responses"), REPLY_RANGE
    )


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the landing table and star schema in ``data_dir``."""
    return Warehouse.scratch(spark).import_tables(
        read_extract(spark, data_dir, "raw_data"), **read_star_schema(spark, data_dir)
    )
