"""Audit and maintenance queries for the warehouse tables and API polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteospark.operators import audits, history, polls, star
from meteospark.plans import maintenance
from meteospark.schemas import (
    CITIES_SCHEMA,
    CONDITIONS_SCHEMA,
    LANDING_SCHEMA,
    OBS_DATE,
    TEMPERATURE_COLUMNS,
    WIDE_SCHEMA,
)
from meteospark.session import new_scratch_path
from meteospark.sources.extracts import read_extract, read_star_schema, read_wide
from meteospark.sources.tables import VersionedTable
from meteospark.sources.warehouse import Warehouse

LAST_COMPACTED_BATCH = "poll-2024-01-28-23"


def late_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the readings that arrived after that day was archived."""
    return audits.find_late_readings(read_extract(spark, data_dir, "raw_data"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing and fact tables by day, counting readings present in only one of them."""
    landing = read_extract(spark, data_dir, "raw_data")
    facts = read_extract(spark, data_dir, "weather_observations")
    return audits.reconcile_layers(landing, facts)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts excluded from the wide table, with the status of each dimension key."""
    return star.orphan_facts(**read_star_schema(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, implausible and plausible values per day and measure."""
    return audits.quality_profile(read_wide(spark, data_dir))


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed, throttled and unanswered requests per poll."""
    requests = read_extract(spark, data_dir, "city_requests")
    responses = read_extract(spark, data_dir, "api_responses")
    return polls.poll_health(requests, responses)


def request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested name to a city, identifying unresolved and duplicate requests."""
    requests = read_extract(spark, data_dir, "city_requests")
    responses = read_extract(spark, data_dir, "api_responses")
    return polls.request_resolution(requests, responses)


def reply_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in API responses, including fields that are not ingested."""
    return polls.reply_field_profile(read_extract(spark, data_dir, "api_responses"))


def city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each city's name, country and coordinates."""
    return history.city_history(read_extract(spark, data_dir, "raw_data"))


def backfill_missing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the fact table from the landing table and return the inserted facts."""
    warehouse = Warehouse.scratch(spark).import_tables(
        facts=read_extract(spark, data_dir, "weather_observations")
    )
    return maintenance.backfill_facts(
        warehouse, read_extract(spark, data_dir, "raw_data")
    ).drop(OBS_DATE)


def compact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly landing batches, compact older ones, replay the first and last, and return daily storage stats."""
    raw_df = read_extract(spark, data_dir, "raw_data")
    table = Warehouse.scratch(spark).landing
    batch_id = F.expr(
        "'poll-' || replace(substring_index(string(polled_at), ':', 1), ' ', '-')"
    )
    table.append_batches(raw_df, batch_id)
    table.compact(through=LAST_COMPACTED_BATCH)
    batch_ids = table.batches()
    for replayed_id in batch_ids[:1] + batch_ids[-1:]:
        table.append(raw_df.filter(batch_id == replayed_id), replayed_id)
    return maintenance.storage_by_day(table)


def relabel_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the wide table with the landing table's latest dimension attributes and return the changed rows."""
    wide = read_wide(spark, data_dir)
    landing = read_extract(spark, data_dir, "raw_data")
    changed = maintenance.relabel_wide(
        wide, landing, _scratch_table(spark, WIDE_SCHEMA)
    )
    return changed.select(
        "ingest_seq",
        *CITIES_SCHEMA.names,
        *CONDITIONS_SCHEMA.names,
        "city_changed",
        "condition_changed",
    )


def distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings deduplicated by city and time, and return their main measures and occurrence counts."""
    readings = maintenance.compact_readings(
        read_wide(spark, data_dir), new_scratch_path(spark, "readings")
    ).read()
    measures = ("temperature", "humidity", "wind_speed", "rain")
    return readings.select(
        "city_id",
        "observation_time",
        "ingest_seq",
        "weather_id",
        *measures,
        "copies",
        "conflicting",
    )


def repair_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the wide table with Kelvin values converted and sentinel values nulled, and return its temperatures."""
    repaired = maintenance.repair_temperatures(
        read_wide(spark, data_dir), _scratch_table(spark, WIDE_SCHEMA)
    )
    return repaired.select(
        "ingest_seq",
        "city_id",
        "observation_time",
        *TEMPERATURE_COLUMNS,
        "converted",
        "cleared",
    )


def repair_swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landing table with swapped coordinates corrected and return the corrected rows."""
    landing = read_extract(spark, data_dir, "raw_data")
    cities = read_extract(spark, data_dir, "cities")
    repaired = maintenance.repair_coordinates(
        landing, cities, _scratch_table(spark, LANDING_SCHEMA)
    )
    return repaired.select(
        "ingest_seq", "polled_at", "city_id", "latitude", "longitude"
    )


def _scratch_table(spark: SparkSession, schema: StructType) -> VersionedTable:
    """Create a scratch target table, unpartitioned like the source tables so that repairs avoid a shuffle."""
    return VersionedTable(spark, new_scratch_path(spark, "repaired"), schema)
