"""Maintenance jobs that repair historical data and update summary tables.

A repair writes a new version of its target, which may also be its source table, and returns the changes.
Load jobs derive the wide table from the fact table, so repair external data before importing it into a warehouse.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.operators import coverage, repairs, star, summaries
from meteospark.operators.selection import observation_day
from meteospark.schemas import OBS_DATE
from meteospark.session import cached, materialize, run_concurrently
from meteospark.sources.tables import BATCH_COLUMN, AppendTable, VersionedTable
from meteospark.sources.warehouse import Warehouse


def backfill_facts(
    warehouse: Warehouse, landing_df: DataFrame, timezone: str = "UTC"
) -> DataFrame:
    """Append landing records that are missing from the fact table and return the appended facts."""
    batch_ids = warehouse.facts.batches()
    batch_id = f"backfill-{len(batch_ids)}"
    warehouse.facts.append(
        repairs.find_missing_facts(
            landing_df, warehouse.facts.read(batch_ids), timezone
        ),
        batch_id,
    )
    return warehouse.facts.read([batch_id])


def compact_warehouse(
    warehouse: Warehouse, last_batch_id: str | None = None
) -> dict[str, list[str]]:
    """Compact the append-only tables, up to ``last_batch_id`` if given, and return the merged batch IDs by table."""
    tables = {
        "rejects": warehouse.rejects,
        "raw_data": warehouse.landing,
        "weather_observations": warehouse.facts,
    }
    compaction_jobs = (
        partial(table.compact, last_batch_id) for table in tables.values()
    )
    return dict(zip(tables, run_concurrently(warehouse.spark, compaction_jobs)))


def storage_by_day(table: AppendTable) -> DataFrame:
    """Count compacted rows, uncompacted rows, distinct records, merged batches and compacted files per day."""
    compacted_df = table.compacted.read().withColumn("file", F.input_file_name())
    combined_df = compacted_df.unionByName(
        table.read(table.waiting_batches()), allowMissingColumns=True
    )
    return combined_df.groupBy(
        F.coalesce(F.col(OBS_DATE).cast("string"), F.lit("undated")).alias("day")
    ).agg(
        F.count("file").alias("compacted_rows"),
        F.count_if(F.col("file").isNull()).alias("waiting_rows"),
        F.countDistinct("ingest_seq").alias("records"),
        F.countDistinct(BATCH_COLUMN).alias("merged_batches"),
        F.countDistinct("file").alias("files"),
    )


def relabel_wide(
    wide: DataFrame, landing_df: DataFrame, target: VersionedTable
) -> DataFrame:
    """Write the wide table with a landing batch's latest city and condition labels and return the changed rows."""
    relabelled_df = star.relabel(
        wide,
        materialize(star.CITY.latest(landing_df)),
        materialize(star.CONDITION.latest(landing_df)),
    )
    target.replace(relabelled_df)
    return relabelled_df.filter("city_changed OR condition_changed")


def repair_temperatures(wide: DataFrame, target: VersionedTable) -> DataFrame:
    """Write the wide table with repaired temperatures and return every row with its repair count."""
    repaired_df = repairs.repair_temperatures(wide)
    target.replace(repaired_df)
    return repaired_df


def repair_coordinates(
    landing_df: DataFrame, cities: DataFrame, target: VersionedTable
) -> DataFrame:
    """Write the landing table with swapped coordinates corrected and return the corrected rows."""
    repaired_df = repairs.repair_coordinates(landing_df, cities)
    target.replace(repaired_df)
    return repaired_df.filter("swapped")


def compact_readings(wide: DataFrame, path: str) -> VersionedTable:
    """Deduplicate readings by city and timestamp into a separate table, partitioned by day if the input is."""
    deduplicated_df = repairs.distinct_readings(wide)
    table = VersionedTable(
        wide.sparkSession,
        path,
        deduplicated_df.schema,
        observation_day() if OBS_DATE in wide.columns else None,
    )
    table.replace(deduplicated_df)
    return table


def update_daily_summary(wide: DataFrame, path: str) -> VersionedTable:
    """Overwrite the per-city summary for each input day. The input must cover whole days; other days are preserved."""
    table = VersionedTable(
        wide.sparkSession, path, summaries.DAILY_SUMMARY_SCHEMA, F.col("day")
    )
    table.replace_days(summaries.daily_city_summary(wide))
    return table


def update_daily_coverage(wide: DataFrame, path: str) -> VersionedTable:
    """Upsert coverage sketches by day. The input must cover whole days; other days are preserved."""
    table = VersionedTable(wide.sparkSession, path, coverage.DAILY_COVERAGE_SCHEMA)
    with cached(coverage.daily_coverage(wide)) as updates_df:
        table.replace(
            updates_df.unionByName(table.read().join(updates_df, "day", "left_anti"))
        )
    return table
