"""Streaming tables that grow over time.

Readings can arrive arbitrarily late, so no watermark could bound a state store. Instead the target table is the state:
it is partitioned by day, and a micro-batch reads and writes only the partitions it can affect. Each table tracks its
committed batches, so a batch that is replayed after a restart is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meteospark.functions.times import to_calendar_date, hour_start, hours
from meteospark.operators.episodes import (
    EPISODE_SCHEMA,
    EPISODE_GAP_HOURS,
    build_partial_episodes,
    merge_episodes,
)
from meteospark.operators.extremes import SPIKE_THRESHOLD, is_spike
from meteospark.operators.payloads import flatten_responses
from meteospark.operators.selection import (
    observation_day,
    filter_valid_readings,
    filter_valid_time,
)
from meteospark.operators.star import to_records
from meteospark.schemas import BIGINT, DOUBLE, OBS_DATE, STRING, TIMESTAMP, schema_of
from meteospark.session import cached, materialize
from meteospark.sources.tables import (
    AppendTable,
    VersionedTable,
    collect_partition_dates,
    in_partition_dates,
)
from meteospark.streaming.inbox import build_foreach_batch_writer

HOURLY_TREND = schema_of(
    country=STRING,
    hour_start=TIMESTAMP,
    readings=BIGINT,
    avg_temperature=DOUBLE,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
)
ALERTS = schema_of(city_id=BIGINT, observation_time=TIMESTAMP, temperature=DOUBLE)

# Compact the alerts table at this many uncompacted batches, to bound the number of directories each batch scans.
MAX_WAITING_BATCHES = 24


def hourly_trend_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``keep_hourly_trend``."""
    return VersionedTable(
        spark, path, HOURLY_TREND, to_calendar_date(F.col("hour_start"))
    )


def keep_hourly_trend(wide: DataFrame, path: str) -> DataStreamWriter:
    """Maintain temperature aggregates per country and hour, updating past hours when late readings arrive."""
    return _build_merge_writer(wide, path, hourly_trend_table, _merge_trend)


def episodes_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``keep_rain_episodes``, partitioned by each episode's current end date."""
    return VersionedTable(
        spark, path, EPISODE_SCHEMA, to_calendar_date(F.col("ended_at"))
    )


def keep_rain_episodes(facts: DataFrame, path: str) -> DataStreamWriter:
    """Maintain each city's rain episodes, extending open episodes and merging those bridged by a late reading."""
    return _build_merge_writer(facts, path, episodes_table, _merge_episodes)


def alerts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table that ``raise_spike_alerts`` appends to."""
    return AppendTable(spark, path, ALERTS, observation_day())


def raise_spike_alerts(
    replies: DataFrame, path: str, threshold: float = SPIKE_THRESHOLD
) -> DataStreamWriter:
    """Append one alert per reading above the threshold, deduplicating within and across batches."""

    def process_batch(batch: DataFrame, number: int) -> None:
        alerts = alerts_table(batch.sparkSession, path)
        records = filter_valid_time(to_records(flatten_responses(batch)))
        spikes = (
            records.filter(F.col("city_id").isNotNull() & is_spike(threshold))
            .select(*ALERTS.names)
            .distinct()
        )
        with cached(spikes):
            existing_alerts = alerts.read_days(
                collect_partition_dates(spikes, alerts.day)
            )
            alerts.append(
                spikes.join(existing_alerts, ALERTS.names, "left_anti"),
                f"stream-{number}",
            )
        if len(alerts.waiting_batches()) >= MAX_WAITING_BATCHES:
            alerts.compact()

    return build_foreach_batch_writer(replies, path, process_batch)


def _build_merge_writer(
    stream: DataFrame,
    path: str,
    open_table: Callable[[SparkSession, str], VersionedTable],
    merge: Callable[[DataFrame, VersionedTable, int], None],
) -> DataStreamWriter:
    def process_batch(batch: DataFrame, number: int) -> None:
        table = open_table(batch.sparkSession, path)
        if number > table.version().made_from.get("batch", -1):
            merge(batch, table, number)

    return build_foreach_batch_writer(stream, path, process_batch)


def _merge_trend(batch: DataFrame, table: VersionedTable, number: int) -> None:
    per_reading_stats = (
        filter_valid_readings(batch)
        .filter("country IS NOT NULL")
        .select(
            "country",
            hour_start(F.col("observation_time")).alias("hour_start"),
            F.lit(1).alias("readings"),
            *(
                F.col("temperature").alias(f"{stat}_temperature")
                for stat in ("avg", "min", "max")
            ),
        )
    )
    with cached(_aggregate_by_country_and_hour(per_reading_stats)) as batch_stats:
        existing_stats = table.read_days(
            collect_partition_dates(batch_stats, table.day)
        ).drop(OBS_DATE)
        table.replace_days(
            _aggregate_by_country_and_hour(existing_stats.unionByName(batch_stats)),
            batch=number,
        )


def _aggregate_by_country_and_hour(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("country", "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.expr("sum(avg_temperature * readings) / sum(readings) AS avg_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )


def _merge_episodes(batch: DataFrame, table: VersionedTable, number: int) -> None:
    """Merge new partial episodes with existing ones within the episode gap, rewriting only the affected partitions.

    Episodes are partitioned by end date, so the longest duration so far bounds how many later partitions to scan.
    """
    partial_episodes = materialize(build_partial_episodes(batch))
    max_duration_days = table.version().made_from.get("longest_days", 0)
    merge_windows = partial_episodes.select(
        F.col("city_id").alias("city"),
        (F.col("started_at") - hours(EPISODE_GAP_HOURS)).alias("after"),
        (F.col("ended_at") + hours(EPISODE_GAP_HOURS)).alias("before"),
    )
    day_ranges = merge_windows.select(
        *(
            F.unix_date(to_calendar_date(F.col(bound))).alias(bound)
            for bound in ("after", "before")
        )
    ).distinct()
    epoch_days = day_ranges.select(
        F.explode(F.sequence("after", F.col("before") + max_duration_days)).alias("day")
    )
    if not (
        candidate_dates := collect_partition_dates(
            epoch_days, F.date_from_unix_date("day")
        )
    ):
        return

    existing = table.read_days(candidate_dates)
    overlap_condition = F.expr(
        "city_id = city AND ended_at > after AND started_at < before"
    )
    overlapping = materialize(
        existing.join(merge_windows, overlap_condition, "left_semi")
    )
    affected_dates = collect_partition_dates(overlapping, F.col(OBS_DATE))
    merged = materialize(
        merge_episodes(overlapping.drop(OBS_DATE).unionByName(partial_episodes))
    )
    unchanged = (
        existing.filter(in_partition_dates(F.col(OBS_DATE), affected_dates))
        .join(merge_windows, overlap_condition, "left_anti")
        .drop(OBS_DATE)
    )
    max_duration_days = max(
        max_duration_days,
        merged.select(F.max(F.datediff("ended_at", "started_at"))).first()[0],
    )
    table.amend(
        merged.unionByName(unchanged),
        affected_dates,
        batch=number,
        longest_days=max_duration_days,
    )
