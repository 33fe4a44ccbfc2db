"""Gap-based sessionization of each city's rainy readings into rain episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.times import to_epoch_hour, hours
from meteospark.operators.series import rainy_readings
from meteospark.schemas import BIGINT, DOUBLE, TIMESTAMP, schema_of

# A gap of at least this many hours ends an episode.
EPISODE_GAP_HOURS = 3

EPISODE_SCHEMA = schema_of(
    city_id=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    readings=BIGINT,
    peak_rain=DOUBLE,
)


def build_partial_episodes(facts: DataFrame) -> DataFrame:
    """Pre-aggregate rainy readings per city and time bucket. A bucket is too short to span an episode-ending gap."""
    time = F.col("observation_time")
    singleton_episodes = rainy_readings(facts).withColumns(
        {
            "started_at": time,
            "ended_at": time,
            "readings": F.lit(1),
            "peak_rain": F.col("rain"),
        }
    )
    time_bucket = F.floor(to_epoch_hour(time) / EPISODE_GAP_HOURS).alias("block")
    return (
        singleton_episodes.groupBy("city_id", time_bucket)
        .agg(*_episode_aggregates())
        .drop("block")
    )


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge partial or complete episodes that overlap or are less than ``EPISODE_GAP_HOURS`` apart."""
    city_window = Window.partitionBy("city_id").orderBy("started_at", "ended_at")
    latest_end = F.max("ended_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "after_pause", F.col("started_at") >= latest_end + hours(EPISODE_GAP_HOURS)
        )
        .withColumn("episode", F.count_if("after_pause").over(city_window))
        .groupBy("city_id", "episode")
        .agg(*_episode_aggregates())
        .drop("episode")
    )


def _episode_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.max("peak_rain").alias("peak_rain"),
    ]
