"""Streaming tables with one row per city.

These are Spark streaming aggregations. Their state has one entry per city, about the size of a single poll, so each
micro-batch overwrites the whole table. The write is idempotent, so a batch can safely be replayed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meteospark.functions.numbers import round_mean
from meteospark.functions.times import time_literal
from meteospark.operators.display import latest_conditions
from meteospark.operators.selection import DEFAULT_START
from meteospark.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema_of
from meteospark.sources.tables import VersionedTable
from meteospark.streaming.inbox import build_foreach_batch_writer

LATEST_CONDITIONS_SCHEMA = schema_of(
    city_id=BIGINT,
    ingest_seq=BIGINT,
    city_name=STRING,
    observed_at=TIMESTAMP,
    temperature=DOUBLE,
    weather_condition=STRING,
    humidity=INT,
    wind_speed=DOUBLE,
)
CITY_REPORT_SCHEMA = schema_of(
    city_name=STRING,
    readings=BIGINT,
    avg_temperature=DOUBLE,
    avg_cloud_coverage=DOUBLE,
    max_wind_speed=DOUBLE,
    rainy_days=BIGINT,
)

_TOTAL_AGGREGATES = {
    "readings": "count(*)",
    "temperature_sum": "sum(nanvl(temperature, NULL))",
    "temperature_count": "count(nanvl(temperature, NULL))",
    "clouds_sum": "sum(nanvl(clouds, NULL))",
    "clouds_count": "count(nanvl(clouds, NULL))",
}


def latest_conditions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``keep_latest_conditions``."""
    return VersionedTable(spark, path, LATEST_CONDITIONS_SCHEMA)


def keep_latest_conditions(landing: DataFrame, path: str) -> DataStreamWriter:
    """Maintain the latest reading for each city from a stream of landing rows."""
    table = latest_conditions_table(landing.sparkSession, path)
    return build_foreach_batch_writer(
        latest_conditions(landing), path, lambda batch, _: table.replace(batch)
    ).outputMode("complete")


def city_report_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table maintained by ``keep_city_report``."""
    return VersionedTable(spark, path, CITY_REPORT_SCHEMA)


def keep_city_report(
    facts: DataFrame,
    path: str,
    cities: DataFrame,
    conditions: DataFrame,
    since: date = DEFAULT_START,
) -> DataStreamWriter:
    """Maintain the per-city report metrics from a stream of facts.

    Totals are aggregated by city id and joined to city names only on write, so a high-volume city cannot skew the join.
    Each city's set of rainy dates is bounded by the number of calendar days.
    """
    filtered_facts = facts.filter(
        F.col("observation_time") >= time_literal(since)
    ).join(conditions, "weather_id", "left_semi")
    totals = filtered_facts.groupBy("city_id").agg(
        *(
            F.expr(f"{agg_expr} AS {name}")
            for name, agg_expr in _TOTAL_AGGREGATES.items()
        ),
        F.expr("max(nanvl(wind_speed, NULL)) AS max_wind_speed"),
        F.expr(
            "collect_set(IF(nanvl(rain, 0) > 0, date(observation_time), NULL)) AS rainy_dates"
        ),
    )
    table = city_report_table(facts.sparkSession, path)
    return build_foreach_batch_writer(
        totals,
        path,
        lambda batch, _: table.replace(_aggregate_by_city_name(batch, cities)),
    ).outputMode("complete")


def _aggregate_by_city_name(totals: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up per-id totals by city name.

    Exploding the rainy dates duplicates an id's totals, so only its first row is summed to avoid double counting.
    """
    totals_with_names = totals.join(cities.filter("city_name IS NOT NULL"), "city_id")
    totals_by_name = (
        totals_with_names.selectExpr(
            "*", "posexplode_outer(rainy_dates) AS (place, rainy_date)"
        )
        .groupBy("city_name")
        .agg(
            *(
                F.expr(f"sum(IF(place > 0, NULL, {name})) AS {name}")
                for name in _TOTAL_AGGREGATES
            ),
            F.max("max_wind_speed").alias("max_wind_speed"),
            F.countDistinct("rainy_date").alias("rainy_days"),
        )
    )
    return totals_by_name.withColumns(
        {
            "avg_temperature": round_mean(
                F.expr("try_divide(temperature_sum, temperature_count)")
            ),
            "avg_cloud_coverage": round_mean(
                F.expr("try_divide(clouds_sum, clouds_count)")
            ),
        }
    )
