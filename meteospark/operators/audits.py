"""Data quality audits of the stored tables: missing values, range violations, late data and layer reconciliation."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import is_number
from meteospark.functions.times import (
    date_literal,
    to_calendar_date,
    epoch_to_time,
    next_midnight,
    seconds_between,
)
from meteospark.operators.selection import DateRange, filter_valid_epoch
from meteospark.schemas import TEMPERATURE_COLUMNS, require_columns

# A day is archived this long after it ends.
ARCHIVE_DELAY = timedelta(minutes=30)

CHECKED_COLUMNS = ("city_name", "temp_max", "temp_min", "observation_time")

# The inclusive (min, max) range of plausible values for each measure.
PLAUSIBLE_RANGES = {
    **dict.fromkeys(TEMPERATURE_COLUMNS, (-90, 60)),
    "humidity": (0, 100),
    "wind_speed": (0, sys.float_info.max),
    "wind_deg": (0, 360),
    "rain": (0, sys.float_info.max),
    "clouds": (0, 100),
}


def input_checks(wide: DataFrame, date_ranges: Sequence[DateRange]) -> DataFrame:
    """Check in a single scan whether each date range has the rows, conditions and wind data a report needs."""
    require_columns(wide.columns, CHECKED_COLUMNS)
    has_condition = F.col("weather_condition").isNotNull()
    has_wind = is_number(F.col("wind_speed"))
    checks = []
    for date_range in date_ranges:
        in_range = date_range.holds(F.col("observation_time"))
        checks.append(
            F.struct(
                date_literal(date_range.start).alias("start_date"),
                date_literal(date_range.end).alias("end_date"),
                F.count("*").alias("table_rows"),
                F.count_if(in_range).alias("range_rows"),
                F.count_if(in_range & has_condition).alias("condition_rows"),
                F.count_if(in_range & has_wind).alias("wind_rows"),
            )
        )
    status_sql = """
        CASE 0
            WHEN table_rows THEN 'empty_table'
            WHEN range_rows THEN 'empty_range'
            WHEN condition_rows THEN 'no_conditions'
            WHEN wind_rows THEN 'no_wind'
            ELSE 'ok'
        END AS status"""
    return (
        wide.agg(F.array(*checks).alias("checks"))
        .selectExpr("inline(checks)")
        .selectExpr("*", status_sql)
    )


def quality_profile(wide: DataFrame) -> DataFrame:
    """Count the missing, implausible and plausible values per date and measure.

    All measures are aggregated first and unpivoted afterwards, to avoid exploding the input rows.
    """
    profiles = []
    for measure, (low, high) in PLAUSIBLE_RANGES.items():
        plausible_sql = (
            f"IF({measure} BETWEEN {low} AND {high}, double({measure}), NULL)"
        )
        profiles.append(f"""struct(
                '{measure}' AS measure,
                count(*) - count(nanvl({measure}, NULL)) AS missing,
                count(nanvl({measure}, NULL)) - count({plausible_sql}) AS implausible,
                count({plausible_sql}) AS plausible,
                min({plausible_sql}) AS min_value,
                max({plausible_sql}) AS max_value)""")
    by_day = wide.filter("observation_time IS NOT NULL").groupBy(
        F.expr("date(observation_time) AS day")
    )
    return by_day.agg(F.expr(f"array({', '.join(profiles)}) AS profiles")).selectExpr(
        "day", "inline(profiles)"
    )


def find_late_readings(
    landing: DataFrame, archive_delay: timedelta = ARCHIVE_DELAY
) -> DataFrame:
    """Summarize late-arriving readings per UTC date: those polled after their date was archived."""
    observed_at = epoch_to_time(F.col("observation_time"))
    polled_at = F.col("polled_at")
    delay = F.when(
        polled_at > next_midnight(observed_at) + F.lit(archive_delay),
        seconds_between(observed_at, polled_at),
    )
    return (
        filter_valid_epoch(landing)
        .select(
            to_calendar_date(observed_at).alias("day"), "city_id", delay.alias("delay")
        )
        .groupBy("day")
        .agg(
            F.count("*").alias("row_count"),
            F.count("delay").alias("missed_rows"),
            F.expr("count(DISTINCT nvl2(delay, city_id, NULL)) AS missed_cities"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def reconcile_layers(landing: DataFrame, facts: DataFrame) -> DataFrame:
    """Count matched, unmatched and duplicated records per date across the landing and fact tables.

    Uses a union and an aggregation instead of a full outer join, so duplicate keys cannot cause join fan-out.
    """
    time = F.col("observation_time")
    landing_keys = landing.select(
        "ingest_seq",
        F.lit(True).alias("landed"),
        to_calendar_date(epoch_to_time(time)).alias("day"),
    )
    fact_keys = facts.select(
        "ingest_seq", F.lit(False).alias("landed"), to_calendar_date(time).alias("day")
    )
    counts_by_key = (
        landing_keys.unionByName(fact_keys)
        .groupBy("ingest_seq")
        .agg(
            F.max_by("day", "landed").alias("day"),
            F.expr("count_if(landed) AS raw_rows"),
            F.expr("count_if(NOT landed) AS fact_rows"),
        )
    )
    return (
        counts_by_key.filter("year(day) BETWEEN 1 AND 9999")
        .groupBy("day")
        .agg(
            F.expr("count_if(raw_rows > 0 AND fact_rows > 0) AS in_both"),
            F.expr("count_if(fact_rows = 0) AS only_raw"),
            F.expr("count_if(raw_rows = 0) AS only_facts"),
            F.expr("count_if(raw_rows > 1 OR fact_rows > 1) AS written_twice"),
        )
    )
