"""Approximate distinct counts of cities and readings over any period, using daily HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.times import date_literal
from meteospark.schemas import BIGINT, BINARY, DATE, schema_of

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14

DAILY_COVERAGE_SCHEMA = schema_of(
    day=DATE, row_count=BIGINT, cities=BINARY, readings=BINARY
)


def daily_coverage(wide: DataFrame) -> DataFrame:
    """Return each date's exact row count and HLL sketches of its cities and (city, timestamp) pairs."""
    return (
        wide.filter("observation_time IS NOT NULL")
        .groupBy(F.expr("date(observation_time) AS day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("city_id", SKETCH_PRECISION).alias("cities"),
            F.hll_sketch_agg(
                F.xxhash64("city_id", "observation_time"), SKETCH_PRECISION
            ).alias("readings"),
        )
    )


def coverage_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up coverage counts by day (yyyy-MM-dd), by month (yyyy-MM) and over the full history ('all')."""
    period_sql = "explode(array(string(day), substring_index(string(day), '-', 2), 'all')) AS period"
    return (
        daily_sketches.selectExpr("*", period_sql)
        .groupBy("period")
        .agg(*_coverage_aggregates())
    )


def coverage_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row of coverage counts for an inclusive date range."""
    return daily_sketches.filter(
        F.col("day").between(date_literal(start_date), date_literal(end_date))
    ).agg(*_coverage_aggregates())


def _coverage_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("city_count"),
        F.hll_sketch_estimate(F.hll_union_agg("readings")).alias("reading_count"),
    ]
