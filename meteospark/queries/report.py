"""Queries for the full date-range report and its individual analyses."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from meteospark.functions.times import date_literal
from meteospark.operators import audits, display, extremes, summaries
from meteospark.operators.selection import (
    DateRange,
    filter_by_date_range,
    normalize_input,
)
from meteospark.operators.tallies import PartialAggregates
from meteospark.plans import reports
from meteospark.session import run_concurrently
from meteospark.sources.extracts import read_extract, read_wide

REPORT_RANGE = DateRange(date(2024, 1, 1), date(2024, 1, 25))
CHECKED_RANGES = (
    REPORT_RANGE,
    DateRange(date(2024, 1, 25), date(2024, 1, 25)),
    DateRange(date(2023, 1, 1), date(2023, 6, 30)),
)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all twelve analyses and return the results in long format, one row per value."""
    wide = read_extract(
        spark, data_dir, "wide_observations", required=reports.REPORT_COLUMNS
    )
    return reports.analysis_report(
        wide, REPORT_RANGE.start, REPORT_RANGE.end
    ).as_one_table()


def input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each range in ``CHECKED_RANGES`` has rows, conditions and wind data to report on."""
    wide = read_extract(
        spark, data_dir, "wide_observations", required=audits.CHECKED_COLUMNS
    )
    return audits.input_checks(wide, CHECKED_RANGES)


def report_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analysis's row count per range in ``CHECKED_RANGES``, with a notice explaining empty results."""
    wide = read_wide(spark, data_dir)

    def build_notices(date_range: DateRange) -> DataFrame:
        bounds = date_literal(date_range.start).alias("start_date"), date_literal(
            date_range.end
        ).alias("end_date")
        return (
            reports.analysis_report(wide, date_range.start, date_range.end)
            .notices()
            .select(*bounds, "*")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, (partial(build_notices, date_range) for date_range in CHECKED_RANGES)
        ),
    )


def report_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the three single-value results as user-facing sentences."""
    df = _rows(spark, data_dir)
    condition_count = PartialAggregates.of(df).distinct_conditions()
    extremes_df = extremes.materialize_extremes(df)
    return display.headlines(
        condition_count,
        extremes.hottest_observation(extremes_df),
        extremes.windiest_observation(extremes_df),
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in the report's date range, with NaN replaced by null."""
    return normalize_input(_rows(spark, data_dir))


def distinct_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct weather conditions observed."""
    return _tallies(spark, data_dir).distinct_conditions()


def condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per city and condition."""
    return _tallies(spark, data_dir).condition_counts()


def most_common_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent condition per city, including ties."""
    return display.sort_for_display(_tallies(spark, data_dir).most_common_condition())


def avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average temperature per city."""
    return display.sort_for_display(_tallies(spark, data_dir).avg_temperature())


def hottest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest temperature reading."""
    return extremes.hottest_observation(_rows(spark, data_dir))


def avg_temp_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average of ``temp_max - temp_min`` per city."""
    return _tallies(spark, data_dir).temp_variation()


def highest_temp_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single city with the highest average ``temp_max - temp_min``."""
    return _tallies(spark, data_dir).highest_temp_variation()


def windiest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city with the highest wind speed reading."""
    return extremes.windiest_observation(_rows(spark, data_dir))


def metrics_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average temperature, humidity and wind speed per city."""
    return display.sort_for_display(_tallies(spark, data_dir).metrics_comparison())


def rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rainy days per city."""
    return display.sort_for_display(_tallies(spark, data_dir).rainy_days())


def max_wind_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum wind speed per city, in descending order."""
    return display.sort_for_display(_tallies(spark, data_dir).max_wind_per_city())


def day_night_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daytime and nighttime temperature per city."""
    return display.sort_for_display(_tallies(spark, data_dir).day_night_temperature())


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings above 40 degrees Celsius."""
    return extremes.temperature_spikes(_rows(spark, data_dir))


def avg_cloud_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average cloud coverage per city, in descending order."""
    return display.sort_for_display(_tallies(spark, data_dir).avg_cloud_coverage())


def condition_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of conditions per city, with counts, shares and ranks."""
    return _tallies(spark, data_dir).condition_mix()


def temp_variation_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average ``temp_max - temp_min`` and the average daily temperature range per city."""
    return summaries.temp_variation_by_city(_rows(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_date_range(read_wide(spark, data_dir), REPORT_RANGE)


def _tallies(spark: SparkSession, data_dir: str) -> PartialAggregates:
    return PartialAggregates.of(_rows(spark, data_dir))
