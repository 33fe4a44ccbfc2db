"""Queries for the dashboard's full-history charts and the current conditions page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteospark.operators import bootstrap, charts, display, distributions
from meteospark.operators.tallies import PartialAggregates
from meteospark.plans import reports
from meteospark.sources.extracts import read_extract, read_wide


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six chart datasets in one run and return them in long format."""
    return reports.chart_datasets(read_wide(spark, data_dir)).as_one_table()


def chart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fixed-point labels for the dashboard's bars, pie slices and heat map cells."""
    return reports.chart_labels(read_wide(spark, data_dir))


def condition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each condition for the pie chart."""
    return display.sort_for_display(
        PartialAggregates.of(read_wide(spark, data_dir)).condition_distribution()
    )


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all temperature readings, numbered in chronological order."""
    return charts.temperature_series(read_wide(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per timestamp with a 95% confidence interval based on the standard error."""
    return display.sort_for_display(
        charts.temperature_trend(read_wide(spark, data_dir))
    )


def temperature_trend_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per timestamp with a 95% bootstrap confidence interval."""
    return bootstrap.bootstrap_trend(read_wide(spark, data_dir))


def metrics_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the metric-by-city heat map."""
    return charts.metrics_matrix(
        PartialAggregates.of(read_wide(spark, data_dir)).metrics_comparison()
    )


def temperature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count per city for the box plot."""
    return distributions.box_stats(read_wide(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that fall outside the box plot whiskers."""
    return distributions.box_outliers(read_wide(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate temperature percentiles per city."""
    return distributions.approx_percentiles(read_wide(spark, data_dir))


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conditions from the latest response to each request."""
    return display.current_conditions(read_extract(spark, data_dir, "api_responses"))


def condition_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display text for each city's weather card."""
    return display.condition_cards(read_extract(spark, data_dir, "raw_data"))
