"""Data preparation for the trend chart and the heat map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import is_number, nan_to_null
from meteospark.scaling.ordering import with_position

# The half-width of a 95% confidence interval, in standard errors.
CONFIDENCE_Z_SCORE = 1.96


def filter_trend_readings(wide: DataFrame) -> DataFrame:
    """Keep the rows that can be plotted: those with a timestamp and a non-null, non-NaN temperature."""
    return wide.filter(
        F.col("observation_time").isNotNull() & is_number(F.col("temperature"))
    )


def temperature_series(wide: DataFrame) -> DataFrame:
    """Number all readings from 1, ordered by timestamp (nulls last) and then by ingestion order."""
    readings = wide.select(
        "observation_time",
        "ingest_seq",
        nan_to_null(F.col("temperature")).alias("temperature"),
    )
    return with_position(
        readings, F.asc_nulls_last("observation_time"), "ingest_seq"
    ).drop("ingest_seq")


def temperature_trend(wide: DataFrame) -> DataFrame:
    """Return the mean temperature per timestamp with a 95% confidence interval based on its standard error.

    The bounds are null for a single reading.
    """
    return (
        filter_trend_readings(wide)
        .groupBy("observation_time")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("mean_temperature"),
            F.expr(
                f"{CONFIDENCE_Z_SCORE}D * stddev_samp(temperature) / sqrt(count(*)) AS margin"
            ),
        )
        .selectExpr(
            "*",
            "mean_temperature - margin AS band_low",
            "mean_temperature + margin AS band_high",
        )
        .drop("margin")
    )


def metrics_matrix(metrics: DataFrame) -> DataFrame:
    """Unpivot per-city metrics into heat map cells: one row per metric and city, including null values."""
    return metrics.unpivot("city_name", None, "metric", "value").select(
        "metric", "city_name", "value"
    )


def pivot_metrics_by_city(metrics: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Pivot the heat map to one row per metric and one column per city; ``cities`` bounds the column count."""
    metric_order = F.array_position(F.lit(metrics.columns), F.col("metric"))
    city_columns = (
        F.max(F.when(F.col("city_name") == city, F.col("value"))).alias(f"_{index}")
        for index, city in enumerate(cities)
    )
    return (
        metrics_matrix(metrics)
        .groupBy("metric")
        .agg(*city_columns)
        .orderBy(metric_order)
        .toDF("metric", *cities)
    )
