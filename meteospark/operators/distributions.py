"""Per-city temperature distributions and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import is_finite, is_number, round_half_even
from meteospark.operators.selection import filter_valid_readings
from meteospark.scaling.joins import lookup_join
from meteospark.scaling.quantiles import exact_quantiles, build_histogram
from meteospark.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The fences of a box plot lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

# Values within this tolerance of a fence are not outliers.
FENCE_TOLERANCE = 1e-9


def box_stats(wide: DataFrame) -> DataFrame:
    """Compute each city's exact quartiles, whiskers and outlier count.

    All statistics are derived from per-city histograms built in one scan. A city's rows are rescanned only if a
    quartile or a fence falls between distinct values in one bin, which cannot happen with two-decimal readings.
    """
    readings = _filter_valid_readings(wide)
    bins = materialize(build_histogram(readings, ["city_name"], "temperature"))
    quartiles = exact_quantiles(readings, ["city_name"], "temperature", QUARTILES, bins)
    city_stats = materialize(
        _box_stats_from_bins(lookup_join(bins, quartiles, "city_name"))
    )
    cities_to_rescan = city_stats.filter("cuts_a_bin").select(*quartiles.columns)
    if not cities_to_rescan.isEmpty():
        singleton_bins = readings.selectExpr(
            "city_name", "1L AS size", "temperature AS low", "temperature AS high"
        )
        city_stats = city_stats.filter("NOT cuts_a_bin").unionByName(
            _box_stats_from_bins(
                lookup_join(singleton_bins, cities_to_rescan, "city_name")
            )
        )
    return city_stats.drop("cuts_a_bin")


def box_outliers(wide: DataFrame) -> DataFrame:
    """Return the readings outside their city's IQR fences, with ``side`` set to 'low' or 'high'."""
    readings = _filter_valid_readings(wide)
    quartiles = materialize(
        exact_quantiles(readings, ["city_name"], "temperature", QUARTILES)
    )
    classified = lookup_join(readings, quartiles, "city_name").withColumn(
        "side", F.expr(_outlier_side_sql("temperature"))
    )
    return classified.filter("side IS NOT NULL").select(
        "ingest_seq", "city_name", "observation_time", "temperature", "side"
    )


def approx_percentiles(wide: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each city's temperature percentiles in one pass, using bounded-size sketches that merge map-side."""
    estimates = F.percentile_approx(
        "temperature", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return (
        wide.filter(F.col("city_name").isNotNull() & is_finite(F.col("temperature")))
        .groupBy("city_name")
        .agg(F.count("*").alias("readings"), estimates.alias("estimates"))
        .selectExpr(
            "city_name",
            "readings",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )


def hourly_anomalies(
    wide: DataFrame, threshold: float = 8.0, min_readings: int = 5
) -> DataFrame:
    """Return the readings that deviate from their city's hour-of-day median by more than the threshold."""
    keys = ["city_id", "hour"]
    readings = filter_valid_readings(wide).withColumn(
        "hour", F.hour("observation_time")
    )
    hourly_medians = exact_quantiles(
        readings, keys, "temperature", {"usual_temperature": 0.5}
    )
    return (
        lookup_join(
            readings,
            materialize(hourly_medians.filter(F.col("readings") >= min_readings)),
            *keys,
        )
        .withColumn(
            "deviation", round_half_even(F.expr("temperature - usual_temperature"), 3)
        )
        .filter(F.abs("deviation") > threshold)
        .select(
            "ingest_seq",
            "city_id",
            "observation_time",
            "temperature",
            "usual_temperature",
            "deviation",
        )
    )


def _filter_valid_readings(wide: DataFrame) -> DataFrame:
    return wide.filter(F.col("city_name").isNotNull() & is_number(F.col("temperature")))


def _box_stats_from_bins(bins: DataFrame) -> DataFrame:
    """Compute each city's box plot statistics from its bins and quartiles.

    The result is exact unless a fence falls inside a bin, which is flagged by ``cuts_a_bin``.
    """
    return (
        bins.withColumn("side", F.expr(_outlier_side_sql("low")))
        .groupBy("city_name", "readings", *QUARTILES)
        .agg(
            F.expr("least(min(low) FILTER (WHERE side IS NULL), q1) AS whisker_low"),
            F.expr(
                "greatest(max(high) FILTER (WHERE side IS NULL), q3) AS whisker_high"
            ),
            F.expr("sum(IF(side IS NULL, 0, size)) AS outliers"),
            F.expr(
                f"any(side IS DISTINCT FROM {_outlier_side_sql('high')}) AS cuts_a_bin"
            ),
        )
    )


def _outlier_side_sql(value: str) -> str:
    """Build SQL that classifies a value against the IQR fences: 'low', 'high', or null if it is within them."""
    margin = f"(nanvl({IQR_MULTIPLIER}D * (q3 - q1), 0) + {FENCE_TOLERANCE})"
    return f"CASE WHEN {value} < q1 - {margin} THEN 'low' WHEN {value} > q3 + {margin} THEN 'high' END"
