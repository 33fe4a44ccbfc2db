"""Aggregate readings by day, month, hour or wind direction. Each summary starts with a partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.numbers import (
    KELVIN_OFFSET,
    is_finite_above,
    finite_or_null,
    is_finite,
)
from meteospark.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_night,
    is_daytime,
)
from meteospark.operators.extremes import SPIKE_THRESHOLD
from meteospark.operators.selection import (
    valid_temperature_or_null,
    filter_valid_epoch,
    filter_valid_time,
)
from meteospark.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, schema_of

COMPASS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

# Upper bound on the absolute UTC offset of any time zone.
MAX_UTC_OFFSET_SECONDS = 18 * SECONDS_PER_HOUR

DAILY_SUMMARY_SCHEMA = schema_of(
    city_id=BIGINT,
    day=DATE,
    readings=BIGINT,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    avg_temperature=DOUBLE,
    max_wind_speed=DOUBLE,
    rainy=BOOLEAN,
    prevailing_condition=STRING,
)

_MERGED_MEAN = (
    "try_divide(sum(temperature_sum), sum(temperature_count)) AS avg_temperature"
)


def daily_city_summary(wide: DataFrame) -> DataFrame:
    """Summarize the weather per city and date. Ties for the most frequent condition are broken by code point order."""
    temperature = valid_temperature_or_null()
    by_condition = (
        filter_valid_time(wide)
        .groupBy(
            "city_id", F.expr("date(observation_time) AS day"), "weather_condition"
        )
        .agg(
            *_partial_aggregates(),
            F.min(temperature).alias("min_temperature"),
            F.max(temperature).alias("max_temperature"),
            F.count_if(is_finite_above(F.col("rain"), 0)).alias("rainy_readings"),
        )
    )
    mode_sql = "min(struct(-readings, weather_condition)) FILTER (WHERE weather_condition IS NOT NULL)"
    return by_condition.groupBy("city_id", "day").agg(
        F.sum("readings").alias("readings"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.expr(_MERGED_MEAN),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.expr("sum(rainy_readings) > 0 AS rainy"),
        F.expr(f"({mode_sql}).weather_condition AS prevailing_condition"),
    )


def monthly_country_rollup(wide: DataFrame) -> DataFrame:
    """Aggregate the main metrics by country and month, with subtotals, a grand total and exact distinct counts.

    A city's rainy days in a month are stored as a bitmask with one bit per day. The masks merge without double counting
    if a city was listed under several countries, and subtotals are computed from city-months instead of raw rows.
    """
    rainy_day_bit = F.when(
        is_finite_above(F.col("rain"), 0),
        F.expr("shiftleft(1L, day(observation_time))"),
    ).otherwise(0)
    country = F.expr("coalesce(country, 'unknown') AS country")
    month = F.expr("trunc(date(observation_time), 'month') AS month")
    city_months = (
        filter_valid_time(wide)
        .groupBy("city_id", month, country)
        .agg(
            *_partial_aggregates(),
            F.count_if(is_finite_above(F.col("temperature"), SPIKE_THRESHOLD)).alias(
                "spikes"
            ),
            F.bit_or(rainy_day_bit).alias("rainy_days"),
        )
    )
    keys = ["city_id", "month", "country"]
    with_all_countries = city_months.groupingSets([keys, keys[:2]], *keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("readings", "temperature_sum", "temperature_count", "spikes")
        ),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.bit_count(F.bit_or("rainy_days")).alias("rainy_days"),
    )
    totals = with_all_countries.groupingSets(
        [["country", "month"], ["country"]], "country", "month"
    ).agg(
        F.sum("readings").alias("readings"),
        F.countDistinct("city_id").alias("city_count"),
        F.expr(_MERGED_MEAN),
        F.max("max_wind_speed").alias("max_wind_speed"),
        F.sum("spikes").alias("spikes"),
        F.sum("rainy_days").alias("rainy_city_days"),
    )
    return totals.selectExpr(
        "nvl2(country, nvl2(month, 'country_month', 'country'), nvl2(month, 'month', 'all')) AS level",
        "coalesce(country, 'all') AS country",
        "coalesce(substring_index(string(month), '-', 2), 'all') AS month",
        "* EXCEPT (country, month)",
    )


def temp_variation_by_city(wide: DataFrame) -> DataFrame:
    """Compute each city's mean per-reading spread (``temp_max - temp_min``) and mean daily temperature range."""
    temperature = valid_temperature_or_null()
    spread = F.expr("nanvl(temp_max - temp_min, NULL)")
    city_days = (
        wide.filter("city_name IS NOT NULL")
        .groupBy("city_name", F.expr("date(observation_time)"))
        .agg(
            F.sum(spread).alias("spread_sum"),
            F.count(spread).alias("spread_count"),
            (F.max(temperature) - F.min(temperature)).alias("daily_range"),
        )
    )
    return city_days.groupBy("city_name").agg(
        F.expr("try_divide(sum(spread_sum), sum(spread_count)) AS temp_variation"),
        F.count("daily_range").alias("days"),
        F.avg("daily_range").alias("avg_daily_range"),
    )


def wind_rose(wide: DataFrame) -> DataFrame:
    """Compute each city's wind frequency and speed for the eight compass sectors and for calm conditions."""
    speed = F.col("wind_speed")
    degrees = F.col("wind_deg")
    sector_index = F.floor(degrees / (360 / len(COMPASS)) + 0.5).cast("int")
    sector = F.when(speed == 0, "calm").otherwise(
        F.get(F.lit([*COMPASS, COMPASS[0]]), sector_index)
    )
    return (
        wide.filter(
            (speed == 0) | (is_finite(speed) & (speed > 0) & degrees.between(0, 360))
        )
        .groupBy("city_id", sector.alias("sector"))
        .agg(
            F.count("*").alias("readings"),
            F.avg(speed).alias("avg_wind_speed"),
            F.max(speed).alias("max_wind_speed"),
        )
        .withColumn(
            "share",
            F.col("readings") / F.sum("readings").over(Window.partitionBy("city_id")),
        )
        .select(
            "city_id", "sector", "readings", "share", "avg_wind_speed", "max_wind_speed"
        )
    )


def local_hour_profile(landing: DataFrame) -> DataFrame:
    """Compute each city's mean temperature and humidity by local hour, using each reading's UTC offset."""
    kelvin = F.col("temperature")
    return (
        filter_valid_epoch(landing)
        .filter(
            f"city_id IS NOT NULL AND timezone BETWEEN -{MAX_UTC_OFFSET_SECONDS} AND {MAX_UTC_OFFSET_SECONDS}"
        )
        .groupBy(
            "city_id", _hour_of_epoch("observation_time + timezone").alias("local_hour")
        )
        .agg(
            F.count("*").alias("readings"),
            (F.avg(F.when(is_finite_above(kelvin, 0), kelvin)) - KELVIN_OFFSET).alias(
                "avg_temperature"
            ),
            F.expr(
                "avg(humidity) FILTER (WHERE humidity BETWEEN 0 AND 100) AS avg_humidity"
            ),
        )
    )


def solar_day_night_temperature(landing: DataFrame) -> DataFrame:
    """Compute each city's mean day and night temperature based on sunrise and sunset.

    ``relabelled`` counts the readings that the hour-based rule classifies differently.
    """
    sun_is_up = F.expr("observation_time >= sunrise AND observation_time < sunset")
    return (
        landing.filter(
            "city_id IS NOT NULL AND observation_time > 0 AND sunrise > 0 AND sunset > sunrise"
        )
        .filter(is_finite_above(F.col("temperature"), 0))
        .groupBy("city_id", day_night(sun_is_up).alias("day_night"))
        .agg(
            F.count("*").alias("readings"),
            (F.avg("temperature") - KELVIN_OFFSET).alias("avg_temperature"),
            F.count_if(
                sun_is_up != is_daytime(_hour_of_epoch("observation_time"))
            ).alias("relabelled"),
        )
    )


def _partial_aggregates() -> list[Column]:
    temperature = valid_temperature_or_null()
    return [
        F.count("*").alias("readings"),
        F.sum(temperature).alias("temperature_sum"),
        F.count(temperature).alias("temperature_count"),
        F.max(finite_or_null(F.col("wind_speed"))).alias("max_wind_speed"),
    ]


def _hour_of_epoch(epoch_seconds: str) -> Column:
    return F.expr(
        f"int(pmod({epoch_seconds}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"
    )
