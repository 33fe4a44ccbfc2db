"""Time series analyses of each city's readings.

No window here runs over a city's raw history. Rows are first reduced to one per timestamp, block or day by a partial
aggregate, and windows that compare individual readings are partitioned by city and day. API timestamps have
one-second precision, so a city has at most 86,400 readings per day no matter how many requests resolve to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteospark.functions.numbers import is_finite_above, is_finite, round_half_even
from meteospark.functions.times import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    from_epoch_hour,
    to_epoch_hour,
    hours,
    start_of_day,
    next_midnight,
    seconds_between,
)
from meteospark.operators.selection import filter_valid_readings, filter_valid_time
from meteospark.scaling.partitions import repartition_for_fanout

# Days per city that are shuffled together. Larger blocks duplicate fewer readings but increase the load per task.
_DAYS_PER_BLOCK = 2


def deduplicate_readings(wide: DataFrame) -> DataFrame:
    """Return the last ingested valid temperature for each city and timestamp."""
    grouped = filter_valid_readings(wide).groupBy("city_id", "observation_time")
    return grouped.agg(F.max_by("temperature", "ingest_seq").alias("temperature"))


def rainy_readings(df: DataFrame) -> DataFrame:
    """Keep fact or wide rows with a city id, a valid timestamp and finite, positive rain."""
    return filter_valid_time(df).filter(
        F.col("city_id").isNotNull() & is_finite_above(F.col("rain"), 0)
    )


def reading_gaps(wide: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps longer than ``min_hours`` between a city's consecutive readings.

    No such gap fits inside a block of that length, so only the first and last timestamps of each block are compared.
    """
    time = F.col("observation_time")
    blocks = (
        filter_valid_time(wide)
        .groupBy("city_id", F.floor(to_epoch_hour(time) / min_hours))
        .agg(F.min(time).alias("gap_end"), F.max(time).alias("last_time"))
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        blocks.withColumn(
            "gap_start",
            F.lag("last_time").over(Window.partitionBy("city_id").orderBy(end)),
        )
        .filter(end > start + hours(min_hours))
        .select("city_id", start, end, seconds_between(start, end).alias("gap_seconds"))
    )


def temperature_jumps(
    wide: DataFrame, threshold: float = 10.0, within_hours: int = 2
) -> DataFrame:
    """Find changes larger than ``threshold`` between a city's consecutive readings at most ``within_hours`` apart.

    Readings shortly before midnight are replicated to the next day so that each day can be processed independently.
    """
    time = F.col("observation_time")
    days = F.explode(
        F.sequence(
            F.unix_date(to_calendar_date(time)),
            F.unix_date(to_calendar_date(time + hours(within_hours))),
        )
    )
    city_day_window = Window.partitionBy("city_id", "day").orderBy(time)
    return (
        deduplicate_readings(wide)
        .withColumn("day", days)
        .withColumn("previous_time", F.lag(time).over(city_day_window))
        .withColumn("previous_temperature", F.lag("temperature").over(city_day_window))
        .filter(
            (F.col("day") == F.unix_date(to_calendar_date(time)))
            & (time <= F.col("previous_time") + hours(within_hours))
        )
        .withColumn(
            "change", round_half_even(F.expr("temperature - previous_temperature"))
        )
        .filter(F.abs("change") > threshold)
        .drop("day")
    )


def rolling_temperature(wide: DataFrame) -> DataFrame:
    """Return each reading with the count, mean, min and max of its city's temperatures over the trailing 24 hours.

    Spark would recompute a sliding frame for every row, which is quadratic for a city that reports often. The frame
    is instead split at midnight into two running aggregates: today up to this time of day, and yesterday after it.
    Each reading therefore contributes to two days, but is shuffled twice only if they fall in different day blocks.
    """
    time = F.col("observation_time")
    block_ids = F.sequence(
        _day_block_id(to_calendar_date(time)),
        _day_block_id(F.date_add(to_calendar_date(time), 1)),
    )
    readings = repartition_for_fanout(
        deduplicate_readings(wide).withColumn("block", F.explode(block_ids)),
        "city_id",
        "block",
    )
    replicated = readings.select("*", F.explode(F.lit([True, False])).alias("today"))
    replicated = replicated.withColumns(
        {
            "day": F.expr("date_add(date(observation_time), IF(today, 0, 1))"),
            "clock": time - start_of_day(time),
        }
    )
    running_window = Window.partitionBy("city_id", "day", "block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = running_window.orderBy(F.desc("clock"), F.desc("today"))
    running_stats = (
        replicated.filter(F.col("block") == _day_block_id(F.col("day")))
        .withColumns(
            _running_aggregates(
                "yesterday", "IF(today, NULL, temperature)", reverse_window
            )
        )
        .filter("today")
        .withColumns(
            _running_aggregates("today", "temperature", running_window.orderBy(time))
        )
    )
    return running_stats.selectExpr(
        "city_id",
        "observation_time",
        "temperature",
        "today_count + yesterday_count AS readings_24h",
        "(today_sum + coalesce(yesterday_sum, 0)) / (today_count + yesterday_count) AS avg_24h",
        "least(today_min, yesterday_min) AS min_24h",
        "greatest(today_max, yesterday_max) AS max_24h",
    )


def hourly_grid(wide: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Resample each city to an hourly grid using the latest reading that is at most ``max_age_hours`` old.

    This as-of lookup needs no join. The latest reading at or before each full hour is forward-filled until it
    expires or a newer reading supersedes it.
    """
    time = F.col("observation_time")
    first_hour = F.col("first_hour")
    reading = "struct(observation_time, ingest_seq, temperature, humidity, nanvl(wind_speed, NULL) AS wind_speed)"
    next_full_hour = to_epoch_hour(time - F.expr("INTERVAL 1 MICROSECOND")) + 1
    next_reading_hour = F.lead(first_hour).over(
        Window.partitionBy("city_id").orderBy(first_hour)
    )
    return (
        filter_valid_readings(wide)
        .groupBy("city_id", next_full_hour.alias("first_hour"))
        .agg(F.expr(f"max({reading}) AS reading"))
        .select("city_id", first_hour, "reading.*")
        .withColumn(
            "last_hour",
            F.least(to_epoch_hour(time) + max_age_hours, next_reading_hour - 1),
        )
        .withColumn(
            "hour",
            F.expr(
                "explode(IF(first_hour <= last_hour, sequence(first_hour, last_hour), NULL))"
            ),
        )
        .withColumn("grid_time", from_epoch_hour(F.col("hour")))
        .select("city_id", "grid_time", time, "temperature", "humidity", "wind_speed")
    )


def rain_spells(wide: DataFrame) -> DataFrame:
    """Find each city's runs of consecutive rainy days (gaps and islands: date minus row number is constant per run)."""
    spell_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("city_id").orderBy("day"))
    )
    return (
        rainy_readings(wide)
        .groupBy("city_id", F.expr("date(observation_time) AS day"))
        .agg(F.max("rain").alias("rain"))
        .withColumn("spell", spell_key)
        .groupBy("city_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max("rain").alias("peak_rain"),
        )
        .drop("spell")
    )


def daily_rainfall(wide: DataFrame) -> DataFrame:
    """Compute the rainfall in mm and the hours covered by readings for each city and day.

    Each reading reports the preceding hour's rain. These intervals can overlap, so each is clipped to start no earlier
    than the previous reading. For duplicate timestamps, only the last ingested reading counts. Readings shortly after
    midnight are replicated to the previous day.
    """
    time = F.col("observation_time")
    day = F.col("day")
    valid_readings = filter_valid_time(wide).filter(
        is_finite(F.col("rain")) & (F.col("rain") >= 0)
    )
    previous_time = F.lag(time).over(Window.partitionBy("city_id", day).orderBy(time))
    covered_interval = F.least(time, next_midnight(day)) - F.greatest(
        time - hours(1), previous_time, start_of_day(day)
    )
    return (
        valid_readings.groupBy("city_id", time)
        .agg(F.max_by("rain", "ingest_seq").alias("rain"))
        .withColumn(
            "day",
            F.explode(
                F.array_distinct(
                    F.array(to_calendar_date(time - hours(1)), to_calendar_date(time))
                )
            ),
        )
        .withColumn(
            "hours",
            covered_interval.cast("decimal(18, 6)").cast("double") / SECONDS_PER_HOUR,
        )
        .filter("hours > 0")
        .groupBy("city_id", day)
        .agg(
            F.sum("hours").alias("covered_hours"),
            F.expr("sum(rain * hours) AS rain_mm"),
        )
    )


def _day_block_id(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _DAYS_PER_BLOCK)


def _running_aggregates(
    prefix: str, expression: str, window: WindowSpec
) -> dict[str, Column]:
    value = F.expr(expression)
    return {
        f"{prefix}_{agg_fn.__name__}": agg_fn(value).over(window)
        for agg_fn in (F.count, F.sum, F.min, F.max)
    }
