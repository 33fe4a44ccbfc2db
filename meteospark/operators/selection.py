"""Normalize and filter wide rows for analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from meteospark.functions.numbers import ABSOLUTE_ZERO, is_finite_above
from meteospark.functions.times import (
    EPOCH,
    SECONDS_PER_DAY,
    YEAR_9999_EPOCH_SECOND,
    date_literal,
    to_calendar_date,
    epoch_to_time,
    hours,
    time_literal,
)
from meteospark.schemas import OBS_DATE, require_columns

DEFAULT_START = date(2024, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive range from 00:00:00 on the start date to 00:00:00 on the end date; the rest of that day is excluded."""

    start: date
    end: date

    @classmethod
    def with_defaults(
        cls, start: date | None, end: date | None, today: date | None
    ) -> DateRange:
        """Create a range, defaulting ``start`` to 2024-01-01 and ``end`` to the day after ``today``."""
        if end is None and today is None:
            raise ValueError("give an end date, or today's date to derive it from")
        return cls(start or DEFAULT_START, end or today + timedelta(days=1))

    def holds(self, time: Column) -> Column:
        """Return whether a timestamp is within the range, or null if the timestamp is null."""
        return time.between(time_literal(self.start), time_literal(self.end))


def normalize_input(df: DataFrame) -> DataFrame:
    """Normalize external input: lowercase column names, cast ``observation_time`` to timestamp_ntz and null out NaN."""
    columns = []
    for field in df.schema:
        expression = quoted_name = f"`{field.name.replace('`', '``')}`"
        if field.name.lower() == "observation_time":
            expression = f"CAST({quoted_name} AS timestamp_ntz)"
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            expression = f"nanvl({quoted_name}, NULL)"
        columns.append(f"{expression} AS {quoted_name.lower()}")
    return df.selectExpr(*columns)


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select the given columns in order, or all columns if none are given. Raise an error for an unknown column."""
    require_columns(df.columns, columns or ())
    return df.select(*columns) if columns else df


def observation_day() -> Column:
    """Return the observation date of a fact or wide row."""
    return to_calendar_date(F.col("observation_time"))


def landing_day() -> Column:
    """Return the UTC observation date of a landing row, derived from its epoch seconds."""
    return to_calendar_date(epoch_to_time(F.col("observation_time")))


def observed_on(first_day: date, last_day: date) -> Column:
    """Build a predicate for fact or wide rows in an inclusive range of whole days. Supports Parquet pushdown."""
    time = F.col("observation_time")
    return (time >= time_literal(first_day)) & (
        time < time_literal(last_day) + hours(24)
    )


def landed_on(first_day: date, last_day: date) -> Column:
    """Build a predicate for landing rows in an inclusive range of whole days. Supports Parquet pushdown."""
    first_day_epoch, last_day_epoch = (
        (day - EPOCH.date()).days * SECONDS_PER_DAY for day in (first_day, last_day)
    )
    return (F.col("observation_time") >= first_day_epoch) & (
        F.col("observation_time") < last_day_epoch + SECONDS_PER_DAY
    )


def prune_date_partitions(df: DataFrame, date_range: DateRange) -> DataFrame:
    """Restrict a date-partitioned table to the partitions from the start date through the end date."""
    return df.filter(
        F.col(OBS_DATE).between(
            date_literal(date_range.start), date_literal(date_range.end)
        )
    )


def filter_by_date_range(wide: DataFrame, date_range: DateRange) -> DataFrame:
    """Keep rows observed within the range, pruning partitions if the table is partitioned by date."""
    pruned = (
        prune_date_partitions(wide, date_range) if OBS_DATE in wide.columns else wide
    )
    return pruned.filter(date_range.holds(F.col("observation_time")))


def filter_valid_time(df: DataFrame) -> DataFrame:
    """Keep fact or wide rows with a valid timestamp. Missing timestamps were loaded as the Unix epoch."""
    return df.filter(F.col("observation_time") > time_literal(EPOCH))


def filter_valid_epoch(landing: DataFrame) -> DataFrame:
    """Keep landing rows whose epoch seconds are positive and small enough to add days without overflow."""
    return landing.filter(
        f"observation_time > 0 AND observation_time < {YEAR_9999_EPOCH_SECOND}"
    )


def has_valid_temperature() -> Column:
    """Return whether the Celsius temperature is valid. Missing temperatures were loaded as absolute zero."""
    return is_finite_above(F.col("temperature"), ABSOLUTE_ZERO)


def valid_temperature_or_null() -> Column:
    """Return the Celsius temperature if it is valid, otherwise null."""
    return F.when(has_valid_temperature(), F.col("temperature"))


def filter_valid_readings(wide: DataFrame) -> DataFrame:
    """Keep rows with both a valid timestamp and a valid temperature."""
    return filter_valid_time(wide).filter(has_valid_temperature())
