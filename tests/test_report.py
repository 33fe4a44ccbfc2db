from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from meteospark.operators import charts, distributions, extremes
from meteospark.operators.audits import input_checks
from meteospark.operators.selection import DateRange, filter_by_date_range
from meteospark.operators.tallies import PartialAggregates
from meteospark.plans import reports
from meteospark.queries.catalog import QUERIES
from meteospark.schemas import MissingColumnsError
from meteospark.sources.extracts import extract_path
from tests.builders import NOON, sorted_values, values, wide

JANUARY = DateRange(date(2024, 1, 1), date(2024, 1, 31))


def test_date_range_includes_only_midnight_of_end_date():
    timestamps = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 1, 31),
        datetime(2024, 1, 31, 0, 0, 1),
    ]
    df = wide(*({"observation_time": timestamp} for timestamp in [*timestamps, None]))
    assert sorted_values(filter_by_date_range(df, JANUARY), "ingest_seq") == [1, 2]


def test_date_range_defaults_to_start_of_2024_through_tomorrow():
    assert DateRange.with_defaults(None, None, today=date(2024, 1, 30)) == JANUARY
    with pytest.raises(ValueError, match="end date"):
        DateRange.with_defaults(None, None, None)


def test_report_returns_twelve_typed_tables_for_empty_range():
    report = reports.analysis_report(wide({}), today=date(2024, 1, 5))
    assert len(report) == 12
    assert report["rainy_days"].dtypes == [
        ("city_name", "string"),
        ("rainy_days", "bigint"),
    ]
    assert all(df.isEmpty() for df in report.values())


@pytest.mark.parametrize("name", ["analysis_report", "input_checks"])
def test_error_lists_missing_columns(spark, tmp_path, name):
    wide({}).drop("temp_max", "city_name").write.parquet(
        extract_path(str(tmp_path), "wide_observations")
    )
    with pytest.raises(MissingColumnsError, match="city_name, temp_max"):
        QUERIES[name](spark, str(tmp_path))


@pytest.mark.parametrize(
    ("rows", "status"),
    [
        ([], "empty_table"),
        ([{"observation_time": None}], "empty_range"),
        ([{"wind_speed": 1.0}], "no_conditions"),
        ([{"weather_condition": "", "wind_speed": math.nan}], "no_wind"),
        ([{"weather_condition": "Fair"}, {"wind_speed": 0.0}], "ok"),
    ],
)
def test_input_status(rows, status):
    assert values(input_checks(wide(*rows), [JANUARY]), "status") == [status]


@pytest.mark.parametrize(
    ("spreads", "winner"),
    [
        ([("A", 0, 1), ("A", 20, 21), ("B", 10, 13)], [("B", 3.0)]),
        ([("A", 0, 2), ("B", 0, math.nan), (None, 0, 9)], [("A", 2.0)]),
        ([("A", 0, 2), ("B", 0, math.inf), ("B", math.inf, 0)], [("A", 2.0)]),
        ([("A", 0.1, 0.4), ("B", 0, 0.3), ("C", 0, 0.1)], []),
    ],
)
def test_highest_temp_variation_is_per_reading_and_empty_on_tie(spreads, winner):
    df = wide(
        *(
            {"city_name": name, "temp_min": low, "temp_max": high}
            for name, low, high in spreads
        )
    )
    assert values(PartialAggregates.of(df).highest_temp_variation()) == winner


def test_most_common_condition_includes_ties():
    df = wide(
        *(
            {"weather_condition": name}
            for name in ["Fair", "Fair", "fair", "fair", "Rain", None, None, None]
        )
    )
    assert sorted_values(PartialAggregates.of(df).most_common_condition()) == [
        ("A", "Fair", 2),
        ("A", "fair", 2),
    ]


def test_hottest_observation_uses_signed_max_and_breaks_ties_by_ingest_order():
    readings = [("Cold", -45.0), ("Broken", math.nan), (None, 30.0), ("Second", 30.0)]
    df = wide(*({"city_name": name, "temperature": value} for name, value in readings))
    assert values(
        extremes.hottest_observation(df.orderBy("city_name", ascending=False))
    ) == [(None, 30.0)]


def test_metrics_group_by_city_name_and_ignore_missing_values():
    df = wide(
        {"temperature": 10.0},
        {"temperature": 10.0},
        {"city_id": 2, "temperature": 40.0},
        {"temperature": math.nan},
    )
    assert values(PartialAggregates.of(df).metrics_comparison()) == [
        ("A", 20.0, None, None)
    ]
    assert extremes.temperature_spikes(df).isEmpty()


def test_daytime_includes_6am_and_excludes_7pm():
    readings = {(5, 59, 59): 1.0, (6, 0, 0): 10.0, (18, 59, 59): 20.0, (19, 0, 0): 2.0}
    df = wide(
        *(
            {"observation_time": datetime(2024, 1, 1, *time), "temperature": value}
            for time, value in readings.items()
        )
    )
    assert sorted_values(PartialAggregates.of(df).day_night_temperature()) == [
        ("A", "Day", 15.0),
        ("A", "Night", 1.5),
    ]


def test_rainy_days_excludes_cities_without_rain():
    rainy_rows = [
        {"rain": 0.1},
        {"rain": 2.0},
        {"rain": 1.0, "observation_time": NOON.replace(day=11)},
    ]
    assert values(
        PartialAggregates.of(
            wide(*rainy_rows, {"city_name": "Dry", "rain": math.nan})
        ).rainy_days()
    ) == [("A", 2)]


def test_box_plot_whiskers_never_end_inside_iqr():
    df = wide(*({"temperature": value} for value in [1.0, 1.0, 1.0, 101.0]))
    assert values(distributions.box_stats(df)) == [
        ("A", 4, 1.0, 1.0, 26.0, 1.0, 26.0, 1)
    ]


def test_infinite_temperatures_are_outliers():
    df = wide(
        *({"temperature": value} for value in [-math.inf, 1.0, 2.0, 3.0, math.inf])
    )
    assert values(distributions.box_stats(df)) == [("A", 5, 1.0, 2.0, 3.0, 1.0, 3.0, 2)]


def test_heat_map_has_one_column_per_requested_city():
    df = wide(
        {"city_name": "St. `A`", "temperature": 5.0, "humidity": 50},
        {"city_name": "metric", "wind_speed": 2.0},
        {},
    )
    pivoted_df = charts.pivot_metrics_by_city(
        PartialAggregates.of(df).metrics_comparison(), ["St. `A`", "Unknown", "metric"]
    )
    assert pivoted_df.columns == ["metric", "St. `A`", "Unknown", "metric"]
    assert list(map(tuple, pivoted_df.collect())) == [
        ("avg_temperature", 5.0, None, None),
        ("avg_humidity", 50.0, None, None),
        ("avg_wind_speed", None, None, 2.0),
    ]


@pytest.mark.parametrize(
    ("name", "measure"),
    [
        ("most_common_condition", "count"),
        ("condition_distribution", "count"),
        ("max_wind_per_city", "max_wind_speed"),
        ("avg_cloud_coverage", "avg_cloud_coverage"),
    ],
)
def test_rankings_are_sorted_descending_with_nulls_last(
    spark, medium_dir, name, measure
):
    actual = values(QUERIES[name](spark, medium_dir), measure)
    assert actual == sorted(
        actual, key=lambda value: math.inf if value is None else -value
    )


@pytest.mark.parametrize(
    "name",
    [
        "avg_temperature",
        "metrics_comparison",
        "rainy_days",
        "day_night_temperature",
        "temperature_trend",
        "temperature_series",
    ],
)
def test_unranked_results_are_sorted_by_key(spark, awkward_dir, name):
    keys = [row[:2] for row in values(QUERIES[name](spark, awkward_dir))]
    assert keys == sorted(keys)
