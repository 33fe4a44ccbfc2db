"""Boundary-value tests for queries, using small synthetic datasets and hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from meteospark.queries.catalog import QUERIES
from tests.awkward_tables import write_tables
from tests.builders import NOON, body, to_epoch_seconds, sorted_values

DAY = NOON.date()
SECOND_IN_HOURS = 1 / 3600
DEFAULTS = {
    "wide_observations": {
        "observation_time": NOON,
        "city_id": 1,
        "city_name": "A",
        "weather_id": 1,
    },
    "weather_observations": {"observation_time": NOON, "city_id": 1, "weather_id": 1},
    "raw_data": {
        "polled_at": NOON,
        "observation_time": to_epoch_seconds(NOON),
        "city_id": 1,
    },
    "api_responses": {"polled_at": NOON, "request_id": 1, "status": 200},
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query and returns the selected columns as sorted rows.

    Input rows get an ``ingest_seq`` in the order given. Positional rows populate ``wide_observations``.
    """

    def run_query(name, columns, *wide_rows, **tables):
        input_tables = {
            table: [
                {"ingest_seq": seq, **DEFAULTS.get(table, {}), **row}
                for seq, row in enumerate(rows)
            ]
            for table, rows in {"wide_observations": wide_rows, **tables}.items()
        }
        rows = sorted_values(
            QUERIES[name](spark, write_tables(tmp_path, input_tables)), *columns.split()
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def time(hours):
    return NOON + timedelta(hours=hours)


def reading_at(hours, temperature=None, **fields):
    return {"observation_time": time(hours), "temperature": temperature, **fields}


def make_equator_cities(*distances_km):
    """Build cities on the equator at the given distances east of the prime meridian, with IDs starting at 1."""
    return [
        {"city_id": i, "latitude": 0, "longitude": math.degrees(km / 6371)}
        for i, km in enumerate(distances_km, 1)
    ]


def test_reading_gaps_excludes_gap_of_exactly_three_hours(run):
    rows = (
        reading_at(0),
        reading_at(3),
        reading_at(6 + SECOND_IN_HOURS),
        reading_at(20, city_id=2),
    )
    assert run("reading_gaps", "gap_start gap_seconds", *rows) == [(time(3), 10_801)]


def test_rolling_window_excludes_reading_exactly_24_hours_old(run):
    rows = (
        reading_at(0, 1.0),
        reading_at(SECOND_IN_HOURS, 2.0),
        reading_at(24, 99.0),
        reading_at(24, 6.0),
    )
    assert run(
        "rolling_temperature", "temperature readings_24h avg_24h min_24h max_24h", *rows
    ) == [
        (1, 1, 1, 1, 1),
        (2, 2, 1.5, 1, 2),
        (6, 2, 4, 2, 6),
    ]


def test_rolling_window_spans_midnight_and_skips_duplicate_and_invalid_rows(run):
    week = [
        reading_at(12 * step, float(step), city_id=city)
        for city in (None, 1)
        for step in range(15)
    ]
    invalid = (
        reading_at(1),
        reading_at(2, math.nan),
        reading_at(3, -273.15),
        {"observation_time": None, "temperature": 1.0},
    )
    windows = [
        (0, 1, 0, 0, 0),
        *((step, 2, step - 0.5, step - 1, step) for step in range(1, 15)),
    ]
    actual = run(
        "rolling_temperature",
        "city_id temperature readings_24h avg_24h min_24h max_24h",
        *week,
        *week,
        *invalid,
    )
    assert actual == [(city, *window) for city in (None, 1) for window in windows]


def test_temperature_jump_requires_over_ten_degrees_within_two_hours(run):
    rows = (
        reading_at(10, 10.1),
        reading_at(11, 20.1),
        reading_at(13, 10.09),
        reading_at(15 + SECOND_IN_HOURS, 40.0),
    )
    assert run("temperature_jumps", "observation_time previous_time change", *rows) == [
        (time(13), time(11), -10.01)
    ]


def test_poll_exactly_at_archive_cutoff_is_not_late(run):
    polls = [
        {"polled_at": time(12.5)},
        {"polled_at": time(12.5 + SECOND_IN_HOURS)},
        {"polled_at": time(13), "city_id": None},
    ]
    columns = "day row_count missed_rows missed_cities max_delay_seconds"
    assert run("late_readings_audit", columns, raw_data=polls) == [
        (DAY, 3, 2, 1, 13 * 3600)
    ]


def test_wind_sectors_change_between_22_and_23_degrees(run):
    winds = [(22, 1.0), (23, 2.0), (337, 4.0), (338, 3.0), (361, 9.0), (None, 0.0)]
    rows = ({"wind_deg": degrees, "wind_speed": speed} for degrees, speed in winds)
    assert run(
        "wind_rose", "sector readings share avg_wind_speed max_wind_speed", *rows
    ) == [
        ("N", 2, 0.4, 2, 3),
        ("NE", 1, 0.2, 2, 2),
        ("NW", 1, 0.2, 4, 4),
        ("calm", 1, 0.2, 0, 0),
    ]


def test_hottest_cities_breaks_ties_by_ingest_order(run):
    peaks = [(4, 30.0), (3, 30.0), (2, 31.0), (2, 35.0), (1, 30.0)]
    rows = [
        reading_at(0, temperature, city_id=city, country="XA")
        for city, temperature in peaks
    ]
    expected = [(1, 2, 35), (2, 4, 30), (3, 3, 30)]
    assert (
        run(
            "daily_hottest_cities",
            "place city_id temperature",
            *rows,
            reading_at(0, 50.0, city_id=9),
        )
        == expected
    )


def test_rollup_subtotals_aggregate_rows_instead_of_group_means(run):
    rows = (
        reading_at(0, 10.0, country="XA", rain=1.0),
        reading_at(1, 40.0, country="XA", rain=2.0),
        reading_at(24 * 30, 40.01, city_id=2),
    )
    columns = (
        "level country month readings city_count avg_temperature spikes rainy_city_days"
    )
    january = (2, 1, 25, 0, 1)
    february = (1, 1, 40.01, 1, 0)
    assert run("monthly_country_rollup", columns, *rows) == [
        ("all", "all", "all", 3, 2, 30.003333333, 1, 1),
        ("country", "XA", "all", *january),
        ("country", "unknown", "all", *february),
        ("country_month", "XA", "2024-01", *january),
        ("country_month", "unknown", "2024-02", *february),
        ("month", "all", "2024-01", *january),
        ("month", "all", "2024-02", *february),
    ]


def test_sunrise_is_day_and_sunset_is_night(run):
    sun_times = {
        "sunrise": to_epoch_seconds(time(-7)),
        "sunset": to_epoch_seconds(time(4)),
    }
    rows = [
        {
            "observation_time": to_epoch_seconds(time(hour)),
            "temperature": 283.15 + hour,
            **sun_times,
        }
        for hour in (-7, 1, 4)
    ]
    columns = "day_night readings avg_temperature relabelled"
    assert run("solar_day_night_temperature", columns, raw_data=rows) == [
        ("Day", 2, 7, 1),
        ("Night", 1, 14, 1),
    ]


def test_local_hour_profile_supports_any_utc_offset_up_to_18_hours(run):
    offsets = [(20_700, 100), (18_000, 101), (-1, 0), (64_800, 50), (64_801, 50)]
    rows = [
        {"timezone": offset, "humidity": humidity, "temperature": 0.0}
        for offset, humidity in offsets
    ]
    expected = [(6, 1, None, 50), (11, 1, None, 0), (17, 2, None, 100)]
    assert (
        run(
            "local_hour_profile",
            "local_hour readings avg_temperature avg_humidity",
            raw_data=rows,
        )
        == expected
    )


def test_anomaly_requires_five_readings_and_deviation_over_eight_degrees(run):
    noon_rows = [
        reading_at(24 * day, temperature)
        for day, temperature in enumerate([12.0, 19.0, 20.0, 21.0, 28.01])
    ]
    sparse_rows = [
        reading_at(24 * day + 1, temperature)
        for day, temperature in enumerate([20.0, 20.0, 20.0, 50.0])
    ]
    assert run(
        "temperature_anomalies", "usual_temperature deviation", *noon_rows, *sparse_rows
    ) == [(20, 8.01)]


def test_hourly_grid_forward_fills_up_to_three_hours(run):
    rows = reading_at(0, 1.0), reading_at(0, 2.0), reading_at(5 + SECOND_IN_HOURS, 3.0)
    expected = [(time(hour), 2) for hour in range(4)] + [
        (time(hour), 3) for hour in (6, 7, 8)
    ]
    assert run("hourly_grid", "grid_time temperature", *rows) == expected


def test_dry_or_missing_day_ends_rain_spell(run):
    rows = (
        reading_at(24 * day, rain=rain)
        for day, rain in [
            (0, 1.0),
            (1, 3.0),
            (2, 0.0),
            (3, 0.1),
            (5, 2.0),
            (6, math.nan),
        ]
    )
    expected = [(DAY, 2, 3), (date(2024, 1, 13), 1, 0.1), (date(2024, 1, 15), 1, 2)]
    assert run("rain_spells", "first_day days peak_rain", *rows) == expected


def test_overlapping_rain_intervals_count_once_and_split_at_midnight(run):
    rows = (
        reading_at(0, rain=9.0),
        reading_at(0, rain=2.0),
        reading_at(0.5, rain=4.0),
        reading_at(12.25, rain=8.0),
        reading_at(36, rain=0.0),
    )
    expected = [(DAY, 2.25, 2 + 2 + 6), (date(2024, 1, 11), 1.25, 2)]
    assert run("daily_rainfall", "day covered_hours rain_mm", *rows) == expected


def test_heat_events_merge_transitively_within_25_km_and_one_day(run):
    hot_days = [
        (1, 0, 41.0),
        (2, 1, 45.0),
        (3, 2, 42.0),
        (4, 2, 43.0),
        (1, 3, 40.0),
        (1, 4, 44.0),
    ]
    rows = (
        reading_at(24 * day, temperature, city_id=city)
        for city, day, temperature in hot_days
    )
    columns = "peak_temperature first_city_id city_count hot_days"
    expected = [(43, 4, 1, 1), (44, 1, 1, 1), (45, 1, 3, 3)]
    assert (
        run(
            "heat_events",
            columns,
            *rows,
            cities=make_equator_cities(0, 24.99, 49.98, 74.99),
        )
        == expected
    )


def test_bias_uses_median_of_at_least_two_neighbours_within_50_km(run):
    rows = (
        reading_at(0, temperature, city_id=city)
        for city, temperature in [(1, 10.0), (2, 20.0), (2, 22.0), (3, 14.0)]
    )
    expected = [(1, 1, 0, None), (2, 2, 1, 21 - 12), (3, 1, 0, None)]
    assert (
        run(
            "neighbour_bias",
            "city_id neighbours hours bias",
            *rows,
            cities=make_equator_cities(0, 49.99, 50.01),
        )
        == expected
    )


def test_layers_are_reconciled_by_ingest_seq(run):
    raw, facts = (
        [{"ingest_seq": seq} for seq in ingest_seqs]
        for ingest_seqs in ([1, 1, 2, 3], [1, 1, 4])
    )
    columns = "day in_both only_raw only_facts written_twice"
    assert run(
        "reconcile_layers", columns, raw_data=raw, weather_observations=facts
    ) == [(DAY, 1, 2, 1, 1)]


def test_orphan_check_matches_dimension_rows_with_null_attributes(run):
    facts = [
        {},
        {"city_id": None},
        {"city_id": 2, "weather_id": None},
        {"weather_id": 2},
    ]
    star_tables = {
        "weather_observations": facts,
        "cities": [{"city_id": 1}],
        "weather": [{"weather_id": 1}],
    }
    expected = [(1, "null", "ok"), (2, "unknown", "null"), (3, "ok", "unknown")]
    assert (
        run("orphan_facts", "ingest_seq city_status condition_status", **star_tables)
        == expected
    )


def test_plausible_range_bounds_are_inclusive(run):
    rows = (
        reading_at(0, temperature)
        for temperature in (-90.01, -90.0, 60.0, 60.01, math.inf, math.nan, None)
    )
    profile = run(
        "quality_profile",
        "measure missing implausible plausible min_value max_value",
        *rows,
    )
    assert len(profile) == 9
    assert {("temperature", 2, 3, 2, -90, 60), ("rain", 7, 0, 0, None, None)} <= set(
        profile
    )


def test_poll_health_counts_only_first_response_per_listed_request(run):
    statuses = [(1, 429), (1, 200), (2, 200), (3, 404), (4, 500), (5, None), (99, 200)]
    tables = {
        "city_requests": [{"request_id": request_id} for request_id in range(1, 9)],
        "api_responses": [
            {"request_id": request_id, "status": status}
            for request_id, status in statuses
        ],
    }
    columns = (
        "expected succeeded not_found throttled other_errors unanswered success_share"
    )
    assert run("poll_health", columns, **tables) == [(8, 1, 1, 1, 1, 4, 0.125)]


def test_request_resolves_to_latest_response_with_integer_city_id(run):
    responses = [(1, body(id=5)), (1, body()), (1, body(id=8.5)), (2, body())]
    tables = {
        "city_requests": [
            {"request_id": request_id, "city": city}
            for request_id, city in enumerate("AaB", start=1)
        ],
        "api_responses": [
            {"request_id": request_id, "body": payload}
            for request_id, payload in responses
        ],
    }
    expected = [(1, 2, 7, False, 2), (2, 1, 7, True, 2), (3, 0, None, None, 0)]
    assert (
        run(
            "request_resolution",
            "request_id replies city_id name_differs sharing_requests",
            **tables,
        )
        == expected
    )


def test_field_profile_detects_schema_drift_at_any_depth_and_array_index(run):
    nested = True
    for _ in range(30):
        nested = [nested]
    before = body(main={"temp": 1, "x": {"a": 1}}, weather=[{"id": 1}, {"id": 2}])
    after = body(
        main={"temp": 1, "x": {"a": "1", "new": {}}},
        weather=[{"id": 1}, {"id": "2"}],
        **{"main.temp": nested},
    )
    responses = [{"body": before}, {"body": after, "polled_at": time(1)}]
    assert {
        ("main.temp", "number", 2, NOON, True),
        ("main.x.a", "number", 1, NOON, False),
        ("main.x.a", "text", 1, time(1), False),
        ("main.x.new", "object", 1, time(1), False),
        ("weather[0].id", "number", 2, NOON, True),
        ("weather[1].id", "text", 1, time(1), False),
        ('["main.temp"]' + "[0]" * 30, "boolean", 1, time(1), False),
    } <= set(
        run(
            "reply_field_profile",
            "path kind replies first_seen loaded",
            api_responses=responses,
        )
    )


def test_deduplication_keeps_latest_row_and_does_not_flag_nan_as_conflict(run):
    rows = (
        reading_at(0, 1.0),
        reading_at(0, math.nan),
        reading_at(1, 1.0),
        reading_at(1, 2.0),
        {"observation_time": datetime(1970, 1, 1)},
    )
    expected = [(1, None, 2, False), (3, 2, 2, True)]
    assert (
        run("distinct_readings", "ingest_seq temperature copies conflicting", *rows)
        == expected
    )


def test_condition_mix_uses_dense_rank_for_ties(run):
    rows = (
        {"weather_condition": condition}
        for condition in ("Fog", "Fog", "fog", "fog", "Hail", None)
    )
    expected = [("Fog", 2, 0.4, 1), ("Hail", 1, 0.2, 2), ("fog", 2, 0.4, 1)]
    assert (
        run(
            "condition_mix_by_city",
            "weather_condition count share condition_rank",
            *rows,
        )
        == expected
    )


def test_daily_range_differs_from_per_reading_variation(run):
    rows = [
        reading_at(0, 10.0, temp_min=9.0, temp_max=12.0),
        reading_at(1, 18.0),
        reading_at(2, -273.15),
    ]
    rows.append(reading_at(24, 5.0, temp_min=5.0, temp_max=6.0))
    assert run(
        "temp_variation_by_city", "temp_variation days avg_daily_range", *rows
    ) == [(2, 2, 4)]


def test_outlier_threshold_separates_values_less_than_one_hundredth_apart(run):
    rows = (
        reading_at(0, temperature)
        for temperature in (9.0, 9.5, 10.0, 10.5, 11.0, 11.5, 12.0, 14.999, 15.001)
    )
    assert run(
        "temperature_box_stats", "q1 q3 whisker_low whisker_high outliers", *rows
    ) == [(10, 12, 9, 14.999, 1)]
