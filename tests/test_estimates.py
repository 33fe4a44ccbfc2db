"""Tests that compare approximate aggregations and bootstrap estimates with reference results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from meteospark.operators import coverage
from meteospark.operators.bootstrap import bootstrap_trend
from meteospark.operators.distributions import PERCENTILES
from meteospark.queries import climatology, dashboard, dashboard_sql
from meteospark.sources.extracts import read_wide
from tests.builders import NOON, sorted_values, values, wide
from tests.comparison import assert_same_rows, run_sql

DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir"]
EXACT_COUNTS_SQL = """
    count(*) AS row_count, count(DISTINCT city_id) AS cities, count(DISTINCT (city_id, observation_time)) AS readings"""


def assert_close_counts(estimated, exact):
    assert estimated[0] == exact["row_count"]
    assert list(estimated[1:]) == pytest.approx(
        [exact["cities"], exact["readings"]], rel=0.05, abs=3
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_coverage_is_within_five_percent_for_every_period(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT period, {EXACT_COUNTS_SQL}
        FROM (SELECT *, strftime(observation_time, '%Y-%m-%d') AS day FROM wide_observations),
            unnest([day, day[:7], 'all']) AS periods(period)
        WHERE day IS NOT NULL GROUP BY period"""
    exact = {row["period"]: row for row in run_sql(sql, data_dir).to_pylist()}
    estimated = {
        period: counts
        for period, *counts in values(
            climatology.approx_coverage_counts(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for period, counts in estimated.items():
        assert_close_counts(counts, exact[period])


def test_date_range_coverage_is_estimated_from_daily_summaries(spark, medium_dir):
    daily_df = coverage.daily_coverage(read_wide(spark, medium_dir))
    sql = f"""
        SELECT {EXACT_COUNTS_SQL} FROM wide_observations
        WHERE observation_time::DATE BETWEEN '2023-12-30' AND '2024-01-09'"""
    (estimated,) = values(
        coverage.coverage_between(daily_df, date(2023, 12, 30), date(2024, 1, 9))
    )
    assert_close_counts(estimated, run_sql(sql, medium_dir).to_pylist()[0])
    assert values(
        coverage.coverage_between(daily_df, date(2000, 1, 1), date(2000, 1, 2))
    ) == [(0, 0, 0)]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_approx_percentile_rank_error_is_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """SELECT city_name, list(temperature) AS temperatures FROM wide_observations
        WHERE city_name IS NOT NULL AND isfinite(temperature) GROUP BY city_name"""
    exact = {
        row["city_name"]: np.array(row["temperatures"])
        for row in run_sql(sql, data_dir).to_pylist()
    }
    actual = values(dashboard.approx_temperature_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(temperatures)) for name, temperatures in exact.items()
    )
    for name, reading_count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(PERCENTILES.values(), estimates):
            assert estimate in exact[name]
            assert (exact[name] < estimate).sum() <= (
                quantile + 0.01
            ) * reading_count + 1
            assert (exact[name] <= estimate).sum() >= (
                quantile - 0.01
            ) * reading_count - 1


def test_bootstrap_rows_and_means_match_temperature_trend(spark, awkward_dir):
    trend_df = dashboard.temperature_trend_bootstrap(spark, awkward_dir)
    columns = [
        "observation_time",
        "readings",
        "mean_temperature",
        "band_low <= band_high AS has_band",
    ]
    sql = f"SELECT {', '.join(columns)} FROM ({dashboard_sql.TEMPERATURE_TREND})"
    assert_same_rows(trend_df.selectExpr(*columns), run_sql(sql, awkward_dir))


def make_bootstrap_groups():
    rng = np.random.default_rng(0)
    return [
        [1.0, 3.0],
        [20.001, 20.002],
        [7.7] * 5,
        *(rng.normal(15, 10, size).round(2) for size in [3, 3, 4, 5, 8, 30, 30, 200]),
        [20.0] * 40 + [-273.15],
        [20.0] * 1500 + [-273.15],
        [20.0, 450.0, 450.0, 450.0, 9999.0],
        [20.0] * 5 + [999.0] * 4 + [9999.0],
        [*rng.normal(20, 1, 1500), *[450.0] * 30, 99999.0],
        [20.0, 21.0, 22.0, math.inf],
        [-math.inf, 20.0, 21.0, 22.0],
        rng.normal(20, 3, 1500),
        rng.normal(20, 0.001, 1500),
        [*rng.normal(-20, 2, 900), *rng.normal(30, 2, 300), -273.15, -273.15, 60.0],
    ]


def make_readings_df(groups):
    times = (NOON + timedelta(seconds=i) for i in range(len(groups)))
    return wide(
        *(
            {"observation_time": time, "temperature": value}
            for time, group in zip(times, groups)
            for value in group
        )
    )


@pytest.mark.parametrize("chunk_values", [32_768, 100, 4])
def test_confidence_bands_match_reference_bootstrap(chunk_values):
    groups = [
        group
        for group in make_bootstrap_groups()
        if len(set(group)) <= 50 * chunk_values
    ]
    trend_df = bootstrap_trend(make_readings_df(groups), chunk_values=chunk_values)
    rng = np.random.default_rng(1)
    bands = sorted_values(trend_df, "observation_time", "band_low", "band_high")
    for group, (_, low, high) in zip(groups, bands, strict=True):
        means = rng.choice(group, (20_000, len(group))).mean(axis=1)
        bounds = np.quantile(means, [0.005, 0.05, 0.95, 0.995], method="nearest")
        assert bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
        assert min(group) <= low <= high <= max(group)


def test_confidence_bands_do_not_depend_on_partitioning():
    df = make_readings_df([*make_bootstrap_groups()[:-2], [math.nan, None, 4.0]])
    assert_same_rows(
        bootstrap_trend(df.coalesce(1)), bootstrap_trend(df.repartition(7))
    )
