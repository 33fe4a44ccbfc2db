"""Tests that validate models against held-out data and brute-force reference implementations."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteospark.models import climate, conditions, forecasts
from meteospark.queries import learning
from meteospark.queries.shared_sql import (
    VALID_READINGS,
    HAS_VALID_TEMPERATURE,
    HAS_VALID_TIME,
)
from meteospark.schemas import CONDITIONS_SCHEMA, FACTS_SCHEMA
from meteospark.sources.extracts import read_extract, read_wide
from tests.builders import NOON, table, sorted_values, values, wide
from tests.comparison import assert_same_rows, run_sql

HOURLY_TEMPERATURES_SQL = f"""
    WITH hourly AS (
        SELECT city_id, date_trunc('hour', observation_time) AS hour_start, avg(temperature) AS temperature
        FROM {VALID_READINGS} GROUP BY ALL)
    SELECT now.*, later.temperature AS actual
    FROM hourly AS now
    LEFT JOIN hourly AS later ON later.city_id = now.city_id AND later.hour_start = now.hour_start + INTERVAL 6 HOURS
    WHERE now.hour_start >= '2024-01-21'"""
WET_HOURS_SQL = f"""
    WITH hourly AS (
        SELECT city_id, date_trunc('hour', observation_time) AS hour_start, bool_or(rain > 0) AS wet_now
        FROM wide_observations WHERE {HAS_VALID_TIME} AND isfinite(rain) GROUP BY ALL)
    SELECT now.*, later.wet_now AS wet_later
    FROM hourly AS now
    LEFT JOIN hourly AS later ON later.city_id = now.city_id AND later.hour_start = now.hour_start + INTERVAL 3 HOURS
    WHERE now.hour_start >= '2024-01-21'"""
HELD_OUT_FACTS_SQL = """
    SELECT DISTINCT ingest_seq, weather_condition AS known_condition
    FROM weather_observations LEFT JOIN weather USING (weather_id)
    WHERE weather_condition IS NULL OR observation_time IS NULL OR observation_time >= '2024-01-26'"""
CITY_MEANS_SQL = f"""
    SELECT city_id, avg(temperature) FILTER ({HAS_VALID_TEMPERATURE}) AS avg_temperature,
        avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity,
        avg(wind_speed) FILTER (isfinite(wind_speed)) AS avg_wind_speed
    FROM wide_observations GROUP BY city_id HAVING avg_temperature + avg_humidity + avg_wind_speed IS NOT NULL"""


@pytest.mark.parametrize(
    ("query", "sql", "column", "law"),
    [
        (
            learning.forecast_temperature,
            HOURLY_TEMPERATURES_SQL,
            "forecast",
            math.isfinite,
        ),
        (
            learning.forecast_rain,
            WET_HOURS_SQL,
            "probability",
            lambda probability: 0 <= probability <= 1,
        ),
        (
            learning.infer_missing_conditions,
            HELD_OUT_FACTS_SQL,
            "predicted_condition",
            lambda name: name is not None,
        ),
        (
            learning.climate_clusters,
            CITY_MEANS_SQL,
            "cluster",
            lambda cluster: cluster in range(4),
        ),
    ],
    ids=["temperature", "rain", "conditions", "clusters"],
)
def test_every_edge_case_row_gets_valid_prediction(
    spark, awkward_dir, query, sql, column, law
):
    result = query(spark, awkward_dir).toArrow()
    assert_same_rows(result.drop_columns(column), run_sql(sql, awkward_dir))
    assert all(map(law, result[column].to_pylist()))


def test_temperature_forecast_beats_persistence_baseline(spark, medium_dir):
    scored = (
        learning.forecast_temperature(spark, medium_dir).toArrow().to_pandas().dropna()
    )
    assert len(scored) >= 2000
    assert (scored.forecast - scored.actual).abs().mean() <= 0.5 * (
        scored.temperature - scored.actual
    ).abs().mean()


def test_rain_forecast_beats_constant_and_persistence_baselines(spark, medium_dir):
    scored = learning.forecast_rain(spark, medium_dir).dropna().toArrow().to_pandas()
    outcome = scored.wet_later.astype(float)
    brier_score = ((scored.probability - outcome) ** 2).mean()
    assert brier_score <= 0.8 * outcome.var(ddof=0)
    assert brier_score <= 0.8 * (scored.wet_now != scored.wet_later).mean()


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_temperature, forecasts.forecast_rain]
)
def test_forecast_does_not_leak_future_data(spark, medium_dir, forecast):
    history_df = read_wide(spark, medium_dir)
    end_time = "TIMESTAMP_NTZ '2024-01-21 02:00:00'"
    with_future_df = forecast(history_df, learning.FORECAST_CUTOFF).where(
        f"hour_start < {end_time}"
    )
    without_future_df = forecast(
        history_df.where(f"observation_time < {end_time}"), learning.FORECAST_CUTOFF
    )
    assert not without_future_df.isEmpty()
    assert_same_rows(
        with_future_df.drop("actual", "wet_later"),
        without_future_df.drop("actual", "wet_later"),
    )


@pytest.mark.parametrize("hours", [0, 7, 60])
def test_forecasts_handle_unseen_city_with_empty_or_constant_history(hours):
    history = [
        {
            "observation_time": NOON + timedelta(hours=hour),
            "temperature": 5.0,
            "rain": 0.0,
        }
        for hour in range(hours)
    ]
    df = wide(
        *history,
        {
            "city_id": 2,
            "observation_time": datetime(2024, 2, 1),
            "temperature": 9.0,
            "rain": 0.0,
        },
    )
    assert values(forecasts.forecast_temperature(df, date(2024, 2, 1)), "forecast") == [
        pytest.approx(9.0)
    ]
    assert values(forecasts.forecast_rain(df, date(2024, 2, 1)), "probability") == [
        pytest.approx(0.0, abs=0.01)
    ]


def test_inferred_conditions_beat_majority_class_baseline(spark, medium_dir):
    scored = (
        learning.infer_missing_conditions(spark, medium_dir)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    baseline_errors = len(scored) - scored.known_condition.value_counts().max()
    assert (
        scored.known_condition != scored.predicted_condition
    ).sum() <= 0.5 * baseline_errors


def test_inferred_condition_ignores_own_weather_id_and_other_held_out_facts(
    spark, medium_dir
):
    facts_df = read_extract(spark, medium_dir, "weather_observations")
    conditions_df = read_extract(spark, medium_dir, "weather")
    before_cutoff = F.expr("observation_time < TIMESTAMP_NTZ '2024-01-26'")
    subset_df = facts_df.where(before_cutoff | F.expr("humidity > 50")).repartition(5)
    masked_df = subset_df.withColumn(
        "weather_id", F.when(before_cutoff, F.col("weather_id"))
    )
    results = (
        conditions.infer_conditions(df, conditions_df, learning.CONDITION_CUTOFF)
        for df in (facts_df, masked_df)
    )
    full_predictions, subset_predictions = (
        set(values(result, "ingest_seq", "predicted_condition")) for result in results
    )
    assert subset_predictions and subset_predictions < full_predictions


@pytest.mark.parametrize(
    ("cutoff", "predicted"),
    [(date(2024, 1, 1), [None, None]), (date(2024, 2, 1), [""])],
)
def test_conditions_come_from_training_facts_only(cutoff, predicted):
    facts_df = table(
        FACTS_SCHEMA, [{"weather_id": 1}, {"rain": math.nan}], observation_time=NOON
    )
    conditions_df = table(
        CONDITIONS_SCHEMA, [{"weather_id": 1, "weather_condition": ""}]
    )
    assert (
        sorted_values(
            conditions.infer_conditions(facts_df, conditions_df, cutoff),
            "predicted_condition",
        )
        == predicted
    )


def get_cluster_labels(points):
    rows = (
        {
            "city_id": city_id,
            "temperature": temperature,
            "humidity": int(humidity),
            "wind_speed": wind_speed,
        }
        for city_id, (temperature, humidity, wind_speed) in enumerate(points)
    )
    return np.array(
        values(
            climate.cluster_cities_by_climate(wide(*rows)).orderBy("city_id"), "cluster"
        )
    )


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clustering_converges_with_cost_near_best_kmeans_restart():
    rng = np.random.default_rng(0)
    raw = np.concatenate(
        [
            rng.normal(rng.uniform(20, 80, 3), 4, (size, 3))
            for size in (120, 60, 30, 9, 5, 3)
        ]
    ).round()
    labels = get_cluster_labels(raw)
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    assert (squared_distances(points, labels).argmin(axis=1) == labels).mean() >= 0.98

    costs = []
    for _ in range(200):
        trial_labels = (
            ((points[:, None] - rng.choice(points, 4, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(15):
            trial_labels = squared_distances(points, trial_labels).argmin(axis=1)
        costs.append(squared_distances(points, trial_labels).min(axis=1).sum())
    assert squared_distances(points, labels)[
        np.arange(len(points)), labels
    ].sum() <= 1.3 * min(costs)


@pytest.mark.parametrize(
    "temperatures", [[5.0] * 3, [5.0, 6.0], [0.0] * 50 + [1e-4, 0.1, 50.0]]
)
def test_up_to_k_distinct_points_get_separate_clusters(temperatures):
    labels = get_cluster_labels(
        [(temperature, 50, 2.0) for temperature in temperatures]
    )
    assert (
        len(set(labels))
        == len(set(zip(temperatures, labels)))
        == len(set(temperatures))
    )


def test_clustering_handles_feature_overflow():
    assert (
        len(
            set(
                get_cluster_labels(
                    [(1.7e308, 10, 2.0), (1.7e308, 10, 2.0), (5.0, 90, 2.0)]
                )
            )
        )
        == 2
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_daily_cycle_fit_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""
        SELECT city_id, list(temperature) AS temperatures,
            list(epoch_us(observation_time) // 1000000 % 86400) AS seconds
        FROM {VALID_READINGS} GROUP BY city_id HAVING count(DISTINCT hour(observation_time)) >= 12"""
    expected = {}
    for city in run_sql(sql, data_dir).to_pylist():
        angle = 2 * np.pi * np.array(city["seconds"]) / 86400
        design_matrix = np.column_stack(
            [np.ones_like(angle), np.cos(angle), np.sin(angle)]
        )
        weights, (residual,), *_ = np.linalg.lstsq(design_matrix, city["temperatures"])
        fit = [
            len(angle),
            *weights,
            math.hypot(*weights[1:]),
            math.sqrt(residual / len(angle)),
        ]
        expected[city["city_id"]] = pytest.approx(fit, abs=1e-7)
    assert expected
    assert {
        city: fit for city, *fit in values(learning.daily_cycle_fit(spark, data_dir))
    } == expected


def test_forecast_uses_current_temperature_as_baseline_even_when_extreme():
    hours = (NOON + timedelta(hours=hour) for hour in range(96))
    constant_df = wide(
        *({"observation_time": time, "temperature": 290.0} for time in hours)
    )
    forecast_df = forecasts.forecast_temperature(constant_df, NOON + timedelta(days=3))
    assert values(forecast_df, "forecast") == pytest.approx([290.0] * 24)
