"""Cluster cities by climate and fit their daily temperature cycles."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import finite_or_null
from meteospark.functions.times import SECONDS_PER_DAY, start_of_day, seconds_between
from meteospark.operators.selection import (
    filter_valid_readings,
    valid_temperature_or_null,
)
from meteospark.session import checkpoint_to_shared_dir, run_concurrently

_FEATURE_COLUMNS = ("avg_temperature", "avg_humidity", "avg_wind_speed")


def cluster_cities_by_climate(
    wide: DataFrame, num_clusters: int = 4, num_restarts: int = 5
) -> DataFrame:
    """Return each city's mean temperature, humidity and wind speed, and its k-means ``cluster``.

    The three features are standardized before clustering. K-means can converge to a poor local optimum, so models
    with different seeds are fitted concurrently and the one with the lowest training cost is used.
    """
    cities = checkpoint_to_shared_dir(
        wide.groupBy("city_id")
        .agg(
            F.avg(valid_temperature_or_null()).alias("avg_temperature"),
            F.expr(
                "avg(humidity) FILTER (WHERE humidity BETWEEN 0 AND 100) AS avg_humidity"
            ),
            F.avg(finite_or_null(F.col("wind_speed"))).alias("avg_wind_speed"),
        )
        .dropna(subset=list(_FEATURE_COLUMNS))
    )
    feature_stats = cities.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURE_COLUMNS)
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
        if stddev and math.isfinite(stddev)
    ]
    if not z_scores:
        return cities.withColumn("cluster", F.lit(0))

    features_df = cities.withColumn("features", array_to_vector(F.array(*z_scores)))
    make_kmeans = partial(
        KMeans,
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=200,
        tol=1e-3,
        predictionCol="cluster",
    )
    models = run_concurrently(
        wide.sparkSession,
        (
            partial(make_kmeans(seed=seed).fit, features_df)
            for seed in range(num_restarts)
        ),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def fit_daily_cycle(wide: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit a 24-hour sinusoid to each city's temperatures by least squares.

    Cities with readings in fewer than ``min_hours`` distinct hours of the day are excluded. A single aggregation
    computes each city's means and covariances, and the two normal equations are solved in closed form.
    """
    time = F.col("observation_time")
    angle = seconds_between(start_of_day(time), time) * F.expr(
        f"2 * pi() / {SECONDS_PER_DAY}"
    )
    features_df = filter_valid_readings(wide).withColumns(
        {"c": F.cos(angle), "s": F.sin(angle), "t": F.col("temperature")}
    )
    moments = features_df.groupBy("city_id").agg(
        F.count("*").alias("readings"),
        F.expr("bit_count(bit_or(shiftleft(1, hour(observation_time)))) AS hours_seen"),
        *(F.expr(f"avg({name}) AS {name}") for name in "cst"),
        *(
            F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
            for a, b in ("cc", "cs", "ss", "ct", "st", "tt")
        ),
    )
    coefficients = moments.filter(F.col("hours_seen") >= min_hours).selectExpr(
        "*",
        "try_divide(ct * ss - st * cs, cc * ss - cs * cs) AS cos_weight",
        "try_divide(st * cc - ct * cs, cc * ss - cs * cs) AS sin_weight",
    )
    return coefficients.selectExpr(
        "city_id",
        "readings",
        "t - cos_weight * c - sin_weight * s AS level",
        "cos_weight",
        "sin_weight",
        "hypot(cos_weight, sin_weight) AS amplitude",
        "sqrt(greatest(tt - cos_weight * ct - sin_weight * st, 0)) AS rmse",
    )
