"""Short-range forecasts per city and hour.

Both models are pooled across all cities, so new cities get forecasts immediately. To avoid data leakage, features use
only the current and earlier hours, and training uses only examples whose outcome was known before the cutoff. All
windows run over hourly aggregates, so even the highest-volume city contributes only one row per hour.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from meteospark.functions.numbers import clamp, is_finite
from meteospark.functions.times import from_epoch_hour, to_epoch_hour, time_literal
from meteospark.operators.selection import filter_valid_readings, filter_valid_time
from meteospark.session import checkpoint_to_shared_dir, materialize

TEMPERATURE_LEAD_HOURS = 6
RAIN_LEAD_HOURS = 3

# Lookback window for the baseline, which is the mean for the same hour on previous days.
MEMORY_DAYS = 14

# Maximum plausible deviation from the baseline, in degrees Celsius. Any excess is treated as sensor error.
_MAX_ANOMALY = 8.0

# Temperature differences are clamped to this many degrees Celsius so that corrupt readings cannot overflow the fit.
_MAX_DIFFERENCE = 100.0

_RIDGE_PENALTY = 1e-4


def forecast_temperature(wide: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Return the temperature, six-hour forecast and actual outcome for each city and hour from ``cutoff`` onward.

    Linear regression predicts the change from the city's baseline change over those hours and its current anomaly.
    """
    train_df, inference_df = _split(
        materialize(_build_temperature_examples(wide)), cutoff, TEMPERATURE_LEAD_HOURS
    )
    if train_df.isEmpty():
        predictions = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            _vectorize_features(train_df)
        )
        predictions = model.transform(_vectorize_features(inference_df))
    forecast = F.col("temperature") + F.col("prediction")
    return predictions.select(
        "city_id", "hour_start", "temperature", "actual", forecast.alias("forecast")
    )


def forecast_rain(wide: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Return the rain probability three hours ahead and actual outcome for each city and hour from ``cutoff`` onward.

    Logistic regression uses current rain, cloud cover and humidity. The features are binned, so training
    iterates over a few thousand weighted combinations instead of the full history.
    """
    train_df, inference_df = _split(
        materialize(_build_rain_examples(wide)), cutoff, RAIN_LEAD_HOURS
    )
    weighted_df = checkpoint_to_shared_dir(
        train_df.groupBy("features", "label").count()
    )
    if weighted_df.isEmpty():
        predictions = inference_df.withColumn(
            "probability", F.col("wet_now").cast("double")
        )
    else:
        regression = LogisticRegression(
            weightCol="count",
            probabilityCol="chances",
            regParam=_RIDGE_PENALTY,
            tol=1e-4,
        )
        model = regression.fit(_vectorize_features(weighted_df))
        predictions = model.transform(_vectorize_features(inference_df)).withColumn(
            "probability", vector_to_array("chances")[1]
        )
    return predictions.select(
        "city_id", "hour_start", "wet_now", "wet_later", "probability"
    )


def _build_temperature_examples(wide: DataFrame) -> DataFrame:
    """Build hourly examples labeled with the temperature change over the lead time.

    Labels from previous days are already observed, so their mean can serve as the baseline change without leakage.
    """
    lead_hours = TEMPERATURE_LEAD_HOURS
    same_hour_window = Window.partitionBy(
        "city_id", "chain", F.expr("hour % 24")
    ).orderBy("hour")
    lookback_window = same_hour_window.rangeBetween(-24 * MEMORY_DAYS, -24)
    anomaly = clamp(
        F.expr("coalesce(temperature - usual_value, 0)"),
        -_MAX_DIFFERENCE,
        _MAX_DIFFERENCE,
    )
    clamped_anomaly = clamp(anomaly, -_MAX_ANOMALY, _MAX_ANOMALY)
    return (
        _group_by_city_hour(filter_valid_readings(wide), lead_hours)
        .agg(F.avg("temperature").alias("temperature"))
        .withColumn("actual", _lead_by_hours("temperature", lead_hours))
        .withColumn(
            "label",
            clamp(F.expr("actual - temperature"), -_MAX_DIFFERENCE, _MAX_DIFFERENCE),
        )
        .withColumn("usual_value", F.avg("temperature").over(lookback_window))
        .withColumn("usual_change", F.avg("label").over(lookback_window))
        .withColumn(
            "features",
            F.array(
                F.expr("coalesce(usual_change, 0)"),
                clamped_anomaly,
                anomaly - clamped_anomaly,
            ),
        )
        .drop("usual_value", "usual_change")
    )


def _build_rain_examples(wide: DataFrame) -> DataFrame:
    hourly = _group_by_city_hour(
        filter_valid_time(wide).filter(is_finite(F.col("rain"))), RAIN_LEAD_HOURS
    ).agg(
        F.max("rain").alias("rain"),
        F.expr("avg(clouds) FILTER (WHERE clouds BETWEEN 0 AND 100) AS clouds"),
        F.expr("avg(humidity) FILTER (WHERE humidity BETWEEN 0 AND 100) AS humidity"),
    )
    features = """array(
        double(rain > 0),
        rint(4 * ln(1 + least(greatest(rain, 0), 100))),
        rint(coalesce(clouds, 50) / 2),
        rint(coalesce(humidity, 50) / 5)) AS features"""
    return (
        hourly.selectExpr("city_id", "hour", "chain", "rain > 0 AS wet_now", features)
        .withColumn("wet_later", _lead_by_hours("wet_now", RAIN_LEAD_HOURS))
        .withColumn("label", F.col("wet_later").cast("double"))
    )


def _group_by_city_hour(df: DataFrame, lead_hours: int) -> GroupedData:
    """Group by city, epoch ``hour`` and ``chain``, which is the hour modulo ``lead_hours``."""
    hour = to_epoch_hour(F.col("observation_time"))
    return df.groupBy("city_id", hour.alias("hour"), (hour % lead_hours).alias("chain"))


def _lead_by_hours(column: str, lead_hours: int) -> Column:
    """Return the city's value exactly ``lead_hours`` later, or null if that hour is missing."""
    window = Window.partitionBy("city_id", "chain").orderBy("hour")
    return F.when(
        F.lead("hour").over(window) == F.col("hour") + lead_hours,
        F.lead(column).over(window),
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _split(
    examples: DataFrame, cutoff: date | datetime, lead_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and inference sets at ``cutoff``."""
    hour = F.col("hour")
    cutoff_hour = to_epoch_hour(time_literal(cutoff))
    train_df = examples.filter(
        F.col("label").isNotNull() & (hour + lead_hours < cutoff_hour)
    )
    return train_df, examples.filter(hour >= cutoff_hour).withColumn(
        "hour_start", from_epoch_hour(hour)
    )
