"""Classify weather conditions from measurements to label facts with a missing condition."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.times import time_literal
from meteospark.scaling.joins import lookup_join
from meteospark.session import checkpoint_to_shared_dir, materialize

# (lower bound, upper bound, bin width) per feature. Out-of-range values are clamped.
FEATURE_BINS = {
    "temperature": (-10, 40, 2),
    "humidity": (0, 100, 5),
    "wind_speed": (0, 25, 1),
    "rain": (0, 5, 0.25),
    "clouds": (0, 100, 2),
}

_TREE_DEPTH = 7

# The tree samples each partition to choose splits. Fixed partitioning makes it depend only on the training data.
_TRAINING_PARTITIONS = 8


def infer_conditions(
    facts: DataFrame, conditions: DataFrame, cutoff: date | datetime
) -> DataFrame:
    """Train on labeled facts before ``cutoff`` and predict a condition for all other facts.

    The decision tree is trained on weighted combinations of binned features, so the training set stays bounded as
    history grows. Duplicate facts count once. Predictions are null if there is no training data.
    """
    labels = conditions.selectExpr("weather_id", "weather_condition AS known_condition")
    is_training = F.col("known_condition").isNotNull() & (
        F.col("observation_time") < time_literal(cutoff)
    )
    examples = materialize(
        lookup_join(facts, labels, "weather_id", how="left")
        .withColumn("is_training", is_training.eqNullSafe(True))
        .selectExpr(
            "ingest_seq",
            "known_condition",
            "is_training",
            *(_bucketize(name) for name in FEATURE_BINS),
        )
        .distinct()
    )
    features = array_to_vector(F.array(*FEATURE_BINS))
    group_keys = ["known_condition", *FEATURE_BINS]
    train_df = examples.filter("is_training").groupBy(*group_keys).count()
    train_df = checkpoint_to_shared_dir(
        train_df.repartition(_TRAINING_PARTITIONS, *FEATURE_BINS).sortWithinPartitions(
            *group_keys
        )
    )
    inference_df = examples.filter("NOT is_training")
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "ingest_seq", "known_condition", "string(NULL) AS predicted_condition"
        )

    label_indexer = StringIndexer(
        inputCol="known_condition", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    tree = DecisionTreeClassifier(
        weightCol="count", maxDepth=_TREE_DEPTH, maxBins=64, seed=0
    )
    model = tree.fit(label_indexer.transform(train_df).withColumn("features", features))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_condition",
        labels=label_indexer.labels,
    )
    predictions = label_decoder.transform(
        model.transform(inference_df.withColumn("features", features))
    )
    return predictions.select("ingest_seq", "known_condition", "predicted_condition")


def _bucketize(column: str) -> str:
    """Return SQL for a feature's bin index. Null and NaN map to -1 so the tree can distinguish missing values."""
    low, high, bin_width = FEATURE_BINS[column]
    bin_expr = (
        f"ceil((least(greatest({column}, {low}), {high}) - ({low})) / {bin_width}D)"
    )
    return f"double(IF(nanvl({column}, NULL) IS NULL, -1, {bin_expr})) AS {column}"
