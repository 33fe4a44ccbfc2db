"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.scaling.partitions import fits_broadcast

# After isolating this many hot keys, no remaining key holds more than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key. ``how`` must be inner or any left join type.

    A lookup table within the session's broadcast threshold is broadcast. A larger one uses a shuffle join that scans
    ``df`` once and relies on adaptive query execution (AQE) to split skewed partitions. AQE does so only if the join
    shares its partitioning with no upstream or downstream operator, so a key hash is added to the join keys. If AQE
    skew joins are disabled, the lookup rows for hot keys are broadcast and only the rest is shuffled, at the cost of
    extra scans.
    """
    join_keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in keys)
    )
    if all(
        df.sparkSession.conf.get(setting).lower() == "true"
        for setting in _SKEW_SETTINGS
    ):
        df, lookup_df = (
            side.withColumn("_key_hash", key_hash) for side in (df, lookup_df)
        )
        return df.join(lookup_df, [*join_keys, "_key_hash"], how).drop("_key_hash")

    hot_keys = (
        df.groupBy(key_hash.alias("key"))
        .count()
        .orderBy(F.desc("count"))
        .head(MAX_HOT_KEYS)
    )
    is_hot = key_hash.isin([row.key for row in hot_keys])
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), join_keys, how
    )
    return hot_joined.unionByName(df.filter(~is_hot).join(lookup_df, join_keys, how))
