"""Bootstrap confidence intervals for the mean temperature at each timestamp.

Sampling n readings with replacement is one multinomial draw over a timestamp's distinct values, so repeated values
are pre-aggregated into counts before the shuffle. A timestamp with too many distinct values for one task is split
into chunks: each resample's n draws are allocated across the chunks, sampled within them and summed. This preserves
the distribution, so resampling is exact for every timestamp, regardless of its size and values.

Sampling is seeded by timestamp, so results are deterministic across task retries and repartitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.operators.charts import filter_trend_readings
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize, register_module_by_value

register_module_by_value(__name__)

NUM_RESAMPLES = 1000

# The fraction of resamples in each tail, outside the confidence interval.
TAIL_PROBABILITY = 0.025

_DRAW_BATCH_SIZE = 1 << 21


def bootstrap_trend(
    wide: DataFrame,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = 0,
    chunk_values: int = 32_768,
) -> DataFrame:
    """Return the mean temperature per timestamp with its 95% percentile bootstrap confidence interval.

    The bounds are null for a single reading. A resample with both +inf and -inf has a NaN mean and counts in both tails.
    """
    tail_count = int(TAIL_PROBABILITY * num_resamples)

    @F.arrow_udf("array<double>")
    def compute_partial_means(chunks: pa.Array) -> pa.Array:
        return pa.array(
            list(_resample_partial_means(chunks, num_resamples, seed)),
            pa.list_(pa.float64()),
        )

    @F.arrow_udf("array<double>")
    def compute_intervals(chunks: pa.Array) -> pa.Array:
        intervals = [
            _confidence_interval(means, tail_count)
            for means in _resample_partial_means(
                chunks.drop_null(), num_resamples, seed
            )
        ]
        offsets = np.concatenate([[0], 2 * np.cumsum(chunks.is_valid())])
        return pa.ListArray.from_arrays(offsets, np.ravel(intervals))

    single_chunk, multi_chunk = _split_into_chunks(
        filter_trend_readings(wide), chunk_values
    )
    chunk = F.struct(
        F.xxhash64("observation_time").alias("key"),
        "place",
        "sizes",
        "tally.temperature",
        "tally.count",
    )
    # Compute the interval of a single-chunk timestamp inside the UDF to avoid shuffling its resamples.
    single_chunk_intervals = single_chunk.withColumn(
        "band", compute_intervals(F.when(F.col("lowest") < F.col("highest"), chunk))
    )

    group_columns = ["observation_time", "readings", "total", "lowest", "highest"]
    partial_means = multi_chunk.select(
        *group_columns,
        F.posexplode(compute_partial_means(chunk)).alias("resample", "share"),
    )
    means = partial_means.groupBy(*group_columns, "resample").agg(
        F.sum("share").alias("mean")
    )
    interval_exprs = (
        f"sort_array(collect_list(nanvl(mean, double('-inf'))))[{tail_count}]",
        f"sort_array(collect_list(nanvl(mean, double('inf'))), false)[{tail_count}]",
    )
    multi_chunk_intervals = means.groupBy(*group_columns).agg(
        F.array(*map(F.expr, interval_exprs)).alias("band")
    )

    bound_exprs = (
        f"IF(readings > 1, least(greatest(get(band, {index}), lowest), highest), NULL) AS {name}"
        for index, name in enumerate(("band_low", "band_high"))
    )
    all_intervals = single_chunk_intervals.select(*multi_chunk_intervals.columns).union(
        multi_chunk_intervals
    )
    return all_intervals.selectExpr(
        "observation_time",
        "readings",
        "total / readings AS mean_temperature",
        *bound_exprs,
    )


def _split_into_chunks(
    readings: DataFrame, chunk_values: int
) -> tuple[DataFrame, DataFrame]:
    """Return the chunks of single-chunk timestamps and of multi-chunk timestamps as separate DataFrames.

    Each row has its timestamp's summary statistics, its value counts (``tally``) and its index (``place``) into the
    timestamp's chunk ``sizes``.
    """
    value_counts = materialize(
        readings.groupBy("observation_time", "temperature").count()
    )
    chunk_counts = value_counts.groupBy("observation_time").agg(
        F.ceil(F.count("*") / chunk_values).alias("chunks")
    )
    skewed_keys = materialize(chunk_counts.filter("chunks > 1"))
    aggregates = [
        F.expr("sort_array(collect_list(struct(temperature, count))) AS tally"),
        F.expr("sum(count) AS readings"),
        F.expr("sum(count * temperature) AS total"),
        F.expr("min(temperature) AS lowest"),
        F.expr("max(temperature) AS highest"),
    ]
    single_chunk = (
        lookup_join(value_counts, skewed_keys, "observation_time", how="left_anti")
        .groupBy("observation_time")
        .agg(*aggregates)
    )

    chunk_id = F.expr("pmod(xxhash64(temperature), chunks) AS number")
    multi_chunk = (
        lookup_join(value_counts, skewed_keys, "observation_time")
        .groupBy("observation_time", chunk_id)
        .agg(*aggregates)
    )
    ordered_window = Window.partitionBy("observation_time").orderBy("number")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_aggregates = {
        "sizes": F.collect_list("readings"),
        "readings": F.sum("readings"),
        "total": F.sum("total"),
    }
    window_aggregates |= {"lowest": F.min("lowest"), "highest": F.max("highest")}
    multi_chunk = multi_chunk.withColumn(
        "place", F.row_number().over(ordered_window) - 1
    )
    return (
        single_chunk.withColumns({"place": F.lit(0), "sizes": F.array("readings")}),
        multi_chunk.withColumns(
            {
                name: agg.over(unbounded_window)
                for name, agg in window_aggregates.items()
            }
        ),
    )


def _resample_partial_means(
    chunks: pa.StructArray, num_resamples: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield each chunk's contribution to every resample mean. A timestamp's chunks share the same draw allocation."""
    keys, chunk_indices, *list_columns = chunks.flatten()
    for key, chunk_index, *fields in zip(
        keys.to_numpy().view(np.uint64).tolist(),
        chunk_indices.to_pylist(),
        *list_columns,
    ):
        sizes, values, counts = (field.values.to_numpy() for field in fields)
        num_readings = sizes.sum()
        draw_counts = np.random.default_rng([seed, key]).multinomial(
            num_readings, sizes / num_readings, num_resamples
        )[:, chunk_index]
        rng = np.random.default_rng([seed, key, chunk_index + 1])
        is_finite = np.isfinite(values)
        partial_means = []
        for batch in np.array_split(
            draw_counts, 1 + num_resamples * len(values) // _DRAW_BATCH_SIZE
        ):
            sampled_counts = rng.multinomial(batch, counts / sizes[chunk_index])
            with np.errstate(invalid="ignore"):
                non_finite_sums = np.where(
                    sampled_counts[:, ~is_finite] > 0, values[~is_finite], 0
                ).sum(axis=1)
            partial_means.append(
                sampled_counts @ np.where(is_finite, values / num_readings, 0)
                + non_finite_sums
            )
        yield np.concatenate(partial_means)


def _confidence_interval(means: np.ndarray, tail_count: int) -> tuple[float, float]:
    low, high = (
        np.where(np.isnan(means), fill_value, means) for fill_value in (-np.inf, np.inf)
    )
    return (
        np.partition(low, tail_count)[tail_count],
        -np.partition(-high, tail_count)[tail_count],
    )
