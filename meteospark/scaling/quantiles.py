"""Exact quantiles per key by histogram selection, with bounded work per task regardless of key skew.

Spark's exact ``percentile`` collects every distinct value of a key in one task. Here values are aggregated map-side
into a bounded number of bins, and cumulative counts locate the bin containing each target rank. A bin with a single
distinct value resolves the rank immediately, which is always the case for two-decimal readings. Others are subdivided.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.scaling.histograms import value_bin
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

_REFINEMENT_BIN_COUNT = 4096


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the row count (``size``), minimum (``low``) and maximum (``high``) per key and ``bin``."""
    return df.groupBy(*keys, value_bin(value_col)).agg(*_bin_aggregates(value_col))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    histogram_df: DataFrame | None = None,
) -> DataFrame:
    """Return the ``readings`` count and one linearly interpolated quantile per named fraction for each key.

    Keys must not be null, and values must not be null or NaN. Pass ``histogram_df`` to reuse a ``build_histogram`` result.
    """
    histogram_df = (
        build_histogram(df, keys, value_col) if histogram_df is None else histogram_df
    )
    ranked_df = materialize(
        _locate_rank_bins(histogram_df, keys, list(fractions.values()))
    )
    while not (unresolved_df := ranked_df.filter("low < high")).isEmpty():
        ranked_df = materialize(
            ranked_df.filter("low = high").unionByName(
                _refine_bins(df, keys, value_col, unresolved_df)
            )
        )
    quantiles = (
        _interpolate_quantile(fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return ranked_df.groupBy(*keys, "readings").agg(*quantiles)


def _locate_rank_bins(
    histogram_df: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return the bounds of the bin containing each target rank and the rank's offset (``place``) in it, per key."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bin")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_sql = ", ".join(
        f"{round_fn}({fraction}D * (readings - 1))"
        for fraction in fractions
        for round_fn in ("floor", "ceil")
    )
    return (
        histogram_df.withColumns(
            {
                "upto": F.sum("size").over(cumulative_window),
                "readings": F.sum("size").over(total_window),
            }
        )
        .selectExpr("*", f"posexplode(array({ranks_sql})) AS (wanted, rank)")
        .filter("rank >= upto - size AND rank < upto")
        .selectExpr(
            *keys,
            "readings",
            "wanted",
            "rank",
            "rank - (upto - size) AS place",
            "low",
            "high",
        )
    )


def _refine_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, unresolved_df: DataFrame
) -> DataFrame:
    """Subdivide each unresolved bin and keep the sub-bin containing the target rank."""
    rank_keys = (*keys, "readings", "wanted", "rank")
    sub_bin = F.expr(
        f"floor(({value_col} - low) / (high - low) * {_REFINEMENT_BIN_COUNT}) AS bin"
    )
    return (
        lookup_join(df.select(*keys, value_col), unresolved_df, *keys)
        .filter(f"{value_col} BETWEEN low AND high")
        .groupBy(*rank_keys, "place", sub_bin)
        .agg(*_bin_aggregates(value_col))
        .withColumn(
            "upto", F.sum("size").over(Window.partitionBy(*rank_keys).orderBy("bin"))
        )
        .filter("place >= upto - size AND place < upto")
        .selectExpr(*rank_keys, "place - (upto - size) AS place", "low", "high")
    )


def _bin_aggregates(value_col: str) -> list[Column]:
    return [
        F.expr("count(*) AS size"),
        F.expr(f"min({value_col}) AS low"),
        F.expr(f"max({value_col}) AS high"),
    ]


def _interpolate_quantile(fraction: float) -> Column:
    position = f"({fraction}D * (readings - 1))"
    lower, upper = (
        f"max(low) FILTER (WHERE rank = {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} - floor({position})))"
    )
