"""Mean temperatures that are robust to default values and bad readings, using iterative sigma clipping.

Clipping runs on a bounded-size histogram of each city's readings, so it needs one scan regardless of the number of
iterations. A city's histogram is rebuilt from the in-bounds rows only if a clipping bound falls inside a bin, which
cannot happen with two-decimal readings.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from meteospark.functions.numbers import is_finite
from meteospark.scaling.histograms import Histogram, iter_histograms, build_histograms
from meteospark.scaling.joins import lookup_join
from meteospark.schemas import BIGINT, BOOLEAN, DOUBLE, INT, schema_of
from meteospark.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Values within this tolerance of a clipping bound are kept.
CLIP_TOLERANCE = 1e-9

_CLIP_RESULT_SCHEMA = schema_of(
    total=BIGINT,
    settled=BOOLEAN,
    passes=INT,
    low=DOUBLE,
    high=DOUBLE,
    kept=BIGINT,
    mean=DOUBLE,
)


def clipped_avg_temperature(wide: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Return each city's mean after iteratively dropping values more than ``sigma`` standard deviations from it."""
    if sigma < 1:
        raise ValueError(
            "clipping within one standard deviation could drop every value"
        )
    readings = wide.where(
        F.col("city_name").isNotNull() & is_finite(F.col("temperature"))
    )
    readings = readings.select("city_name", "temperature")
    city_stats = materialize(_compute_clipped_stats(readings, sigma))
    while not (unconverged := city_stats.where("NOT settled")).isEmpty():
        within_bounds = lookup_join(readings, unconverged, "city_name").where(
            "temperature BETWEEN low AND high"
        )
        previous_stats = unconverged.selectExpr(
            "city_name", "total", "passes AS earlier_passes"
        )
        updated_stats = (
            _compute_clipped_stats(within_bounds, sigma)
            .drop("total")
            .join(previous_stats, "city_name")
        )
        updated_stats = updated_stats.withColumn(
            "passes", F.expr("earlier_passes + passes")
        ).drop("earlier_passes")
        city_stats = materialize(city_stats.where("settled").unionByName(updated_stats))
    return city_stats.selectExpr(
        "city_name",
        "kept",
        "total - kept AS dropped",
        "passes AS rounds",
        "mean AS avg_temperature",
    )


def _compute_clipped_stats(readings: DataFrame, sigma: float) -> DataFrame:
    """Sigma-clip each city's histogram and return the fields of ``_CLIP_RESULT_SCHEMA`` per city."""

    @F.arrow_udf(_CLIP_RESULT_SCHEMA)
    def clip_histograms(column: pa.Array) -> pa.Array:
        return pa.array(
            [_sigma_clip(bins, sigma) for bins in iter_histograms(column)],
            to_arrow_type(_CLIP_RESULT_SCHEMA),
        )

    histograms = build_histograms(readings, "city_name", "temperature")
    return histograms.withColumn("clipped", clip_histograms("bins")).select(
        "city_name", "clipped.*"
    )


def _sigma_clip(bins: Histogram, sigma: float) -> tuple:
    """Clip until no more values are dropped, or return an unconverged result if a bound falls inside a bin."""
    total, iterations = bins.size.sum(), 0
    while True:
        mean, stddev = bins.moments()
        margin = sigma * stddev + CLIP_TOLERANCE
        low = max(bins.low[0], mean - margin)
        high = min(bins.high[-1], mean + margin)
        if not math.isfinite(margin) or (low, high) == (bins.low[0], bins.high[-1]):
            return total, True, iterations, low, high, bins.size.sum(), mean
        iterations += 1
        overlap_mask = (bins.high >= low) & (bins.low <= high)
        bins = Histogram(*(field[overlap_mask] for field in bins))
        if bins.low[0] < low or bins.high[-1] > high:
            return total, False, iterations, low, high, None, None
