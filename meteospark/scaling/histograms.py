"""Bounded-size histograms that let a single task process a key with any number of rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.session import register_module_by_value

register_module_by_value(__name__)

# Bins are 0.01 wide from -BIN_RANGE to BIN_RANGE, so a key has at most about 80,000 bins.
BIN_RANGE = 400


class Histogram(NamedTuple):
    """In-memory histogram for one key, with summary statistics for each non-empty bin."""

    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    def moments(self) -> tuple[float, float]:
        """Return the mean and population standard deviation of all values."""
        weights = self.size / self.size.sum()
        mean = weights @ self.mean
        return mean, np.sqrt(weights @ (self.variance + (self.mean - mean) ** 2))


def value_bin(value_col: str) -> Column:
    """Return a value's ``bin``.

    Bins are ordered and 0.01 wide. The outermost bins are open-ended, and each infinity has its own bin.
    """
    clamped = f"least(greatest({value_col}, -{BIN_RANGE}), {BIN_RANGE})"
    return F.expr(
        f"IF(abs({value_col}) = double('inf'), {value_col}, rint({clamped} * 100)) AS bin"
    )


def build_histograms(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build a sorted array of non-empty ``bins`` per key, each with the fields of ``Histogram``.

    Rows are aggregated into bins map-side. This is lossless for two-decimal readings: each bin has one distinct value.
    """
    bins = df.groupBy(key, value_bin(value_col)).agg(
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.count("*").alias("size"),
        F.avg(value_col).alias("mean"),
        F.var_pop(value_col).alias("variance"),
    )
    bin_fields = "low, high, size, IF(low = high, low, mean) AS mean, IF(low = high, 0, variance) AS variance"
    return bins.groupBy(key).agg(
        F.expr(f"sort_array(collect_list(struct({bin_fields}))) AS bins")
    )


def iter_histograms(column: pa.ListArray) -> Iterator[Histogram]:
    """Yield a zero-copy ``Histogram`` view of each row in an Arrow batch's ``bins`` column."""
    fields = [field.to_numpy() for field in column.values.flatten()]
    for start, end in pairwise(column.offsets.to_pylist()):
        yield Histogram(*(field[start:end] for field in fields))
