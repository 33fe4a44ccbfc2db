"""Distributed sorting and row numbering without a window over an entire table or key."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.session import checkpoint_to_shared_dir

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def sort_into_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID as ``slice`` and a 0-based row index as ``slice_row``.

    Partitions are similar in size, so a hot key spans several. The partition count is fixed because Spark would
    otherwise coalesce partitions of duplicate rows, which compress very well. Range boundaries are sampled and would
    change on recomputation, so the result is checkpointed.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_row = f"monotonically_increasing_id() & {2**_ROW_INDEX_BITS - 1} AS slice_row"
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    return checkpoint_to_shared_dir(
        sorted_df.selectExpr("*", "spark_partition_id() AS slice", slice_row)
    )


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows and add a 1-based global row number as ``position``, collecting only one count per partition.

    Ties are broken by source partition ID, so even a large run of equal rows is split across partitions.
    """
    sorted_df = sort_into_slices(
        df.withColumn("origin", F.spark_partition_id()), *order_by, "origin"
    )
    row_counts = dict(sorted_df.groupBy("slice").count().collect())
    offsets = accumulate(
        (row_counts.get(slice_id, 0) for slice_id in range(max(row_counts, default=0))),
        initial=1,
    )
    position = f"array({', '.join(f'{offset}L' for offset in offsets)})[slice] + slice_row AS position"
    return sorted_df.selectExpr(position, *df.columns)
