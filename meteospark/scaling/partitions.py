"""Query plan inspection for deciding when to broadcast or repartition."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Below this many bytes per core, Spark may read a table with fewer tasks than there are cores.
_SMALL_BYTES_PER_CORE = 16 << 20

# Minimum input size that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 128 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` based on its source files, or a very large value if unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive parsing. Large inputs already have enough partitions.

    An hourly batch of responses compresses into one or two row groups, so a single core would otherwise parse it all.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out, using the session's shuffle partition count or fewer for a small input.

    AQE would otherwise coalesce partitions based on their size before the fan-out, overloading the tasks.
    """
    num_tasks = min(
        df.sparkSession._jconf.numShufflePartitions(),
        estimated_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(max(num_tasks, 1), *keys)


def requires_shuffle(df: DataFrame) -> bool:
    """Return whether the plan contains a shuffle, which loses the stored clustering. Broadcast joins do not count."""
    return (
        re.search(r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString())
        is not None
    )
