"""Clean embeddings and compare two sets of them in size-bounded tiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.arrays import to_padded_matrix, max_vector_length
from meteospark.llm.tasks import ship_package

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]

# Ids that differ only in this many low bits share a tile, which keeps adjacent documents co-located.
_RANGE_BITS = 6

# Tolerance in radians. arccos can be off by about 1e-8, so bounds within this margin are inconclusive.
ANGLE_MARGIN = 1e-6


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``(vec_id, vector)`` row per non-null id. Vectors with a null or non-finite component become null.

    If an id has several valid vectors, keep the one that sorts first.
    """
    is_valid = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    return (
        df.filter(F.col("vec_id").isNotNull())
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """L2-normalize non-zero vectors into matrix rows, rescaling first to avoid overflow and underflow."""
    matrix = to_padded_matrix(vectors, width)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_matrix(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the cosine similarity matrix between the ``vector`` columns of ``left`` and ``right``."""
    width = max_vector_length(left["vector"], right["vector"])
    return (
        normalize_vectors(left["vector"], width)
        @ normalize_vectors(right["vector"], width).T
    )


def paired_cosines(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the row-wise cosine similarity between ``left`` and ``right``."""
    width = max_vector_length(left, right)
    return np.vecdot(normalize_vectors(left, width), normalize_vectors(right, width))


def cosines_to_angles(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosines to angles in radians, clipping the input to [-1, 1]."""
    return np.arccos(np.clip(cosine, -1, 1))


def map_all_tiles(
    left: DataFrame, right: DataFrame, tile_rows: int, func: TileFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to a tiled cross join in which each pair of rows appears in exactly one tile.

    Both inputs are counted first, so they should be materialized.
    """
    row_counts = {"left_rows": F.lit(left.count()), "right_rows": F.lit(right.count())}
    return map_tiles(
        left.withColumns(row_counts),
        right.withColumns(row_counts),
        [],
        tile_rows,
        func,
        schema,
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    func: TileFunction,
    schema: str,
) -> DataFrame:
    """Cogroup each key's rows into tiles of about ``tile_rows`` rows per side and apply ``func`` to each tile.

    Both inputs need a ``vec_id`` that is unique per key, and per-key row counts in ``left_rows`` and ``right_rows``.
    Either side of a tile may be empty.
    """
    ship_package(left.sparkSession)
    num_parts = {
        side: F.greatest(F.ceil(F.col(f"{side}_rows") / tile_rows), F.lit(1))
        for side in ("left", "right")
    }

    def assign_tiles(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        df = df.withColumn(
            f"{this_side}_part",
            F.pmod(
                F.xxhash64(F.shiftright("vec_id", _RANGE_BITS)), num_parts[this_side]
            ),
        )
        df = df.withColumn(
            f"{other_side}_part",
            F.explode(F.sequence(F.lit(0), num_parts[other_side] - 1)),
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return df.select(
            *(
                F.col(name).alias(name)
                for name in df.drop("left_rows", "right_rows").columns
            )
        )

    tile_keys = [*keys, "left_part", "right_part"]
    cogrouped = (
        assign_tiles(left, "left", "right")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(right, "right", "left").groupBy(*tile_keys))
    )
    return cogrouped.applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )
