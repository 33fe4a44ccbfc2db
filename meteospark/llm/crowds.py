"""Exact link counts among vectors that overflow their neighbour lists, without materializing the pairs.

Within each component, these vectors are split into two balls centred on one of them: a core within half the threshold
angle, and the remainder. By the triangle inequality, two balls (or a ball and itself) are fully linked, partially
linked or unlinked. Counts for fully linked pairs follow from the ball sizes, so a tight cluster of any size takes
linear time. Only partially linked balls need pairwise comparison, done in tiles that return one count per vector.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.tasks import map_slices
from meteospark.llm.vectors import (
    ANGLE_MARGIN,
    cosines_to_angles,
    cosine_matrix,
    map_all_tiles,
    map_tiles,
    paired_cosines,
)
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

_TILE_ROWS = 2048


def count_dense_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count each vector's linked copies per component, given materialized ``(vec_id, vector, copies, component)`` rows.

    Returns ``vec_id``, ``component``, ``other_component`` and the count ``reached``, which may be split across several
    rows that must be summed. Counts include the vector's own copies.
    """
    angle = float(cosines_to_angles(threshold))
    centres = members.groupBy("component").agg(
        F.min_by("vector", "vec_id").alias("centre")
    )
    with_centre = lookup_join(members, centres, "component")
    with_radius = map_slices(
        with_centre,
        _with_radius,
        f"{with_centre.schema.toDDL()}, radius double",
        "vector",
    )
    ball_members = materialize(
        with_radius.withColumn("is_core", F.col("radius") < angle / 2 - ANGLE_MARGIN)
    )

    ball_keys = ("component", "is_core")
    balls = materialize(
        ball_members.groupBy(*ball_keys).agg(
            F.min("vec_id").alias("vec_id"),
            F.first("centre").alias("vector"),
            F.max("radius").alias("radius"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("size"),
        )
    )
    schema = (
        "component long, is_core boolean, left_rows long, "
        "other_component long, other_is_core boolean, right_rows long, reached long, is_complete boolean"
    )
    ball_pairs = materialize(
        map_all_tiles(
            balls, balls, _TILE_ROWS, partial(_find_overlapping_balls, angle), schema
        )
    )

    rows = ball_members.select(*ball_keys, "vec_id", "vector", "copies")
    fully_linked = rows.join(ball_pairs.filter("is_complete"), list(ball_keys))
    partial_pairs = ball_pairs.filter("NOT is_complete").drop("reached", "is_complete")
    other_keys = [f"other_{name}" for name in ball_keys]
    sides = rows.join(partial_pairs, list(ball_keys)), rows.withColumnsRenamed(
        dict(zip(ball_keys, other_keys))
    ).join(partial_pairs, other_keys)
    schema = "vec_id long, component long, other_component long, reached long"
    tile_counts = map_tiles(
        *sides,
        [*ball_keys, *other_keys],
        _TILE_ROWS,
        partial(_count_tile_links, threshold),
        schema,
    )
    return tile_counts.filter("reached > 0").union(
        fully_linked.select(*tile_counts.columns)
    )


def _with_radius(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.append_column(
        "radius",
        pa.array(cosines_to_angles(paired_cosines(rows["vector"], rows["centre"]))),
    )


def _find_overlapping_balls(angle: float, left: pa.Table, right: pa.Table) -> pa.Table:
    centre_angles = cosines_to_angles(cosine_matrix(left, right))
    combined_radii = (
        left["radius"].to_numpy()[:, None] + right["radius"].to_numpy() + ANGLE_MARGIN
    )
    left_indices, right_indices = candidates = np.nonzero(
        centre_angles - combined_radii <= angle
    )
    columns = [
        *left.select(["component", "is_core", "size"]).take(left_indices).columns,
        *right.select(["component", "is_core", "size", "copies"])
        .take(right_indices)
        .columns,
        centre_angles[candidates] + combined_radii[candidates] <= angle,
    ]
    names = "component is_core left_rows other_component other_is_core right_rows reached is_complete"
    return pa.table(columns, names=names.split())


def _count_tile_links(threshold: float, left: pa.Table, right: pa.Table) -> pa.Table:
    is_self_pair = left["vec_id"].to_numpy()[:, None] == right["vec_id"].to_numpy()
    link_counts = ((cosine_matrix(left, right) >= threshold) | is_self_pair) @ right[
        "copies"
    ].to_numpy()
    return left.select(["vec_id", "component", "other_component"]).append_column(
        "reached", pa.array(link_counts)
    )
