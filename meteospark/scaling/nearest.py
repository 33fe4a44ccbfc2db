"""Exact k-nearest-neighbour search that scales linearly with the number of locations, regardless of density.

A fixed grid would compare all pairs in a dense area. Instead, each position first finds the smallest enclosing grid
cell known to contain enough locations. That gives an upper bound on neighbour distance, used as its search radius.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.geo import chord_to_arc_km, to_cartesian, arc_to_chord_km
from meteospark.functions.numbers import round_half_even
from meteospark.scaling.grid import (
    bounding_box,
    grid_cell_sql,
    explode_overlapping_cells,
    length,
)
from meteospark.scaling.joins import lookup_join
from meteospark.session import materialize

# The cell size is halved at most this many times, which reduces a 100 km cell to 0.1 mm.
_MAX_LEVEL = 30
_LEVEL_STEP = 6

# Distances in km that are equal to this many decimal places count as ties.
_TIE_DECIMALS = 9


def nearest_neighbours(
    locations: DataFrame, key: str, k: int, radius_km: float
) -> DataFrame:
    """Return ``(key, neighbour)`` pairs for up to ``k`` nearest other locations within ``radius_km`` of each location.

    Locations must have a unique key and valid coordinates. Ties are broken by ascending key.
    """
    points = locations.withColumns(to_cartesian()).selectExpr(
        key, "struct(x, y, z) AS position"
    )
    k_with_self = k + 1

    # Co-located points tie, so only their lowest keys can be selected and they can share one search.
    candidates = materialize(
        _top_n_per_key(points, k_with_self, ["position"], [key]).selectExpr(
            "*", "position.*"
        )
    )
    candidate_pairs = _find_nearby_candidates(
        candidates, key, k_with_self, arc_to_chord_km(radius_km)
    )
    nearest = _top_n_per_key(
        candidate_pairs, k_with_self, ["position"], ["distance", "neighbour"]
    )
    neighbour_lists = nearest.groupBy("position").agg(
        F.expr("sort_array(collect_list(struct(place, neighbour))).neighbour AS keys")
    )
    return lookup_join(points, materialize(neighbour_lists), "position").selectExpr(
        key, f"explode(slice(array_remove(keys, {key}), 1, {k})) AS neighbour"
    )


def _top_n_per_key(
    df: DataFrame, n: int, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def _find_nearby_candidates(
    candidates: DataFrame, key: str, k: int, radius: float
) -> DataFrame:
    """For each position, return all candidates within a distance guaranteed to include its ``k`` nearest.

    Spark's size estimates ignore the fan-out per level and cell, so the final join must not be broadcast.
    """
    cell_size = f"{2 * radius}D / shiftleft(1L, level)"
    finest_level = _finest_useful_level(candidates, k, cell_size)
    cells = _assign_cells_per_level(candidates, range(finest_level + 1), cell_size)
    boxes = cells.groupBy("level", "cell").agg(
        F.expr("count(*) AS size"), *bounding_box()
    )
    dense_boxes = materialize(boxes.filter(f"size >= {k}"))

    max_corner_distance = length("greatest({axis} - min_{axis}, max_{axis} - {axis})")
    searches = (
        lookup_join(cells.filter("place = 1"), dense_boxes, "level", "cell", how="left")
        .groupBy("position")
        .agg(
            F.expr(
                f"least(min({max_corner_distance}) + 1E-{_TIE_DECIMALS}D, {radius}D) AS reach"
            )
        )
        .selectExpr(
            "*", f"int(least(floor(log2({radius}D / reach)), {finest_level})) AS level"
        )
    )
    probes = explode_overlapping_cells(
        searches,
        "position.{axis} - reach",
        "position.{axis} + reach",
        cell_size,
        "cell",
    )
    chord = F.expr(length("position.{axis} - {axis}"))
    distance = round_half_even(chord_to_arc_km(chord), _TIE_DECIMALS)
    return (
        probes.hint("merge")
        .join(cells.drop("position", "place"), ["level", "cell"])
        .filter(chord <= F.col("reach"))
        .select("position", F.col(key).alias("neighbour"), distance.alias("distance"))
    )


def _finest_useful_level(candidates: DataFrame, k: int, cell_size: str) -> int:
    """Find a grid level at which no cell contains ``k`` candidates, checking every ``_LEVEL_STEP`` levels."""
    cells = _assign_cells_per_level(
        candidates, range(_LEVEL_STEP, _MAX_LEVEL, _LEVEL_STEP), cell_size
    )
    dense_cells = cells.groupBy("level", "cell").count().filter(F.col("count") >= k)
    return (dense_cells.agg(F.max("level")).first()[0] or 0) + _LEVEL_STEP


def _assign_cells_per_level(
    points: DataFrame, levels: range, cell_size: str
) -> DataFrame:
    """Explode each point into one row per grid level, with its cell at that level."""
    return points.withColumn("level", F.explode(F.lit(list(levels)))).withColumn(
        "cell", F.expr(grid_cell_sql(cell_size))
    )
