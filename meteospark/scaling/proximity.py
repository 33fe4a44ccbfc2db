"""Group points that chains of short distances connect, without comparing all pairs in a dense area.

Space is cut into cubes whose diagonal is the radius, so the points of one cube belong together unseen. Two cubes
are linked if any one pair across them is close. Their bounding boxes or one witness each usually settle that. If not,
two cubes with few points are compared directly, and crowded ones are cut into smaller cubes and asked again.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.geo import to_cartesian, arc_to_chord_km
from meteospark.scaling.grid import (
    bounding_box,
    grid_cell_sql,
    explode_overlapping_cells,
    length,
)
from meteospark.session import materialize

# Two cubes are compared point by point only if that takes at most this many comparisons.
MAX_COMPARISONS = 1024

# Neighbouring cubes meet in blocks of this many cubes a side, and a crowded cube is cut into as many.
_CUBES_PER_SIDE = 4

_BOUNDING_BOX_DISTANCE = length(
    "greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
)
_WITNESS_DISTANCE = length("a.witness.{axis} - b.witness.{axis}")


def with_cube(places: DataFrame, radius_km: float) -> DataFrame:
    """Add ``x``, ``y``, ``z`` and ``cube`` to placed rows. Rows with the same cube are within the radius."""
    return places.withColumns(to_cartesian()).selectExpr(
        "*", f"{grid_cell_sql(f'{_cube_side(radius_km)}D')} AS cube"
    )


def find_linked_cubes(points: DataFrame, radius_km: float) -> DataFrame:
    """The pairs ``(layer, a, b)`` of cubes that hold two points of one ``layer`` at most the radius apart.

    The points come from ``with_cube``. A pair may be listed more than once.
    """
    reach = arc_to_chord_km(radius_km)
    side = _cube_side(radius_km)
    positions = materialize(points.select("layer", "cube", "x", "y", "z").distinct())
    cells = _assign_grid_cells(positions, side)
    pairs = _join_neighbouring_boxes(_cell_bounding_boxes(cells), reach, side)
    links = []
    while True:
        pairs = materialize(_classify_box_pairs(pairs, reach))
        links += [
            _distinct_cube_pairs(pairs.filter("finding = 'linked'")),
            _link_by_point_distance(pairs, cells, reach),
        ]
        crowded = pairs.filter("finding = 'crowded'")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, links)
        links = [materialize(reduce(DataFrame.unionByName, links))]
        side /= _CUBES_PER_SIDE
        cells = _assign_grid_cells(positions, side)
        pairs = _expand_to_child_pairs(
            _filter_unlinked_pairs(crowded, links[0]), _cell_bounding_boxes(cells)
        )


def _cube_side(radius_km: float) -> float:
    return arc_to_chord_km(radius_km) / math.sqrt(3)


def _assign_grid_cells(positions: DataFrame, side: float) -> DataFrame:
    """Add each position's ``cell`` in a grid of this side, and its ``parent`` in the next coarser grid."""
    return positions.selectExpr(
        "*",
        f"{grid_cell_sql(f'{side}D')} AS cell",
        f"{grid_cell_sql(f'{side * _CUBES_PER_SIDE}D')} AS parent",
    )


def _cell_bounding_boxes(cells: DataFrame) -> DataFrame:
    """Per cell, a ``box`` with its size, its bounds and one of its points as witness."""
    return (
        cells.groupBy("layer", "parent", "cube", "cell")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(struct(x, y, z)) AS witness"),
            *bounding_box(),
        )
        .selectExpr("layer", "parent", "struct(* EXCEPT (layer, parent)) AS box")
    )


def _join_neighbouring_boxes(boxes: DataFrame, reach: float, side: float) -> DataFrame:
    """Pair each box with those in the blocks within its reach. Size estimates miss the repeats, hence no broadcast."""
    seekers = explode_overlapping_cells(
        boxes.selectExpr("layer", "box AS a"),
        low=f"a.min_{{axis}} - {reach}D",
        high=f"a.max_{{axis}} + {reach}D",
        side=f"{side * _CUBES_PER_SIDE}D",
        name="parent",
    )
    neighbours = seekers.hint("merge").join(
        boxes.withColumnRenamed("box", "b"), ["layer", "parent"]
    )
    return neighbours.filter("a.cube < b.cube")


def _classify_box_pairs(pairs: DataFrame, reach: float) -> DataFrame:
    finding = f"""
        CASE
            WHEN {_WITNESS_DISTANCE} <= {reach}D THEN 'linked'
            WHEN a.size * b.size <= {MAX_COMPARISONS} THEN 'few'
            ELSE 'crowded'
        END AS finding"""
    return pairs.filter(f"{_BOUNDING_BOX_DISTANCE} <= {reach}D").selectExpr(
        "layer", "a", "b", finding
    )


def _distinct_cube_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("layer", "a.cube AS a", "b.cube AS b").distinct()


def _link_by_point_distance(
    pairs: DataFrame, cells: DataFrame, reach: float
) -> DataFrame:
    few = pairs.filter("finding = 'few'").selectExpr(
        "*", "a.cell AS cell_a", "b.cell AS cell_b"
    )
    for end in "ab":
        points = cells.selectExpr(
            "layer", f"cell AS cell_{end}", f"struct(x, y, z) AS point_{end}"
        )
        few = few.join(points, ["layer", f"cell_{end}"])
    return _distinct_cube_pairs(
        few.filter(f"{length('point_a.{axis} - point_b.{axis}')} <= {reach}D")
    )


def _filter_unlinked_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    open_pairs = pairs.selectExpr(
        "layer",
        "a.cube AS a",
        "b.cube AS b",
        "a.cell AS parent_a",
        "b.cell AS parent_b",
    )
    return open_pairs.join(links, ["layer", "a", "b"], "left_anti").drop("a", "b")


def _expand_to_child_pairs(parents: DataFrame, boxes: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        parts = boxes.selectExpr("layer", f"parent AS parent_{end}", f"box AS {end}")
        parents = parents.join(parts, ["layer", f"parent_{end}"])
    return parents
