"""SQL expressions for cubic grids over ``(x, y, z)`` points, used to turn distance searches into equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.geo import AXES


def length(component: str) -> str:
    """Return SQL for a vector's Euclidean norm, given a template for its component along ``{axis}``."""
    return (
        f"sqrt({' + '.join(f'pow({component.format(axis=axis)}, 2)' for axis in AXES)})"
    )


def grid_cell_sql(side: str) -> str:
    """Return SQL for the grid cell containing a point, given the cell's side length."""
    return (
        f"struct({', '.join(f'floor({axis} / ({side})) AS {axis}' for axis in AXES)})"
    )


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points: ``min_x``, ``max_x`` and so on."""
    return [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]


def explode_overlapping_cells(
    df: DataFrame, low: str, high: str, side: str, name: str
) -> DataFrame:
    """Explode each row into one row per grid cell that overlaps its bounding box.

    ``low`` and ``high`` are SQL templates over ``{axis}`` for the corners of the box.
    """
    exploded = df
    for axis in AXES:
        first, last = (
            f"floor(({corner.format(axis=axis)}) / ({side}))" for corner in (low, high)
        )
        exploded = exploded.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS at_{axis}"
        )
    return exploded.selectExpr(
        *df.columns, f"struct(at_x AS x, at_y AS y, at_z AS z) AS {name}"
    )
