"""Point-in-circle spatial join, implemented as an equi-join on grid cells.

Cells are 3D Cartesian cubes rather than latitude/longitude boxes, so the poles and the
antimeridian need no special handling. Each circle is indexed at the finest grid level whose cells
are at least as wide as its diameter. It therefore overlaps at most eight cells, and one large
circle does not coarsen the grid for the small ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    distance_km,
    to_cartesian,
)
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import measure

_FINEST_CELL_KM = 1.5
_GRID_RATIO = 8
_ROUNDING_MARGIN_KM = 0.001
_AXES = ("x", "y", "z")
_CELL = ("_grid", "_x", "_y", "_z")
_CELL_KM = f"({_FINEST_CELL_KM}D * pow({_GRID_RATIO}, _grid))"
_CENTRE = ("_centre_latitude", "_centre_longitude")


def points_in_circles(
    points: DataFrame, circles: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every circle that contains it and matches on the join keys `on`.

    Both sides have `latitude` and `longitude`, and circles have `radius_m`. The result has the
    point's columns and the circle's remaining columns.
    """
    attribute_columns = [
        column
        for column in circles.columns
        if column not in (*POSITION_COLUMNS, "radius_m")
    ]
    index = measure(
        _explode_circle_cells(circles, attribute_columns), grids=F.collect_set("_grid")
    )
    point_cells = (
        points.withColumn("_at", to_cartesian(POSITION_COLUMNS))
        .withColumn("_grid", F.explode(F.lit(sorted(index.facts["grids"]) or [0])))
        .selectExpr(
            "*", *(f"floor(_at.{axis} / {_CELL_KM}) AS _{axis}" for axis in _AXES)
        )
        .drop("_at")
    )
    return (
        skew_aware_join(point_cells, index, [*on, *_CELL], fans_out=True, sparse=True)
        .where(distance_km(POSITION_COLUMNS, _CENTRE) * 1000 <= F.col("radius_m"))
        .select(
            *points.columns,
            *(column for column in attribute_columns if column not in on),
        )
    )


def _explode_circle_cells(
    circles: DataFrame, attribute_columns: Sequence[str]
) -> DataFrame:
    padded_radius_km = (
        f"least(radius_m / 1000, {math.pi * EARTH_RADIUS_KM}D) + {_ROUNDING_MARGIN_KM}D"
    )
    grid_level = (
        f"int(greatest(0, ceil(log({_GRID_RATIO}, 2 * _reach / {_FINEST_CELL_KM}D))))"
    )
    cells = circles.withColumns(
        {"_at": to_cartesian(POSITION_COLUMNS), "_reach": F.expr(padded_radius_km)}
    )
    cells = cells.withColumn("_grid", F.expr(grid_level))
    for axis in _AXES:
        min_cell, max_cell = (
            f"floor((_at.{axis} {sign} _reach) / {_CELL_KM})" for sign in "-+"
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS _{axis}"
        )
    return cells.withColumnsRenamed(dict(zip(POSITION_COLUMNS, _CENTRE))).select(
        *_CELL, *_CENTRE, "radius_m", *attribute_columns
    )
