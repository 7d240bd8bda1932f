"""Detect truck visits to saved locations and stop hotspots, including unsaved ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.functions.geo import POSITION_COLUMNS
from tarebook.functions.times import seconds_between
from tarebook.operators.components import connected_components
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.ordering import lead, in_order, lag, row_number
from tarebook.operators.sizing import checkpoint, measure
from tarebook.operators.spatial import points_in_circles
from tarebook.tracking.tracks import (
    MAX_GAP_INTERVAL,
    get_track_length_bound,
    build_tracks,
    filter_valid_locations,
)

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def location_visits(points: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per run of a truck's consecutive track points inside a saved location."""
    max_track_length = get_track_length_bound(points)
    numbered_points = in_order(
        build_tracks(points).drop("speed_kmh"),
        ["truck_number"],
        ["recorded_at"],
        max_track_length,
        step=row_number(),
        before=lag("recorded_at"),
        after=lead("recorded_at"),
    )
    geofences = filter_valid_locations(locations).select(
        "location_id", "location_kind", *POSITION_COLUMNS, "radius_m"
    )
    partition_keys = ["truck_number", "location_id"]
    matched_points = in_order(
        points_in_circles(numbered_points, geofences).drop(*POSITION_COLUMNS),
        partition_keys,
        ["step"],
        max_track_length,
        step_before=lag("step"),
        step_after=lead("step"),
    )
    continues_from_previous = (
        f"step_before = step - 1 AND recorded_at - before <= {MAX_GAP_INTERVAL}"
    )
    continues_to_next = (
        f"step_after = step + 1 AND after - recorded_at <= {MAX_GAP_INTERVAL}"
    )
    # Keep only the first and last point of each visit; their row numbers give the point count.
    boundary_points = matched_points.selectExpr(
        *partition_keys,
        "location_kind",
        "recorded_at",
        "step",
        f"({continues_from_previous}) IS NOT TRUE AS arrives",
        f"({continues_to_next}) IS NOT TRUE AS leaves",
    ).where("arrives OR leaves")
    current_point = "struct(recorded_at, step)"
    return (
        in_order(
            boundary_points,
            partition_keys,
            ["step"],
            max_track_length,
            next_end=lead(current_point),
        )
        .where("arrives")
        .withColumn("exit", F.expr(f"if(leaves, {current_point}, next_end)"))
        .select(
            *partition_keys,
            *exprs("recorded_at AS arrived_at", "exit.recorded_at AS left_at"),
            seconds_between("recorded_at", "exit.recorded_at").alias("dwell_seconds"),
            F.expr("exit.step - step + 1 AS points"),
            "location_kind",
        )
    )


def stop_hotspots(
    points: DataFrame,
    locations: DataFrame,
    cells_per_degree: int = 512,
    min_halts: int = 5,
    halt_speed_kmh: float = 3,
) -> DataFrame:
    """Cluster adjacent grid cells with frequent stops, keying each cluster by its minimum cell."""
    cell_key = ["cell_y", "cell_x"]
    halts = checkpoint(
        build_tracks(points)
        .where(f"speed_kmh < {halt_speed_kmh}")
        .selectExpr(
            "truck_number",
            *POSITION_COLUMNS,
            f"int(floor(latitude * {cells_per_degree})) AS cell_y",
            f"int(floor(longitude * {cells_per_degree})) AS cell_x",
        )
    )
    dense_cells = checkpoint(
        halts.groupBy(*cell_key)
        .count()
        .where(f"count >= {min_halts}")
        .selectExpr("*", f"{_cell_id_sql('cell_y', 'cell_x')} AS node")
    )
    neighbour_ids = (
        _cell_id_sql(f"cell_y + {dy}", f"cell_x + {dx}")
        for dy, dx in _NEIGHBOUR_OFFSETS
    )
    edges = dense_cells.selectExpr(
        "node AS a", f"explode(array({', '.join(neighbour_ids)})) AS b"
    ).join(dense_cells.selectExpr("node AS b"), "b", "semi")
    hotspot_cells = measure(
        dense_cells.join(connected_components(edges), "node", "left").selectExpr(
            *cell_key, "count", "coalesce(component, node) AS hotspot"
        )
    )
    hotspot_halts = skew_aware_join(
        halts, hotspot_cells.select(*cell_key, "hotspot"), cell_key
    )
    geofences = (
        filter_valid_locations(locations)
        .select(*POSITION_COLUMNS, "radius_m")
        .distinct()
    )
    halt_positions = hotspot_halts.select("hotspot", *POSITION_COLUMNS).distinct()
    saved_hotspots = points_in_circles(halt_positions, geofences).selectExpr(
        "hotspot", "true AS is_saved"
    )
    truck_counts = hotspot_halts.groupBy("hotspot").agg(
        F.expr("count(DISTINCT truck_number) AS trucks")
    )
    return (
        hotspot_cells.rows.groupBy("hotspot")
        .agg(
            F.expr("min(struct(cell_y, cell_x)) AS name"),
            *exprs("count(*) AS cells", "sum(count) AS halts"),
        )
        .join(truck_counts, "hotspot")
        .join(saved_hotspots.distinct(), "hotspot", "left")
        .selectExpr(
            "name.*", "cells", "halts", "trucks", "is_saved IS TRUE AS is_saved"
        )
    )


def _cell_id_sql(row: str, column: str) -> str:
    return f"shiftleft(bigint({row}), 32) + {column}"
