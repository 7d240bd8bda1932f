"""Geospatial functions on a spherical Earth. Positions are (latitude, longitude) in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371

Position = tuple[str, str]
POSITION_COLUMNS: Position = ("latitude", "longitude")


def is_valid_position(position: Position = POSITION_COLUMNS) -> Column:
    """Check that coordinates are in range and not (0, 0), which trackers send without a GPS fix."""
    lat, lon = position
    return F.expr(
        f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180 "
        f"AND ({lat} <> 0 OR {lon} <> 0)"
    )


def distance_km(start: Position, end: Position) -> Column:
    """Return the great-circle (haversine) distance, or null if any coordinate is null."""
    (lat_a, lon_a), (lat_b, lon_b) = start, end
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the argument of asin above 1.
    return F.expr(f"2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def bearing(start: Position, end: Position) -> Column:
    """Return the initial great-circle bearing, in radians clockwise from north."""
    lat_a = f"radians({start[0]})"
    lat_b = f"radians({end[0]})"
    delta_lon = f"radians({end[1]} - {start[1]})"
    return F.expr(
        f"atan2(sin({delta_lon}) * cos({lat_b}), "
        f"cos({lat_a}) * sin({lat_b}) - sin({lat_a}) * cos({lat_b}) * cos({delta_lon}))"
    )


def to_cartesian(position: Position) -> Column:
    """Convert a position to a struct of Earth-centred x, y and z coordinates in kilometres."""
    lat, lon = (f"radians({degrees})" for degrees in position)
    return F.expr(
        f"struct({EARTH_RADIUS_KM} * cos({lat}) * cos({lon}) AS x, "
        f"{EARTH_RADIUS_KM} * cos({lat}) * sin({lon}) AS y, {EARTH_RADIUS_KM} * sin({lat}) AS z)"
    )
