"""Build one ordered track per truck from raw GPS points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_not_null
from tarebook.functions.geo import POSITION_COLUMNS, distance_km, is_valid_position
from tarebook.functions.times import (
    SECONDS_PER_HOUR,
    clock,
    hours_between,
    period_start,
    seconds_between,
)
from tarebook.operators.cohorts import filter_waiting, filter_recent
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.ordering import in_order, lag
from tarebook.operators.sizing import max_group_size
from tarebook.settings import ReportRun

# A longer gap between consecutive points is treated as signal loss.
MAX_GAP_SECONDS = 1800
MAX_GAP_INTERVAL = f"INTERVAL {MAX_GAP_SECONDS} SECONDS"
MAX_SPEED_KMH = 150


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep points with a truck number, a timestamp and valid coordinates."""
    return points.where(
        all_not_null("truck_number", "recorded_at") & is_valid_position()
    )


def filter_valid_locations(locations: DataFrame) -> DataFrame:
    """Keep saved locations with valid coordinates and a positive radius."""
    return locations.where(is_valid_position()).where("radius_m > 0")


def build_tracks(points: DataFrame) -> DataFrame:
    """Deduplicate valid points by truck and timestamp, keeping the first one received.

    Partitioning by truck and hour lets downstream partial aggregation reduce shuffle size.
    """
    agg_exprs = (
        f"min_by({name}, point_id) AS {name}"
        for name in (*POSITION_COLUMNS, "speed_kmh")
    )
    return (
        filter_valid_points(points)
        .withColumn("_hour", period_start("recorded_at", SECONDS_PER_HOUR))
        .repartition("truck_number", "_hour")
        .groupBy("truck_number", "_hour", "recorded_at")
        .agg(*exprs(*agg_exprs))
        .drop("_hour")
    )


def get_track_length_bound(points: DataFrame) -> int:
    """Return an upper bound on the number of points in any truck's track."""
    return max_group_size(points.where(all_not_null("truck_number")), ["truck_number"])


def truck_daily_distance(points: DataFrame) -> DataFrame:
    """Sum kilometres per truck and day, excluding segments with signal loss or impossible speed."""
    segments = in_order(
        build_tracks(points).drop("speed_kmh"),
        ["truck_number"],
        ["recorded_at"],
        get_track_length_bound(points),
        before=lag("struct(recorded_at, latitude, longitude)"),
    )
    exceeds_max_gap = F.expr(f"recorded_at - before.recorded_at > {MAX_GAP_INTERVAL}")
    exceeds_max_speed = (
        F.col("km") / hours_between("before.recorded_at", "recorded_at") > MAX_SPEED_KMH
    )
    return (
        segments.withColumn(
            "km", distance_km(("before.latitude", "before.longitude"), POSITION_COLUMNS)
        )
        .withColumn("rejected", exceeds_max_gap | exceeds_max_speed)
        .groupBy("truck_number", F.expr("date(recorded_at) AS track_date"))
        .agg(
            *exprs(
                "count(*) AS points",
                "coalesce(sum(km) FILTER (WHERE NOT rejected), 0) AS distance_km",
                "count_if(rejected) AS rejected_hops",
            )
        )
    )


def waiting_truck_positions(
    shipments: DataFrame, points: DataFrame, plants: DataFrame, run: ReportRun
) -> DataFrame:
    """Return each waiting truck's last known position and distance to its plant at report time."""
    as_of = clock(run.as_of)
    keys = ("shipment_no", "plant", "truck_number")
    waiting = (
        filter_waiting(filter_recent(shipments, run))
        .where(all_not_null(*keys))
        .select(*keys)
        .distinct()
    )
    fix_struct = "struct(point_id, recorded_at, latitude, longitude)"
    latest_positions = (
        filter_valid_points(points)
        .where(f"recorded_at <= {as_of} AND received_at <= {as_of}")
        .groupBy("truck_number")
        .agg(F.expr(f"max_by({fix_struct}, struct(recorded_at, ~point_id)) AS fix"))
        .select("truck_number", "fix.*")
    )
    gates = plants.selectExpr(
        "plant", "latitude AS gate_latitude", "longitude AS gate_longitude"
    )
    return (
        skew_aware_join(waiting, latest_positions, ["truck_number"], "left")
        .join(gates, "plant", "left")
        .select(
            *keys,
            "point_id",
            "recorded_at",
            seconds_between("recorded_at", as_of).alias("age_seconds"),
            distance_km(POSITION_COLUMNS, ("gate_latitude", "gate_longitude")).alias(
                "distance_km"
            ),
        )
    )
