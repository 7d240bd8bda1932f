"""Entry points that run the tracking jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.settings import STORED_RUN, ReportRun
from tarebook.sources.files import Location
from tarebook.sources.tables import read_shipments, read_table
from tarebook.tracking import deliveries, haulage, places, routes, tracks


def truck_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kilometres driven per truck and day."""
    return tracks.truck_daily_distance(read_table(spark, data_dir, "gps_points"))


def waiting_truck_positions(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return each waiting truck's last known position and its distance from the plant."""
    points, plants = (
        read_table(spark, data_dir, name) for name in ("gps_points", "plants")
    )
    return tracks.waiting_truck_positions(
        read_shipments(spark, data_dir), points, plants, run
    )


def location_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truck visits to saved locations."""
    return places.location_visits(*_read_points_and_locations(spark, data_dir))


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where trucks frequently stop and flag hotspots that match a saved location."""
    return places.stop_hotspots(*_read_points_and_locations(spark, data_dir))


def delivery_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each departed load reached one of its customer's sites."""
    shipments = read_shipments(spark, data_dir)
    return deliveries.delivery_confirmation(
        shipments, *_read_points_and_locations(spark, data_dir)
    )


def route_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each tracked load, recent or archived, took the usual route to its customer."""
    points, locations = _read_points_and_locations(spark, data_dir)
    if Location(spark, f"{data_dir}/gps_archive.parquet").exists():
        points = points.unionByName(read_table(spark, data_dir, "gps_archive"))
    return routes.route_deviations(read_shipments(spark, data_dir), points, locations)


def cross_hauling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume sent from a distant plant when a nearer one shipped that material that day."""
    locations, plants = (
        read_table(spark, data_dir, name) for name in ("saved_locations", "plants")
    )
    return haulage.cross_hauling(read_shipments(spark, data_dir), locations, plants)


def _read_points_and_locations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("gps_points", "saved_locations")
    ]
