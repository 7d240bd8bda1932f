"""Confirm deliveries by matching truck GPS points to customer geofences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_non_empty
from tarebook.functions.geo import POSITION_COLUMNS
from tarebook.functions.times import SECONDS_PER_HOUR, period_start
from tarebook.operators.intervals import join_next_event
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import departures
from tarebook.operators.sizing import checkpoint
from tarebook.operators.spatial import points_in_circles
from tarebook.tracking.tracks import build_tracks, filter_valid_locations

LOAD_COLUMNS = ("shipment_no", "truck_number", "customer_no", "weighout_datetime")
MAX_TRIP_SECONDS = 12 * SECONDS_PER_HOUR
MAX_TRIP_INTERVAL = f"INTERVAL {MAX_TRIP_SECONDS} SECONDS"


def get_departed_loads(shipments_df: DataFrame) -> DataFrame:
    """Return departures with non-empty shipment, truck and customer numbers."""
    return departures(
        shipments_df.where(all_non_empty("shipment_no", "truck_number", "customer_no"))
    )


def get_customer_sites(locations_df: DataFrame) -> DataFrame:
    """Return each customer's valid sites, deduplicated by geofence and keeping the lowest ID."""
    sites_df = filter_valid_locations(locations_df).where(all_non_empty("customer_no"))
    sites_by_geofence = sites_df.groupBy("customer_no", *POSITION_COLUMNS, "radius_m")
    return sites_by_geofence.agg(F.expr("min(location_id) AS location_id"))


def with_arrivals(
    loads_df: DataFrame, tracks_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Add `arrived_at` and `location_id` from the trip's first point in a site of its customer.

    A point is tested only against the sites of customers for whom its truck recently loaded.
    """
    visit_keys = ["truck_number", "customer_no"]
    period_keys = ["truck_number", "period"]
    expected_visits_df = (
        loads_df.withColumn("own", period_start("weighout_datetime", MAX_TRIP_SECONDS))
        .selectExpr(
            *visit_keys, f"explode(array(own, own + {MAX_TRIP_INTERVAL})) AS period"
        )
        .distinct()
    )
    binned_points_df = tracks_df.withColumn(
        "period", period_start("recorded_at", MAX_TRIP_SECONDS)
    )
    site_matches_df = (
        points_in_circles(
            skew_aware_join(
                binned_points_df, expected_visits_df, period_keys, fans_out=True
            ),
            sites_df,
            ["customer_no"],
        )
        .groupBy(*visit_keys, "recorded_at")
        .agg(F.expr("min(location_id) AS location_id"))
    )
    is_within_trip = f"event.recorded_at <= weighout_datetime + {MAX_TRIP_INTERVAL}"
    return join_next_event(
        loads_df, site_matches_df, visit_keys, "weighout_datetime", "recorded_at"
    ).selectExpr(
        *loads_df.columns,
        f"if({is_within_trip}, event.recorded_at, NULL) AS arrived_at",
        f"if({is_within_trip}, event.location_id, NULL) AS location_id",
    )


def delivery_confirmation(
    shipments_df: DataFrame, points_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Classify each load 12 hours after departure as no_track, no_site, confirmed or not_seen."""
    tracks_df = checkpoint(build_tracks(points_df).drop("speed_kmh"))
    sites_df = get_customer_sites(locations_df)
    loads_df = with_tracking_coverage(
        get_departed_loads(shipments_df).select(*LOAD_COLUMNS).distinct(), tracks_df
    )
    customers_with_sites_df = sites_df.selectExpr(
        "customer_no", "true AS has_site"
    ).distinct()
    outcome_expr = """
        CASE WHEN NOT is_tracked THEN 'no_track'
             WHEN has_site IS NULL THEN 'no_site'
             WHEN arrived_at IS NOT NULL THEN 'confirmed'
             ELSE 'not_seen' END AS outcome"""
    loads_df = checkpoint(
        skew_aware_join(loads_df, customers_with_sites_df, ["customer_no"], "left")
    )
    # Most trucks have no tracker, so their loads can skip the as-of join and its sort.
    return (
        with_arrivals(loads_df.where("is_tracked"), tracks_df, sites_df)
        .unionByName(loads_df.where("NOT is_tracked"), allowMissingColumns=True)
        .selectExpr(*LOAD_COLUMNS, outcome_expr, "arrived_at", "location_id")
    )


def with_tracking_coverage(loads_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Add `is_tracked`, which is true if the truck has a GPS point during the trip.

    With tumbling windows as long as a trip, each trip overlaps the end of one window and the start
    of the next. Only the last point of the former and the first of the latter need to be checked.
    """
    period_bounds_df = (
        tracks_df.withColumn("own", period_start("recorded_at", MAX_TRIP_SECONDS))
        .selectExpr("*", f"explode(array(own, own - {MAX_TRIP_INTERVAL})) AS period")
        .groupBy("truck_number", "period")
        .agg(
            *exprs(
                "max(recorded_at) FILTER (WHERE period = own) AS last_in_period",
                "min(recorded_at) FILTER (WHERE period < own) AS first_in_next",
            )
        )
    )
    binned_loads_df = loads_df.withColumn(
        "period", period_start("weighout_datetime", MAX_TRIP_SECONDS)
    )
    has_point_in_trip = f"last_in_period > weighout_datetime OR first_in_next <= weighout_datetime + {MAX_TRIP_INTERVAL}"
    return skew_aware_join(
        binned_loads_df,
        period_bounds_df,
        ["truck_number", "period"],
        "left",
        sparse=True,
    ).selectExpr(*loads_df.columns, f"({has_point_in_trip}) IS TRUE AS is_tracked")
