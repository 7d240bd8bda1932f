"""Truck analytics based on weighbridge records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_non_empty
from tarebook.functions.times import seconds_between
from tarebook.operators.components import linked_groups
from tarebook.operators.intervals import overlapping_pairs
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.operators.ordering import in_order, lag, row_number
from tarebook.operators.quantiles import cumulative_histogram, percentile
from tarebook.operators.sizing import max_group_size
from tarebook.schema import QUANTITY_TYPE

_WEIGHING_TIME_COLUMNS = ("weighin_datetime", "weighout_datetime")


def truck_round_trips(shipments: DataFrame) -> DataFrame:
    """Number each truck's completed plant visits and compute the time since the previous one."""
    truck_shipments = shipments.where(all_non_empty("truck_number"))
    visits = (
        filter_well_formed(truck_shipments)
        .where("plant IS NOT NULL AND weighout_datetime >= weighin_datetime")
        .select("truck_number", "plant", *_WEIGHING_TIME_COLUMNS)
        .distinct()
    )
    return in_order(
        visits,
        ["truck_number"],
        [*_WEIGHING_TIME_COLUMNS, "plant"],
        max_group_size(truck_shipments, ["truck_number"]),
        visit_no=row_number(),
        previous_plant=lag("plant"),
        left_at=lag("weighout_datetime"),
    ).select(
        "truck_number",
        "visit_no",
        "plant",
        *_WEIGHING_TIME_COLUMNS,
        "previous_plant",
        seconds_between("left_at", "weighin_datetime").alias("away_seconds"),
    )


def truck_double_booking(shipments: DataFrame) -> DataFrame:
    """Find shipment pairs with overlapping on-site intervals for the same truck."""
    truck_shipments = shipments.where(all_non_empty("shipment_no", "truck_number"))
    visits = (
        filter_well_formed(truck_shipments)
        .where("weighout_datetime > weighin_datetime")
        .select("truck_number", "shipment_no", *_WEIGHING_TIME_COLUMNS)
    )
    overlap_seconds = seconds_between(
        "later.weighin_datetime",
        "least(earlier.weighout_datetime, later.weighout_datetime)",
    )
    shipment_no_cols = "earlier.shipment_no, later.shipment_no"
    return (
        overlapping_pairs(
            visits,
            ["truck_number"],
            *_WEIGHING_TIME_COLUMNS,
            max_group_size(truck_shipments, ["truck_number"]),
        )
        .where("earlier.shipment_no <> later.shipment_no")
        .groupBy(
            "truck_number",
            *exprs(
                f"least({shipment_no_cols}) AS shipment_a",
                f"greatest({shipment_no_cols}) AS shipment_b",
            ),
        )
        .agg(F.max(overlap_seconds).alias("overlap_seconds"))
    )


def get_tare_weighings(shipments: DataFrame) -> DataFrame:
    """Return rows with a truck number and a positive tare weight."""
    return shipments.where(all_non_empty("truck_number")).where("weighin > 0")


def tare_outliers(
    shipments: DataFrame, tolerance_percent: int = 5, min_readings: int = 5
) -> DataFrame:
    """Find weigh-ins that deviate from the truck's median by more than `tolerance_percent`."""
    readings = get_tare_weighings(shipments).select(
        "truck_number", "shipment_no", "plant", "weighin"
    )
    median_tares = (
        cumulative_histogram(readings, ["truck_number"], "weighin")
        .where(f"n >= {min_readings}")
        .groupBy("truck_number")
        .agg(
            percentile("weighin", 50).alias("usual_weighin"),
            F.expr("max(n) AS readings"),
        )
    )
    return (
        skew_aware_join(readings, median_tares, ["truck_number"])
        .selectExpr(
            *readings.columns,
            "usual_weighin",
            f"CAST(weighin - usual_weighin AS {QUANTITY_TYPE}) AS deviation",
            "readings",
        )
        .where(f"abs(deviation) * 100 > usual_weighin * {tolerance_percent}")
    )


def haulier_fleets(shipments: DataFrame) -> DataFrame:
    """Infer fleets as connected components of trucks linked by shared drivers."""
    edges = shipments.where(all_non_empty("truck_number")).selectExpr(
        "truck_number AS member", "nullif(driver_code, '') AS link"
    )
    return linked_groups(edges).selectExpr(
        "member AS truck_number",
        "group_id AS fleet_id",
        "members AS fleet_trucks",
        "links AS fleet_drivers",
        "rows AS fleet_shipments",
    )
