"""Detect cross-hauling: loads shipped from one plant when a nearer one had the same material."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.analytics.customers import get_deliveries
from tarebook.functions.columns import exprs, all_non_empty
from tarebook.functions.geo import POSITION_COLUMNS, distance_km
from tarebook.functions.numbers import sum_quantity
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import checkpoint
from tarebook.tracking.tracks import filter_valid_locations

_SUPPLY_KEY = ("departure_date", "material_no")


def cross_hauling(
    shipments_df: DataFrame, locations_df: DataFrame, plants_df: DataFrame
) -> DataFrame:
    """Aggregate tonne-kilometres by day, division, plant and nearest eligible plant.

    A plant is eligible for a load if it shipped the same material that day. Distance is measured
    to the customer's nearest site, and ties go to the load's own plant. Loads whose customer has
    no site are included, with null for the nearest plant and the tonne-kilometres.
    """
    loads_df = checkpoint(
        get_deliveries(shipments_df.where(all_non_empty("material_no")))
        .where("qty > 0")
        .join(plants_df, "plant", "semi")
        .groupBy(*_SUPPLY_KEY, "division", "plant", "customer_no")
        .agg(F.expr("count(*) AS loads"), sum_quantity("qty").alias("qty"))
    )
    suppliers_df = loads_df.groupBy(*_SUPPLY_KEY).agg(
        F.expr("collect_set(plant) AS suppliers")
    )
    loads_with_distances_df = skew_aware_join(
        loads_df,
        _compute_plant_distances(locations_df, plants_df),
        ["customer_no"],
        "left",
    )
    candidates_expr = "transform(suppliers, p -> struct(km[p] AS km, p <> plant AS is_other, p AS plant))"
    return (
        skew_aware_join(
            loads_with_distances_df, suppliers_df, _SUPPLY_KEY, keys_from=loads_df
        )
        .withColumn(
            "nearest", F.expr(f"if(km IS NULL, NULL, array_min({candidates_expr}))")
        )
        .groupBy(
            "departure_date",
            "division",
            "plant",
            F.expr("nearest.plant AS nearest_plant"),
        )
        .agg(
            F.expr("sum(loads) AS loads"),
            sum_quantity("qty").alias("qty"),
            *exprs(
                "sum(qty * km[plant]) AS tonne_km",
                "sum(qty * (km[plant] - nearest.km)) AS avoidable_tonne_km",
            ),
        )
    )


def _compute_plant_distances(
    locations_df: DataFrame, plants_df: DataFrame
) -> DataFrame:
    """Build a per-customer map of each plant's distance in km to that customer's nearest site."""
    # The plant list is maintained by hand, so it is small enough to collect in a scalar subquery.
    plant_coordinates = plants_df.agg(
        F.expr("collect_list(struct(plant, latitude, longitude))")
    ).scalar()
    return (
        filter_valid_locations(locations_df)
        .where(all_non_empty("customer_no"))
        .withColumn("gates", plant_coordinates)
        .withColumn("gate", F.explode("gates"))
        .groupBy("customer_no", "gate.plant")
        .agg(
            F.min(
                distance_km(POSITION_COLUMNS, ("gate.latitude", "gate.longitude"))
            ).alias("km")
        )
        .groupBy("customer_no")
        .agg(F.expr("map_from_entries(collect_list(struct(plant, km))) AS km"))
    )
