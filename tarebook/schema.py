"""Schemas of the input tables."""

from pyspark.sql import DataFrame

# The fields of a shipment, in feed order.
FIELDS = (
    "shipment_no",
    "plant",
    "division",
    "distribution_channel",
    "customer_no",
    "customer_name",
    "material_no",
    "material_description",
    "truck_number",
    "driver_code",
    "driver_name",
    "packerid",
    "dispatcher",
    "planned_qty",
    "weighin",
    "weighout",
    "net_weight",
    "planning_date",
    "planning_time",
    "weighin_date",
    "weighin_time",
    "weighout_date",
    "weighout_time",
    "createdon",
    "name",
    "modifiedon",
)
QUANTITY_FIELDS = ("planned_qty", "weighin", "weighout", "net_weight")
STEPS = ("planning", "weighin", "weighout")

# Division codes.
BAGGED = "01"
BULK = "02"

# Tonnes are exact decimals, so that sums do not depend on how rows are partitioned.
QUANTITY_TYPE = "DECIMAL(18,3)"
QUANTITY_SUM_TYPE = "DECIMAL(28,3)"

_SHIPMENT_SCHEMA = ", ".join(
    f"{f} {QUANTITY_TYPE if f in QUANTITY_FIELDS else 'STRING'}" for f in FIELDS
)

_POINT_SCHEMA = (
    "point_id BIGINT, truck_number STRING, recorded_at TIMESTAMP_NTZ, "
    "received_at TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, speed_kmh DOUBLE"
)

SCHEMAS = {
    "shipments": _SHIPMENT_SCHEMA,
    "shipment_changes": (
        f"change_id BIGINT, received_at TIMESTAMP_NTZ, deleted BOOLEAN, {_SHIPMENT_SCHEMA}"
    ),
    "feed_responses": (
        "response_id BIGINT, fetched_at TIMESTAMP_NTZ, request_date STRING, body STRING"
    ),
    "gps_points": _POINT_SCHEMA,
    "gps_archive": _POINT_SCHEMA,
    "saved_locations": (
        "location_id BIGINT, location_name STRING, location_kind STRING, customer_no STRING, "
        "latitude DOUBLE, longitude DOUBLE, radius_m INT"
    ),
    "plants": "plant STRING, plant_label STRING, latitude DOUBLE, longitude DOUBLE",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def project_shipments(df: DataFrame) -> DataFrame:
    """Select the 26 shipment fields, dropping any other columns.

    A missing field is an error even if no report reads it, as it indicates feed schema drift.
    """
    columns = set(df.columns)
    if missing := [field for field in FIELDS if field not in columns]:
        raise MissingColumnsError(f"Shipments lack the columns {', '.join(missing)}")
    return df.selectExpr(*FIELDS)
