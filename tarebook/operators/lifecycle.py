"""Parsing and validation of a shipment's planning, weigh-in and weigh-out timestamps.

A timestamp is missing if its date or time string is null or both are empty. Any other value that
is not a valid yyyyMMddHHmmss is malformed. The distinction matters because a truck with a missing
weigh-in counts as waiting, while one with a malformed weigh-in must not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import compute_once, all_not_null
from tarebook.functions.times import to_packed_number, timestamp_from_number
from tarebook.schema import STEPS

TIME_FIELDS = tuple(f"{step}_{part}" for step in STEPS for part in ("date", "time"))

_MALFORMED_BY_STEP = {
    step: f"({step}_datetime IS NULL AND (concat({step}_date, {step}_time) <> '') IS TRUE)"
    for step in STEPS
}

# SQL expressions over the output of `with_timestamps`.
IS_MALFORMED = f"({' OR '.join(_MALFORMED_BY_STEP.values())})"
MALFORMED_STEPS = "concat_ws(',', {}) AS malformed_steps".format(
    ", ".join(
        f"if({condition}, '{step}', NULL)"
        for step, condition in _MALFORMED_BY_STEP.items()
    )
)


def with_timestamps(shipments: DataFrame) -> DataFrame:
    """Add `planning_datetime`, `weighin_datetime` and `weighout_datetime`, null unless valid.

    The weigh-out is parsed first because most filters use it, so rows they drop skip parsing
    the other two.
    """
    timestamp_columns = [f"{step}_datetime" for step in STEPS]
    df = shipments
    for step in reversed(STEPS):
        df = df.withColumn("_packed", to_packed_number(f"{step}_date", f"{step}_time"))
        df = compute_once(df, f"{step}_datetime", timestamp_from_number("_packed"))
    return df.selectExpr(
        f"* EXCEPT (_packed, {', '.join(timestamp_columns)})", *timestamp_columns
    )


def filter_well_formed(shipments: DataFrame) -> DataFrame:
    """Parse the timestamps and drop rows where any of them is malformed."""
    return with_timestamps(shipments).where(f"NOT {IS_MALFORMED}")


def malformed(shipments: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `filter_well_formed`, with a `malformed_steps` column."""
    invalid = with_timestamps(shipments).where(IS_MALFORMED)
    return invalid.selectExpr("*", MALFORMED_STEPS).drop(
        *(f"{step}_datetime" for step in STEPS)
    )


def departures(shipments: DataFrame) -> DataFrame:
    """Return well-formed rows that have a weigh-out, with a `departure_date` column."""
    # In a well-formed row any non-empty weigh-out is valid, so the filter can run before parsing.
    weighed_out = shipments.where(all_not_null("weighout_date", "weighout_time")).where(
        "weighout_date <> '' OR weighout_time <> ''"
    )
    return filter_well_formed(weighed_out).withColumn(
        "departure_date", F.expr("date(weighout_datetime)")
    )
