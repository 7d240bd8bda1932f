"""Consistency rules for shipment timestamps and weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.operators.lifecycle import IS_MALFORMED, with_timestamps
from tarebook.schema import FIELDS
from tarebook.sources.store import Store, Table

OFFENDING_SHIPMENTS = Table("offending_shipments")

# Maps each rule name to a SQL predicate that is true for rows that violate it.
RULES = {
    "no_planning": "planning_datetime IS NULL",
    "out_without_in": "weighout_datetime IS NOT NULL AND weighin_datetime IS NULL",
    "in_before_planning": "weighin_datetime < planning_datetime",
    "out_before_in": "weighout_datetime < weighin_datetime",
    "net_missing": "weighout_datetime IS NOT NULL AND net_weight IS NULL",
    "net_mismatch": "net_weight <> weighout - weighin",
    "not_positive": "planned_qty <= 0 OR net_weight <= 0",
}


def offending_shipments(shipments: DataFrame) -> DataFrame:
    """Return invalid rows with the `rules` they violate. A malformed time skips other rules."""
    rule_checks = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in RULES.items()
    )
    violations_sql = f"if({IS_MALFORMED}, array('malformed_time'), array_compact(array({rule_checks})))"
    return (
        with_timestamps(shipments)
        .where(" OR ".join([IS_MALFORMED, *RULES.values()]))
        .selectExpr(*FIELDS, f"{violations_sql} AS rules")
    )


def record_violations(shipments: DataFrame, store: Store) -> DataFrame:
    """Store the offending rows for follow-up and return one row per rule violation."""
    with store.commit() as commit:
        commit.replace(OFFENDING_SHIPMENTS, offending_shipments(shipments))
    return store.read(OFFENDING_SHIPMENTS).select(
        "shipment_no", "plant", F.explode("rules").alias("rule_name")
    )
