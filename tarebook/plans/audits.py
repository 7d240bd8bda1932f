"""Audits of how date matching, filtering rules and late-arriving changes affect report figures."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import all_non_empty
from tarebook.functions.numbers import sum_quantity
from tarebook.functions.times import is_report_day
from tarebook.operators.cohorts import filter_departed_today, filter_recent
from tarebook.operators.lifecycle import TIME_FIELDS, departures
from tarebook.operators.versions import LATEST_MODIFIED
from tarebook.schema import BAGGED, BULK
from tarebook.settings import ReportRun


def day_match_audit(
    shipments: DataFrame, run: ReportRun, lookback_days: Sequence[int] = (8, 29, 64)
) -> DataFrame:
    """Count trucks per plant and lookback, matching the report day by day of month and by date."""
    lookback_structs = ", ".join(
        f"struct({days} AS history_days, '{replace(run, history=days).cutoff}' AS cutoff)"
        for days in sorted(set(lookback_days))
    )
    counts = [
        F.count_if(is_report_day(timestamp_column, run.day, day_match)).alias(
            f"{cohort}_by_{suffix}"
        )
        for cohort, timestamp_column in (
            ("inside", "weighin_datetime"),
            ("departed", "weighout_datetime"),
        )
        for suffix, day_match in (("day", "day_of_month"), ("date", "date"))
    ]
    return (
        filter_recent(shipments, replace(run, history=max(lookback_days)))
        .selectExpr("*", f"inline(array({lookback_structs}))")
        .where("plant IS NOT NULL AND planning_date >= cutoff")
        .groupBy("history_days", "cutoff", "plant")
        .agg(F.expr("count_if(weighin_datetime IS NULL) AS waiting"), *counts)
    )


def report_reconciliation(shipments: DataFrame, run: ReportRun) -> DataFrame:
    """Aggregate the report day's departures by which report tables include them."""
    return (
        filter_departed_today(filter_recent(shipments, run), run)
        .withColumn("listed", F.col("plant").isin(*run.plants).eqNullSafe(True))
        .selectExpr(
            "material_description IS NOT NULL AS in_consolidated",
            "in_consolidated AND listed AS in_plant_status",
            "in_plant_status AND customer_name IS NOT NULL "
            f"AND (division IN ('{BAGGED}', '{BULK}')) IS TRUE AS in_customers",
            "listed AND packerid IS NOT NULL AS in_packers",
            "planned_qty",
            "net_weight",
        )
        .groupBy("in_consolidated", "in_plant_status", "in_customers", "in_packers")
        .agg(
            F.expr("count(*) AS trucks"),
            sum_quantity("planned_qty").alias("planned_qty"),
            sum_quantity("net_weight").alias("net_weight"),
        )
    )


def report_restatement(changes: DataFrame) -> DataFrame:
    """Compare each day's departures as of end of day with the final figures after late changes.

    Changes are first deduplicated to one per shipment and received date, so each window
    partition has at most one row per day, however often the shipment was edited.
    """
    version_struct = f"struct({LATEST_MODIFIED} AS age, deleted, plant, planned_qty, {', '.join(TIME_FIELDS)})"
    arrival_window = "OVER (PARTITION BY shipment_no ORDER BY known_from)"
    version_history = (
        changes.where(all_non_empty("shipment_no"))
        .groupBy("shipment_no", F.expr("date(received_at) AS known_from"))
        .agg(F.expr(f"max({version_struct}) AS newest"))
        .selectExpr(
            "known_from",
            f"lead(known_from) {arrival_window} AS known_until",
            f"max(newest) {arrival_window} AS version",
        )
        .select("known_from", "known_until", "version.*")
    )
    return (
        departures(version_history.where("NOT deleted AND plant IS NOT NULL"))
        .selectExpr(
            "*",
            "known_until IS NULL AS is_final",
            "known_from <= departure_date AND (is_final OR departure_date < known_until) "
            "AS is_reported",
        )
        .where("is_reported OR is_final")
        .groupBy("departure_date", "plant")
        .agg(
            F.expr("count_if(is_reported) AS reported_trucks"),
            sum_quantity("planned_qty", "is_reported").alias("reported_qty"),
            F.expr("count_if(is_final) AS final_trucks"),
            sum_quantity("planned_qty", "is_final").alias("final_qty"),
        )
    )
