"""Archive of typed report tables partitioned by report date, with backfill of past days."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_not_null
from tarebook.functions.numbers import sum_quantity
from tarebook.functions.times import may_fall_between
from tarebook.operators.cohorts import IS_ACTIVE
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.operators.sizing import checkpoint
from tarebook.plans.report import Report
from tarebook.plans.tables import REPORT_TABLES, STATUS_COUNTS, ReportTable
from tarebook.schema import STEPS
from tarebook.sources.store import Store, Table

END_OF_DAY_STATUS = Table("end_of_day_status", partition_by="report_date")


def get_archive_table(kind: ReportTable) -> Table:
    """Return the archive table definition for a report table."""
    return Table(kind.name, partition_by="report_date", sort_by=(*kind.by, "row_no"))


def sink_report(report: Report, store: Store) -> None:
    """Atomically overwrite only the report date's partition in all four archive tables."""
    report_date = report.run.day.isoformat()
    with store.commit() as commit:
        for kind in REPORT_TABLES:
            partition_df = report.table(kind).selectExpr(
                f"DATE '{report_date}' AS report_date", "*"
            )
            commit.replace(
                get_archive_table(kind), partition_df, partitions=[report_date]
            )


def summarize_archive(store: Store) -> DataFrame:
    """Return archived row counts and quantities per date, table and plant.

    Total rows are counted but excluded from the quantity.
    """
    archive_dfs = [
        store.read(get_archive_table(kind)).selectExpr(
            "report_date",
            f"'{kind.name}' AS table_name",
            "plant" if kind.by else "'ALL' AS plant",
            "qty" if "qty" in kind.columns else "qty_bulk AS qty",
            "is_total" if "is_total" in kind.columns else "false AS is_total",
        )
        for kind in REPORT_TABLES
    ]
    return (
        reduce(DataFrame.union, archive_dfs)
        .groupBy("report_date", "table_name", "plant")
        .agg(
            F.expr("count(*) AS row_count"),
            sum_quantity("qty", "NOT is_total").alias("qty_sum"),
        )
    )


def backfill_status(
    shipments: DataFrame,
    store: Store,
    first_day: date,
    last_day: date,
    history: int = 8,
    days_per_commit: int = 35,
) -> list[date]:
    """Backfill the end-of-day status for a date range and return the days processed.

    Days already backfilled with the same lookback are skipped. Shipments planned within the
    lookback of the pending days are read once, regardless of how many days are pending.
    """
    completed = dict(store.notes.get("backfilled", {}))
    days = (
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    )
    pending_days = [day for day in days if completed.get(day.isoformat()) != history]
    if not pending_days:
        return []
    planning_filter = may_fall_between(
        "planning_date", pending_days[0] - timedelta(history), pending_days[-1]
    )
    aggregated = checkpoint(_aggregate_by_step_days(shipments.where(planning_filter)))
    for start in range(0, len(pending_days), days_per_commit):
        batch = pending_days[start : start + days_per_commit]
        partitions = [day.isoformat() for day in batch]
        completed = completed | dict.fromkeys(partitions, history)
        with store.commit() as commit:
            commit.replace(
                END_OF_DAY_STATUS,
                _compute_daily_status(aggregated, batch, history),
                partitions,
            )
            commit.notes["backfilled"] = completed
    return pending_days


def _aggregate_by_step_days(shipments: DataFrame) -> DataFrame:
    """Pre-aggregate shipments by plant, material and the date of each lifecycle step.

    Shipments with the same step dates have the same status in every report.
    """
    return (
        filter_well_formed(shipments)
        .where(all_not_null("plant", "material_description", "planning_datetime"))
        .groupBy(
            "plant",
            F.expr("material_description AS material"),
            *exprs(*(f"date({step}_datetime) AS {step}_day" for step in STEPS)),
        )
        .agg(
            F.expr("count(*) AS trucks"),
            sum_quantity("planned_qty").alias("planned_qty"),
        )
    )


def _filter_lookback(
    aggregated: DataFrame, days: list[date], history: int
) -> DataFrame:
    return aggregated.where(
        f"planning_day BETWEEN DATE '{days[0]}' - {history} AND DATE '{days[-1]}'"
    )


def _compute_daily_status(
    aggregated: DataFrame, days: list[date], history: int
) -> DataFrame:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return (
        _filter_lookback(aggregated, days, history)
        .selectExpr("*", f"explode(sequence(0, {history})) AS age")
        .selectExpr(
            "*",
            "planning_day + age AS report_date",
            "weighin_day IS NULL OR weighin_day > report_date AS is_waiting",
            "weighin_day <=> report_date AS is_inside",
            "weighout_day <=> report_date AS is_departed",
        )
        .where(f"report_date IN ({date_literals})")
        .where(IS_ACTIVE)
        .groupBy("report_date", "plant", "material")
        .agg(
            sum_quantity("planned_qty", "is_waiting").alias("qty"),
            *exprs(
                *(
                    f"sum(if({condition}, trucks, 0)) AS {name}"
                    for name, condition in STATUS_COUNTS.items()
                )
            ),
        )
    )
