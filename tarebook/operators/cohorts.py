"""Shipment cohorts counted by the dispatch report.

The three cohorts overlap. "Inside" means weighed in today, so it includes trucks that have
since left and omits those on site since yesterday. "Waiting" has no date filter and ignores the
weigh-out. Cohorts are defined on well-formed rows with parsed timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.functions.times import is_report_day
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.settings import ReportRun

# SQL predicate over the columns from `cohort_flags`.
IS_ACTIVE = "(is_waiting OR is_inside OR is_departed)"


def in_lookback(run: ReportRun) -> Column:
    """Return a non-null predicate for rows planned within the lookback window.

    The packed date is compared as a string, which allows file skipping and partition pruning.
    """
    return F.expr(f"planning_date IS NOT NULL AND planning_date >= '{run.cutoff}'")


def scan_lookback(shipments: DataFrame, run: ReportRun) -> DataFrame:
    """Return rows planned within the lookback window, without validating their timestamps."""
    return shipments.where(in_lookback(run))


def filter_recent(shipments: DataFrame, run: ReportRun) -> DataFrame:
    """Return well-formed rows in the lookback window, with parsed timestamps."""
    return filter_well_formed(scan_lookback(shipments, run))


def cohort_flags(run: ReportRun) -> dict[str, Column]:
    """Return the non-null flag columns `is_waiting`, `is_inside` and `is_departed`."""
    return {
        "is_waiting": F.expr("weighin_datetime IS NULL"),
        "is_inside": is_report_day("weighin_datetime", run.day, run.day_match),
        "is_departed": is_report_day("weighout_datetime", run.day, run.day_match),
    }


def filter_active(shipments: DataFrame, run: ReportRun) -> DataFrame:
    """Return recent rows in any cohort, with cohort flags. Report tables only need these rows.

    Each row has `trucks` = 1 until rows that are identical for reporting purposes are aggregated.
    """
    flagged_df = filter_recent(shipments, run).withColumns(
        cohort_flags(run) | {"trucks": F.lit(1)}
    )
    return flagged_df.where(IS_ACTIVE)


def filter_waiting(df: DataFrame) -> DataFrame:
    """Return shipments that have not been weighed in."""
    return df.where("weighin_datetime IS NULL")


def filter_weighed_in_today(df: DataFrame, run: ReportRun) -> DataFrame:
    """Return shipments weighed in on the report day."""
    return df.where(cohort_flags(run)["is_inside"])


def filter_departed_today(df: DataFrame, run: ReportRun) -> DataFrame:
    """Return shipments weighed out on the report day."""
    return df.where(cohort_flags(run)["is_departed"])


def filter_plant(df: DataFrame, plants: Sequence[str]) -> DataFrame:
    """Return rows whose plant code exactly matches one of `plants`."""
    return df.where(F.col("plant").isin(*plants))


def filter_division(df: DataFrame, *divisions: str) -> DataFrame:
    """Return rows whose division code exactly matches one of `divisions`."""
    return df.where(F.col("division").isin(*divisions))
