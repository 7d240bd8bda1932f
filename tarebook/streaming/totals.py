"""Report metrics as incremental aggregates over the shipment change stream."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.times import SECONDS_PER_HOUR, period_start
from tarebook.ingest.incremental import IncrementalAggregate
from tarebook.operators.cohorts import cohort_flags, in_lookback
from tarebook.operators.lifecycle import IS_MALFORMED
from tarebook.operators.versions import FIRST_REPORTED
from tarebook.plans.tables import STATUS_COUNTS
from tarebook.schema import BAGGED, BULK
from tarebook.settings import ReportRun
from tarebook.sources.store import Store, Table
from tarebook.streaming.runner import LiveJob


def keep(aggregate: IncrementalAggregate) -> Callable[[DataFrame, Store], LiveJob]:
    """Return a factory for a job that maintains `aggregate`, given a change stream and a store."""
    return partial(LiveJob, apply=aggregate.apply)


def status_board(run: ReportRun) -> IncrementalAggregate:
    """Define the status metrics per plant and material for one report day."""
    flags = cohort_flags(run)
    return IncrementalAggregate(
        table=Table("status_board"),
        keys={"plant": F.col("plant"), "material": F.col("material_description")},
        counts={
            name: in_lookback(run) & flags[flag] for name, flag in STATUS_COUNTS.items()
        },
        quantities={"qty": "if(trucks_awaiting_weigh_in, planned_qty, NULL)"},
    )


def customer_totals() -> IncrementalAggregate:
    """Define the bagged and bulk departure totals per day, plant and customer."""
    return IncrementalAggregate(
        table=Table("customer_totals", partition_by="departure_date"),
        keys={
            "departure_date": F.to_date("weighout_datetime"),
            "plant": F.col("plant"),
            "customer_name": F.col("customer_name"),
        },
        counts={"trucks": F.col("division").isin(BAGGED, BULK)},
        quantities={
            "bagged_qty": f"if(division = '{BAGGED}', planned_qty, NULL)",
            "bulk_qty": f"if(division = '{BULK}', net_weight, NULL)",
        },
    )


def packer_hourly() -> IncrementalAggregate:
    """Define hourly output per packer, using the first reported version of each departure.

    Later updates are ignored; only a late-arriving earlier version replaces the one counted.
    """
    return IncrementalAggregate(
        table=Table(
            "packer_hourly",
            partition_by="hour_start",
            partition_value="date(hour_start)",
        ),
        keys={
            "plant": F.col("plant"),
            "packer_id": F.col("packerid"),
            "hour_start": period_start("weighout_datetime", SECONDS_PER_HOUR),
        },
        quantities={"qty": "planned_qty"},
        eligible=f"weighout_datetime IS NOT NULL AND NOT (deleted OR {IS_MALFORMED})",
        precedence=FIRST_REPORTED,
    )
