"""Alerts for trucks that stay inside a plant too long."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.times import SECONDS_PER_HOUR, seconds_between
from tarebook.ingest.incremental import VERSION_KEYS, upsert_versions
from tarebook.ingest.merging import Batch
from tarebook.operators.lifecycle import IS_MALFORMED, with_timestamps
from tarebook.sources.store import Commit, Store, Table
from tarebook.streaming.runner import LiveJob

_OPEN_PARTITION = "open"
_ALERT_COLUMNS = (
    "shipment_no",
    "plant",
    "truck_number",
    "weighin_datetime",
    "still_inside",
    "stay_seconds",
)

# Alerts for trucks still inside change as the clock advances, so they get their own partition.
ALERTS = Table(
    "overstay_alerts",
    partition_by="weighin_datetime",
    partition_value=f"if(still_inside, '{_OPEN_PARTITION}', string(date(weighin_datetime)))",
)
OPEN_STAYS = Table("open_stays")


def overstay_alerts(
    changes: DataFrame, store: Store, max_seconds: int = 4 * SECONDS_PER_HOUR
) -> LiveJob:
    """Build a job to raise, update and retract alerts. Its clock is the latest `received_at` seen.

    Open stays are checked against the clock in every batch, so an alert can fire without another
    change to its shipment.
    """
    return LiveJob(changes, store, partial(_update_alerts, max_seconds=max_seconds))


def _update_alerts(changes: DataFrame, commit: Commit, max_seconds: int) -> None:
    is_overstay = f"stay_seconds > {max_seconds}"
    previous_clock = commit.notes.get("clock", str(datetime.min))
    clock_expr = F.expr(
        f"string(greatest(max(received_at), TIMESTAMP_NTZ '{previous_clock}'))"
    )
    batch = Batch.of(
        _changes_to_stays(changes, is_overstay), "shipment_no", clock=clock_expr
    )
    commit.notes["clock"] = now = batch.facts["clock"]

    deltas = upsert_versions(batch.where("shipment_no IS NOT NULL"), commit, ALERTS)
    upserts_df = deltas.rows.where("sign = 1").select(*_ALERT_COLUMNS)
    affected_days = set(deltas.facts["touched"]) - {_OPEN_PARTITION}
    closed_alerts_df = deltas.others(
        commit.store.read(ALERTS, affected_days, like=upserts_df)
    ).unionByName(upserts_df.where("NOT still_inside"))
    open_stays_df = (
        deltas.others(commit.store.read(OPEN_STAYS, like=upserts_df))
        .unionByName(upserts_df.where("still_inside"))
        .withColumn(
            "stay_seconds",
            seconds_between("weighin_datetime", f"TIMESTAMP_NTZ '{now}'"),
        )
    )
    commit.replace(OPEN_STAYS, open_stays_df)
    commit.replace(
        ALERTS,
        closed_alerts_df.unionByName(open_stays_df.where(is_overstay)),
        affected_days | {_OPEN_PARTITION},
    )


def _changes_to_stays(changes: DataFrame, is_overstay: str) -> DataFrame:
    """Convert each change to a stay, setting `counts` if it is open or exceeded the time limit."""
    is_valid_stay = f"weighin_datetime IS NOT NULL AND NOT (deleted OR {IS_MALFORMED})"
    return (
        with_timestamps(changes)
        .withColumns(
            {
                "shipment_no": F.expr("nullif(shipment_no, '')"),
                "still_inside": F.expr("weighout_datetime IS NULL"),
                "stay_seconds": seconds_between(
                    "weighin_datetime", "weighout_datetime"
                ),
            }
        )
        .selectExpr(
            *dict.fromkeys([*VERSION_KEYS, *_ALERT_COLUMNS]),
            "received_at",
            f"{is_valid_stay} AND (still_inside OR {is_overstay}) AS counts",
        )
    )
