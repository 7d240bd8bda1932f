"""Batch loading of full fetches and feed snapshots into a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.operators.cohorts import cohort_flags, in_lookback, scan_lookback
from tarebook.operators.lifecycle import malformed, filter_well_formed, with_timestamps
from tarebook.schema import STEPS, project_shipments
from tarebook.settings import ReportRun
from tarebook.sources.feed import KEY_PREFIX, split_responses
from tarebook.sources.landing import read_landed
from tarebook.sources.layout import (
    QUARANTINE,
    REJECTED_RESPONSES,
    SHIPMENTS,
    lookback_partitions,
)
from tarebook.sources.store import OTHER_PARTITION, Store


def ingest_feed(landing_dir: str, store: Store, key_prefix: str = KEY_PREFIX) -> None:
    """Overwrite the store with the records in a landing folder, so reruns are idempotent."""
    records, rejections = split_responses(
        read_landed(store.spark, landing_dir), key_prefix
    )
    with store.commit() as commit:
        commit.replace(SHIPMENTS, records)
        commit.replace(REJECTED_RESPONSES, rejections)


def normalise(shipments: DataFrame, store: Store) -> None:
    """Store valid rows with their parsed timestamps, and quarantine malformed rows unchanged."""
    projected_df = project_shipments(shipments)
    with store.commit() as commit:
        commit.replace(SHIPMENTS, filter_well_formed(projected_df))
        commit.replace(QUARANTINE, malformed(projected_df))


def read_normalised_cohorts(store: Store, run: ReportRun) -> DataFrame:
    """Return timestamps and report cohort flags for all rows; quarantined rows have null flags."""
    output_columns = [
        "shipment_no",
        "plant",
        *(f"{step}_datetime" for step in STEPS),
        "malformed_steps",
    ]
    flags = {"in_lookback": in_lookback(run), **cohort_flags(run)}
    valid_df = store.read(SHIPMENTS).withColumns(
        {"malformed_steps": F.lit(""), **flags}
    )
    quarantined_df = with_timestamps(store.read(QUARANTINE)).select(*output_columns)
    return valid_df.select(*output_columns, *flags).unionByName(
        quarantined_df, allowMissingColumns=True
    )


def init_refresh_store(shipments: DataFrame, store: Store) -> None:
    """Initialise a store from a shipment snapshot for use with `refresh_lookback`."""
    snapshot_df = project_shipments(shipments).selectExpr("*", "'stored' AS origin")
    with store.commit() as commit:
        commit.replace(SHIPMENTS, snapshot_df)


def refresh_lookback(
    responses: DataFrame, store: Store, run: ReportRun, key_prefix: str = KEY_PREFIX
) -> None:
    """Overwrite the look-back window with a new fetch, leaving older partitions unchanged."""
    records, rejections = split_responses(responses, key_prefix)
    fetched_df = scan_lookback(project_shipments(records), run).selectExpr(
        "*", "'feed' AS origin"
    )
    # Only the catch-all partition for irregular dates has rows on both sides of the cutoff.
    retained_df = store.read(SHIPMENTS, [OTHER_PARTITION], like=fetched_df).where(
        ~in_lookback(run)
    )
    with store.commit() as commit:
        commit.replace(
            SHIPMENTS, fetched_df.unionByName(retained_df), lookback_partitions(run)
        )
        commit.replace(REJECTED_RESPONSES, rejections)
