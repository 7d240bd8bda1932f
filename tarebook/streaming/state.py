"""Stateful streaming job that tracks each shipment's current stage."""

from pyspark.sql import DataFrame

from tarebook.functions.columns import all_non_empty
from tarebook.ingest.incremental import VERSION_KEYS, VERSIONS_TABLE, get_versions_table
from tarebook.ingest.merging import Batch, replace_rows_by_key
from tarebook.operators.lifecycle import IS_MALFORMED, with_timestamps
from tarebook.operators.versions import deduplicate_changes
from tarebook.sources.store import Commit, Store
from tarebook.streaming.runner import LiveJob, StatefulJob

_DETAIL_COLUMNS = ("plant", "material_description", "planned_qty", "net_weight")

_STAGE = f"""
    CASE WHEN {IS_MALFORMED} THEN 'malformed'
         WHEN weighout_datetime IS NOT NULL THEN 'departed'
         WHEN weighin_datetime IS NOT NULL THEN 'inside'
         ELSE 'waiting' END"""
_STAGE_SINCE = f"if({IS_MALFORMED}, NULL, coalesce(weighout_datetime, weighin_datetime, planning_datetime))"


def shipment_state(changes: DataFrame, store: Store) -> LiveJob:
    """Build a job that tracks each shipment's latest change and upserts the updated shipments.

    Deletions remain in Spark's state store as tombstones, so a stale update cannot undo them.
    """
    stages_df = with_timestamps(changes.where(all_non_empty("shipment_no"))).selectExpr(
        *VERSION_KEYS,
        "deleted",
        f"{_STAGE} AS stage",
        f"{_STAGE_SINCE} AS stage_since",
        *_DETAIL_COLUMNS,
    )
    return StatefulJob(
        deduplicate_changes(stages_df),
        store,
        _upsert_latest_records,
        output_mode="update",
    )


def current_stages(store: Store) -> DataFrame:
    """Return the non-deleted shipments and their stages as of the latest batch."""
    output_columns = (
        "shipment_no",
        "change_id",
        "stage",
        "stage_since",
        *_DETAIL_COLUMNS,
    )
    return store.read(VERSIONS_TABLE).select(*output_columns)


def _upsert_latest_records(winners: DataFrame, commit: Commit) -> None:
    batch = Batch.of(winners, "shipment_no")
    table = get_versions_table(batch, commit)
    replace_rows_by_key(
        commit, table, batch, batch.rows.where("NOT deleted"), batch.partitions(table)
    )
