"""Upserts of change records into the shipment store.

Rows from the initial snapshot have a null `change_id`, so a real change with the same `modifiedon`
takes precedence. Deletes are stored as tombstones, which prevents a stale update from restoring
a deleted shipment. Together, these rules make merges idempotent and order-independent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import all_non_empty
from tarebook.ingest.merging import Batch, replace_rows_by_key, quarantine_changes
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import checkpoint
from tarebook.operators.versions import LATEST_MODIFIED, deduplicate_changes
from tarebook.schema import FIELDS, project_shipments
from tarebook.sources.layout import SHIPMENTS
from tarebook.sources.store import Store

# The minimum columns needed to determine a shipment's latest version and its partition.
_VERSION_COLUMNS = ("shipment_no", "modifiedon", "change_id", "planning_date")


def init_merge_store(shipments: DataFrame, store: Store) -> None:
    """Initialise a store from a shipment snapshot for use with `merge_changes`."""
    default_metadata = ("bigint(NULL) AS change_id", "false AS deleted")
    with store.commit() as commit:
        commit.replace(
            SHIPMENTS, project_shipments(shipments).selectExpr("*", *default_metadata)
        )


def merge_changes(changes: DataFrame, store: Store) -> None:
    """Upsert the latest change for each shipment, unless one of its stored rows is newer."""
    valid_df = changes.where(all_non_empty("shipment_no")).selectExpr(
        *FIELDS, "change_id", "deleted"
    )
    batch = Batch.of(deduplicate_changes(valid_df), "shipment_no")
    existing_df = checkpoint(
        batch.matching(store.read(SHIPMENTS, like=valid_df).select(*_VERSION_COLUMNS))
    )
    candidates_df = batch.rows.selectExpr(
        *_VERSION_COLUMNS, "false AS is_stored"
    ).unionByName(existing_df.withColumn("is_stored", F.lit(True)))
    latest_df = deduplicate_changes(
        candidates_df, f"struct({LATEST_MODIFIED}, is_stored)"
    )
    new_partitions = F.collect_set(F.when(~F.col("is_stored"), SHIPMENTS.partition()))
    latest_batch = Batch.of(latest_df, "shipment_no", gaining=new_partitions)
    upsert_batch = latest_batch.where("NOT is_stored")
    unchanged_df = latest_batch.rows.where("is_stored")
    upserts_df = skew_aware_join(
        batch.rows, unchanged_df.select("shipment_no"), ["shipment_no"], "anti"
    )
    [old_partitions] = (
        upsert_batch.matching(existing_df).agg(SHIPMENTS.partitions()).first()
    )
    with store.commit() as commit:
        replace_rows_by_key(
            commit,
            SHIPMENTS,
            upsert_batch,
            upserts_df,
            old_partitions + upsert_batch.facts["gaining"],
        )
        quarantine_changes(commit, changes.where(~all_non_empty("shipment_no")))


def read_merged_shipments(store: Store) -> DataFrame:
    """Return the current, non-deleted shipments. `change_id` is null for those never updated."""
    return store.read(SHIPMENTS).where("NOT deleted").selectExpr(*FIELDS, "change_id")
