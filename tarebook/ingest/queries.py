"""Named queries that ingest a data folder's tables into a scratch store and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tarebook.ingest import export, history, incremental, loading, upsert
from tarebook.session import scratch_folder
from tarebook.settings import STORED_RUN, ReportRun
from tarebook.sources.arrivals import split_into_arrival_batches
from tarebook.sources.landing import land_responses
from tarebook.sources.layout import SHIPMENTS
from tarebook.sources.store import scratch_store
from tarebook.sources.tables import read_responses, read_table

_NUM_BATCHES = 2


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land archived responses as files and parse them into a table partitioned by planning date."""
    landing_dir = scratch_folder(spark, "landing")
    store = scratch_store(spark, "feed")
    land_responses(read_table(spark, data_dir, "feed_responses"), landing_dir)
    loading.ingest_feed(landing_dir, store)
    return store.read(SHIPMENTS)


def normalise_shipments(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return parsed timestamps and cohort flags for all shipments, including quarantined ones."""
    store = scratch_store(spark, "normalised")
    loading.normalise(read_table(spark, data_dir, "shipments"), store)
    return loading.read_normalised_cohorts(store, run)


def lookback_refresh(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the stored shipments after overwriting the look-back window with the newer fetch."""
    store = scratch_store(spark, "refreshed")
    loading.init_refresh_store(read_table(spark, data_dir, "shipments"), store)
    loading.refresh_lookback(read_responses(spark, data_dir), store, run)
    return store.read(SHIPMENTS)


def shipment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored shipments after upserting all changes."""
    store = scratch_store(spark, "merged")
    upsert.init_merge_store(read_table(spark, data_dir, "shipments"), store)
    for changes in _read_change_batches(spark, data_dir):
        upsert.merge_changes(changes, store)
    return upsert.read_merged_shipments(store)


def shipment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each shipment with its validity period (SCD Type 2)."""
    store = scratch_store(spark, "history")
    for changes in _read_change_batches(spark, data_dir):
        history.merge_history(changes, store)
    return store.read(history.HISTORY_TABLE).select(
        "shipment_no",
        "version_no",
        "change_id",
        "valid_from",
        "valid_to",
        "is_current",
        "deleted",
        "plant",
        "material_description",
        "planned_qty",
        "net_weight",
    )


def daily_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate departures per day, plant and material from daily change batches."""
    aggregate = incremental.daily_totals()
    store = scratch_store(spark, "daily-totals")
    incremental.catch_up(
        aggregate, read_table(spark, data_dir, "shipment_changes"), store
    )
    return store.read(aggregate.table)


def sort_by_planning_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the shipments sorted by planning time and return each one's row number."""
    export_dir = scratch_folder(spark, "export")
    export.export_in_planning_order(
        read_table(spark, data_dir, "shipments"), export_dir
    )
    return export.read_export(spark, export_dir).select(
        "row_no", "planning_datetime", "shipment_no"
    )


def _read_change_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_into_arrival_batches(
        read_table(spark, data_dir, "shipment_changes"), "change_id", _NUM_BATCHES
    )
