"""Queries that run the streaming jobs by replaying the archived logs in a data folder.

Each log is delivered to an input folder in batches, in arrival order. After each batch the job
processes the available data and stops, as a scheduled run would. The query returns the final table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarebook.ingest.incremental import IncrementalAggregate
from tarebook.plans.tables import STATUS_METRICS
from tarebook.session import scratch_folder, run_concurrently
from tarebook.settings import STORED_RUN, ReportRun
from tarebook.sources.arrivals import split_into_arrival_batches
from tarebook.sources.files import Location
from tarebook.sources.landing import (
    driver_side_listing,
    land_responses,
    read_landed_stream,
)
from tarebook.sources.store import Store, scratch_store
from tarebook.sources.tables import read_table
from tarebook.streaming import alerts, feed, positions, state, totals
from tarebook.streaming.runner import LiveJob, read_table_stream

_NUM_REPLAY_BATCHES = 3
_CHANGES = "shipment_changes"
_POINTS = "gps_points"
_ARRIVAL_ID_COLUMNS = {_CHANGES: "change_id", _POINTS: "point_id"}


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals of the records stored and quarantined from a stream of landed responses."""
    landing_dir = _create_input_folder(spark)
    store = scratch_store(spark, "live")
    job = feed.feed_ingest(read_landed_stream(spark, landing_dir), store)
    for batch_df in split_into_arrival_batches(
        read_table(spark, data_dir, "feed_responses"),
        "response_id",
        _NUM_REPLAY_BATCHES,
    ):
        land_responses(batch_df, landing_dir)
        with driver_side_listing(spark, landing_dir):
            job.catch_up()
    return feed.ingested_totals(store)


def stream_shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment with its current stage."""
    return state.current_stages(
        _replay(spark, data_dir, state.shipment_state, _CHANGES)
    )


def stream_status_board(
    spark: SparkSession, data_dir: str, run: ReportRun = STORED_RUN
) -> DataFrame:
    """Return the status metrics per plant and material."""
    aggregate = totals.status_board(run)
    return _replay_totals(spark, data_dir, aggregate).select(
        *aggregate.keys, *STATUS_METRICS
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily bagged and bulk totals."""
    return _replay_totals(spark, data_dir, totals.customer_totals())


def stream_packer_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly output per packer, using the first reported version of each departure."""
    return _replay_totals(spark, data_dir, totals.packer_hourly())


def stream_overstay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for trucks that are, or were, inside a plant for over four hours."""
    return _replay(spark, data_dir, alerts.overstay_alerts, _CHANGES).read(
        alerts.ALERTS
    )


def stream_truck_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each truck's GPS points into trips, splitting at gaps of over 30 minutes."""
    return _replay(spark, data_dir, positions.truck_trips, _POINTS).read(
        positions.TRIPS
    )


def stream_departure_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every departure with the number of GPS points its truck sent in the next hour."""
    store = _replay(spark, data_dir, positions.departure_tracking, _CHANGES, _POINTS)
    return store.read(positions.TRACKED_DEPARTURES)


def _replay_totals(
    spark: SparkSession, data_dir: str, aggregate: IncrementalAggregate
) -> DataFrame:
    return _replay(spark, data_dir, totals.keep(aggregate), _CHANGES).read(
        aggregate.table
    )


def _replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., LiveJob],
    *table_names: str,
) -> Store:
    input_dirs = [_create_input_folder(spark) for _ in table_names]
    store = scratch_store(spark, "live")
    job = job_factory(
        *(
            read_table_stream(spark, input_dir, name)
            for input_dir, name in zip(input_dirs, table_names)
        ),
        store,
    )
    for batch_index, staging_dirs in enumerate(
        zip(*(_stage_batches(spark, data_dir, name) for name in table_names))
    ):
        for staging_dir, input_dir in zip(staging_dirs, input_dirs):
            Location(spark, staging_dir).move_to(
                Location(spark, f"{input_dir}/{batch_index}")
            )
        job.catch_up()
    return store


def _stage_batches(spark: SparkSession, data_dir: str, table_name: str) -> list[str]:
    """Write each replay batch to its own staging folder, so it can be delivered in one move."""
    batches = split_into_arrival_batches(
        read_table(spark, data_dir, table_name),
        _ARRIVAL_ID_COLUMNS[table_name],
        _NUM_REPLAY_BATCHES,
    )
    batches_by_path = {
        scratch_folder(spark, "parcel"): batch_df for batch_df in batches
    }
    run_concurrently(
        spark,
        *(
            partial(batch_df.write.parquet, path)
            for path, batch_df in batches_by_path.items()
        ),
    )
    return list(batches_by_path)


def _create_input_folder(spark: SparkSession) -> str:
    input_dir = scratch_folder(spark, "inbox")
    Location(spark, input_dir).make_folder()
    return input_dir
