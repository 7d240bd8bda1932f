"""Tests for streaming table state between micro-batches and after crash recovery."""

from dataclasses import replace
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tarebook import cli
from tarebook.ingest.incremental import VERSIONS_TABLE
from tarebook.settings import STORED_RUN
from tarebook.sources import landing
from tarebook.sources.layout import SHIPMENTS
from tarebook.sources.store import Store, Table
from tarebook.streaming import alerts, feed, positions, state, totals
from tarebook.streaming.runner import LiveJob, read_table_stream
from tests.support import (
    make_arrow_table,
    body,
    make_change,
    configured,
    make_df,
    collect_sorted_rows,
    shipment,
)

MIDNIGHT = datetime(2024, 3, 5)


class FileStreamSource:
    def __init__(self, spark, base_dir, table):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(self.folder), table)

    def deliver(self, *rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), self.folder / filename)


class CrashAfterCommitJob(LiveJob):
    """A job that fails after committing a batch to the store but before Spark checkpoints it."""

    def _on_batch(self, batch_df, batch_id):
        super()._on_batch(batch_df, batch_id)
        raise RuntimeError("stopped for this test")


@pytest.fixture
def changes(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "shipment_changes")


@pytest.fixture
def points(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "gps_points")


def point(point_id, offset_minutes, truck_number="T"):
    timestamp = MIDNIGHT + timedelta(minutes=offset_minutes)
    return (point_id, truck_number, timestamp, timestamp, 20.0, 1.0, float(point_id))


def crash_and_restart(job):
    with pytest.raises(StreamingQueryException, match="stopped for this test"):
        CrashAfterCommitJob(**vars(job)).catch_up()
    return replace(job, store=Store(job.store.spark, job.store.root))


def test_replayed_batch_is_not_appended_twice(changes, store):
    log_table = Table("log")
    changes.deliver(make_change(1))
    job = LiveJob(
        changes.stream,
        store,
        lambda batch_df, commit: commit.append(log_table, batch_df),
    )
    job = crash_and_restart(job)
    changes.deliver(make_change(2))
    job.catch_up()
    assert collect_sorted_rows(job.store.read(log_table), "change_id") == [(1,), (2,)]


def test_delete_persists_after_restart_and_stale_update(changes, store):
    changes.deliver(make_change(5, "a", deleted=True), make_change(6, "b"))
    job = crash_and_restart(state.shipment_state(changes.stream, store))
    changes.deliver(make_change(1, "a"), make_change(7, "b", entered="20240305 070000"))
    job.catch_up()
    stages_df = state.current_stages(job.store)
    assert collect_sorted_rows(stages_df, "shipment_no", "change_id", "stage") == [
        ("b", 7, "inside")
    ]


def test_each_batch_writes_one_file_per_shipment_range(changes, store):
    changes.deliver(*(make_change(n, str(50 * n)) for n in range(40)))
    changes.deliver(*(make_change(40 + n, str(2000 + 50 * n)) for n in range(40)))
    rate_limited_stream = read_table_stream(
        store.spark, str(changes.folder), changes.table, bytes_per_batch=1
    )
    state.shipment_state(rate_limited_stream, store).catch_up()
    assert store.version == 2
    assert (
        len(store.read(VERSIONS_TABLE).inputFiles())
        == len(store.folders(VERSIONS_TABLE))
        == 4
    )
    assert collect_sorted_rows(state.current_stages(store), "change_id") == [
        (n,) for n in range(80)
    ]


def test_current_stages_handles_malformed_duplicate_and_stale_changes(
    changes, store, either_size
):
    job = state.shipment_state(changes.stream, store)
    changes.deliver(make_change(1, None), make_change(2, ""))
    job.catch_up()
    assert collect_sorted_rows(state.current_stages(store)) == []
    changes.deliver(
        *[make_change(3, "x")] * 2,
        make_change(4, "7"),
        make_change(5, "8"),
        make_change(6, "9"),
    )
    job.catch_up()
    # The malformed timestamp is synthetic test data.
    malformed_change = make_change(7, "x", entered="20240305 25")
    changes.deliver(
        malformed_change,
        make_change(8, "8", modifiedon=None),
        make_change(9, "9", deleted=True),
    )
    job.catch_up()
    assert collect_sorted_rows(
        state.current_stages(store), "shipment_no", "change_id", "stage"
    ) == [
        ("7", 4, "waiting"),
        ("8", 5, "waiting"),
        ("x", 7, "malformed"),
    ]


def test_status_board_drops_groups_emptied_by_update(spark, changes, store):
    cli_args = ["live", "status-board", store.root, f"--inbox={changes.folder}"]
    cli_args.append("--as-of=2024-03-05")
    board_table = totals.status_board(STORED_RUN).table
    changes.deliver(make_change(1, planned_qty=10))
    cli.main(cli_args)
    assert collect_sorted_rows(
        Store(spark, store.root).read(board_table), "material", "qty"
    ) == [("M", 10)]
    changes.deliver(
        make_change(
            2, material_description="N", entered="20240305 070000", planned_qty=10
        )
    )
    cli.main(cli_args)
    assert collect_sorted_rows(
        Store(spark, store.root).read(board_table), "material", "qty"
    ) == [("N", 0)]


def test_overstay_alert_fires_as_time_advances_and_clears_on_correction(changes, store):
    job = alerts.overstay_alerts(changes.stream, store)
    entry_time = "20240305 100000"
    for change, expected in [
        (make_change(1, entered=entry_time), []),
        (
            make_change(2, None, received_at=datetime(2024, 3, 5, 14, 0, 1)),
            [("1", True, 14401)],
        ),
        (make_change(3, entered=entry_time, left="20240305 110000"), []),
    ]:
        changes.deliver(change)
        job.catch_up()
        actual = collect_sorted_rows(
            store.read(alerts.ALERTS), "shipment_no", "still_inside", "stay_seconds"
        )
        assert actual == expected


def test_late_gps_point_merges_two_trips_across_midnight(points, store):
    job = positions.truck_trips(points.stream, store)
    points.deliver(point(1, -40), point(2, 20), point(3, 20, "other"), point(4, -300))
    job.catch_up()
    assert len(collect_sorted_rows(store.read(positions.TRIPS))) == 4
    points.deliver(point(5, -10), point(2, 20))
    job.catch_up()
    assert collect_sorted_rows(
        store.read(positions.TRIPS), "truck_number", "points", "max_speed_kmh"
    ) == [
        ("T", 1, 4.0),
        ("T", 3, 5.0),
        ("other", 1, 3.0),
    ]


def test_departures_join_gps_points_regardless_of_arrival_order(changes, points, store):
    job = positions.departure_tracking(changes.stream, points.stream, store)
    points.deliver(point(1, 10, "early"))
    changes.deliver(make_change(1, "a", truck_number="late", left="20240304 233000"))
    job.catch_up()
    assert collect_sorted_rows(
        store.read(positions.TRACKED_DEPARTURES), "shipment_no", "points"
    ) == [("a", 0)]
    points.deliver(point(1, 10, "early"), point(2, 30, "late"), point(3, 31, "late"))
    changes.deliver(make_change(2, "b", truck_number="early", left="20240304 233000"))
    job.catch_up()
    tracked_df = store.read(positions.TRACKED_DEPARTURES)
    assert collect_sorted_rows(tracked_df, "shipment_no", "points") == [
        ("a", 1),
        ("b", 1),
    ]


def test_small_responses_are_packed_into_fewer_partitions(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    parallelism = spark.sparkContext.defaultParallelism
    responses = [(n, body(shipment(str(n)))) for n in range(16 * parallelism)]
    landing.land_responses(
        make_df(spark, "response_id BIGINT, body STRING", responses), landing_dir
    )
    job = feed.feed_ingest(landing.read_landed_stream(spark, landing_dir), store)
    partition_counts = []

    def apply_and_count_partitions(batch_df, commit):
        job.apply(batch_df, commit)
        partition_counts.append(commit.writes[SHIPMENTS][0].rdd.getNumPartitions())

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        replace(job, apply=apply_and_count_partitions).catch_up()
    assert partition_counts == [2 * parallelism]
    assert collect_sorted_rows(store.read(SHIPMENTS), "response_id") == [
        (n,) for n, _ in responses
    ]


def test_mounted_directory_is_listed_without_spark_job(spark, tmp_path):
    paths = [tmp_path / f"{n}.json" for n in range(100)]
    for path in paths:
        path.write_text("[]")
    # With parallelism set to zero, any distributed listing job would fail.
    zero_parallelism_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "0"
    }
    with configured(spark, zero_parallelism_conf):
        original_conf = spark.conf.getAll
        with landing.driver_side_listing(spark, str(tmp_path)):
            assert (
                spark.read.load(list(map(str, paths)), format="binaryFile").count()
                == 100
            )
        assert spark.conf.getAll == original_conf
