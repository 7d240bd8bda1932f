"""Tests for reruns, replays and late-arriving data in the batch jobs that maintain stores."""

import json
import random
from datetime import date, datetime

import pyarrow.parquet as pq

from tarebook.ingest import export, history, incremental, loading, upsert
from tarebook.schema import FIELDS
from tarebook.settings import STORED_RUN
from tarebook.sources.feed import FEED_KEYS
from tarebook.sources.layout import REJECTED_CHANGES, SHIPMENTS
from tarebook.sources.store import Store
from tests.support import (
    make_change,
    configured,
    make_df,
    collect_sorted_rows,
    shipment,
    measure_shuffle_bytes,
)


def changes(spark, *rows):
    return make_df(spark, "shipment_changes", rows)


def test_refresh_is_idempotent_and_preserves_older_partitions(spark, store):
    existing_rows = [
        shipment("old", "20240101 060000"),
        shipment("undated", None),
        shipment("gone", "20240301 060000"),
        shipment("odd and gone", "3 060000"),
    ]
    record = dict.fromkeys(FEED_KEYS.values(), "new") | {
        "shp_planning_date": "20240305"
    }
    responses_df = make_df(
        spark, "response_id BIGINT, body STRING", [(1, json.dumps([record]))]
    )
    loading.init_refresh_store(make_df(spark, "shipments", existing_rows), store)
    old_partition_dirs = store.folders(SHIPMENTS, ["20240101"])
    for _ in range(2):
        loading.refresh_lookback(responses_df, store, STORED_RUN)
    assert collect_sorted_rows(store.read(SHIPMENTS), "shipment_no", "origin") == [
        ("new", "feed"),
        ("old", "stored"),
        ("undated", "stored"),
    ]
    assert store.folders(SHIPMENTS, ["20240101"]) == old_partition_dirs


def test_stale_update_does_not_restore_deleted_shipment(spark, store):
    existing_rows = [
        shipment("a"),
        shipment("b"),
        shipment("b"),
        shipment("c", "20240101 060000"),
    ]
    upsert.init_merge_store(make_df(spark, "shipments", existing_rows), store)
    unaffected_dirs = store.folders(SHIPMENTS, ["20240101"])
    newer_changes = [
        make_change(5, "a", deleted=True),
        make_change(6, "b", planned="20240304 060000"),
        make_change(7, ""),
    ]
    for batch in (
        newer_changes,
        [make_change(1, "a"), make_change(2, "b")],
        newer_changes,
    ):
        upsert.merge_changes(changes(spark, *batch), store)
    merged_df = upsert.read_merged_shipments(store)
    assert collect_sorted_rows(merged_df, "shipment_no", "change_id") == [
        ("b", 6),
        ("c", None),
    ]
    assert collect_sorted_rows(store.read(REJECTED_CHANGES), "change_id") == [(7,)]
    assert store.folders(SHIPMENTS, ["20240101"]) == unaffected_dirs


def test_late_arriving_change_is_inserted_between_existing_versions(spark, store):
    first, late, last = (
        make_change(day, modifiedon=f"2024-03-0{day} 00:00:00") for day in (1, 2, 3)
    )
    history.merge_history(
        changes(spark, first, last, make_change(4, modifiedon="soon")), store
    )
    history.merge_history(changes(spark, late, last), store)
    versions_df = store.read(history.HISTORY_TABLE)
    assert collect_sorted_rows(
        versions_df, "version_no", "change_id", "valid_to", "is_current"
    ) == [
        (1, 1, datetime(2024, 3, 2), False),
        (2, 2, datetime(2024, 3, 3), False),
        (3, 3, None, True),
    ]
    assert set(FIELDS) <= set(versions_df.columns)
    assert collect_sorted_rows(store.read(REJECTED_CHANGES), "change_id") == [(4,)]


def test_daily_totals_resume_and_rewrite_only_affected_partitions(spark, store):
    totals = incremental.daily_totals()
    initial_changes = [
        make_change(n, str(n), left=f"2024030{n} 100000", planned_qty=n) for n in (1, 2)
    ]
    departure_change = make_change(
        3, "2", left="20240303 100000", planned_qty=7, received_at=datetime(2024, 3, 6)
    )
    incremental.catch_up(totals, changes(spark, *initial_changes), store)
    unaffected_dirs = store.folders(totals.table, ["2024-03-01"])

    reopened_store = Store(spark, store.root)
    change_log_df = changes(spark, *initial_changes, departure_change)
    assert incremental.catch_up(totals, change_log_df, reopened_store) == [
        date(2024, 3, 6)
    ]
    dirs_before_replay = reopened_store.folders(totals.table)
    with reopened_store.commit() as commit:
        totals.apply(change_log_df, commit)

    assert reopened_store.folders(totals.table) == dirs_before_replay
    assert reopened_store.folders(totals.table, ["2024-03-01"]) == unaffected_dirs
    assert collect_sorted_rows(
        reopened_store.read(totals.table), "departure_date", "trucks", "planned_qty"
    ) == [
        (date(2024, 3, 1), 1, 1),
        (date(2024, 3, 3), 1, 7),
    ]


def test_batch_prunes_version_partitions_between_its_keys(spark, store, tmp_path):
    totals = incremental.daily_totals()
    departure_time = "20240305 100000"
    initial_changes = [
        make_change(n, f"{500 * n:08}", left=departure_time, planned_qty=1)
        for n in range(40)
    ]
    with store.commit() as commit:
        totals.apply(changes(spark, *initial_changes), commit)
    unaffected_files = [
        f
        for f in tmp_path.rglob("shipment_no=*/*.parquet")
        if f.parent.name[-2:] != "=0"
    ]
    for file in unaffected_files:
        file.write_text("spoilt for this test, so that reading it would fail")

    min_key_change = make_change(50, "00000000", deleted=True)
    max_key_change = make_change(51, "00025000", left=departure_time)
    with store.commit() as commit:
        totals.apply(changes(spark, min_key_change, max_key_change), commit)
    assert len(unaffected_files) == 19
    assert collect_sorted_rows(store.read(totals.table), "trucks", "planned_qty") == [
        (40, 39)
    ]


def test_versions_table_retains_tombstones(spark, store):
    totals = incremental.daily_totals()
    departure_time = "20240305 100000"
    for change in (
        make_change(2, left=departure_time),
        make_change(3, deleted=True),
        make_change(1, left=departure_time),
    ):
        with store.commit() as commit:
            totals.apply(changes(spark, change), commit)
    assert collect_sorted_rows(store.read(incremental.VERSIONS_TABLE), "change_id") == [
        (3,)
    ]
    assert collect_sorted_rows(store.read(totals.table)) == []


def test_export_is_globally_sorted_in_filename_order(spark, tmp_path):
    rows = [shipment(f"{n:03}", f"20240305 06{n % 7:02}00") for n in range(200)]
    rows.append(shipment("x", None))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export.export_in_planning_order(
            make_df(spark, "shipments", rows), f"{tmp_path}/out"
        )
    files = sorted((tmp_path / "out").glob("part-*"))
    shipment_numbers = [
        n for file in files for n in pq.read_table(file)["shipment_no"].to_pylist()
    ]
    assert len(files) > 1
    assert shipment_numbers == [
        f"{n:03}" for n in sorted(range(200), key=lambda n: n % 7)
    ] + ["x"]
    exported_df = export.read_export(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(exported_df, "row_no", "shipment_no") == list(
        enumerate(shipment_numbers, 1)
    )


def test_merge_does_not_shuffle_unchanged_rows(spark, store, either_size):
    rng = random.Random(0)
    names_by_shipment = {f"{n:04}": rng.randbytes(500).hex() for n in range(3000)}
    existing_rows = [
        shipment(n, name=name, modifiedon="2024-03-05")
        for n, name in names_by_shipment.items()
    ]
    upsert.init_merge_store(make_df(spark, "shipments", existing_rows), store)
    changes_df = changes(
        spark,
        make_change(1, "0000", name="edited"),
        make_change(2, "1500", name="stale", modifiedon="2024-03-04"),
        make_change(3, "2999", deleted=True),
    )
    assert (
        measure_shuffle_bytes(spark, lambda: upsert.merge_changes(changes_df, store))
        < 300_000
    )
    expected = sorted((names_by_shipment | {"0000": "edited"}).items())[:-1]
    assert (
        collect_sorted_rows(upsert.read_merged_shipments(store), "shipment_no", "name")
        == expected
    )
