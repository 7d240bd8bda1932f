from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tarebook.session import shared_folder
from tarebook.sources.files import publish_lines, write_files
from tarebook.sources.layout import SHIPMENTS
from tarebook.sources.store import Store, Table
from tests.support import make_df, collect_sorted_rows

DAYS_TABLE = Table("days", partition_by="day")
LOG_TABLE = Table("log")


def days(spark, *rows):
    return make_df(spark, "day STRING, n INT", rows)


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "string(id) AS day", "int(raise_error('stopped')) AS n"
    )


def test_partition_overwrite_clears_partitions_without_new_rows(spark, store, tmp_path):
    with store.commit() as commit:
        commit.replace(DAYS_TABLE, days(spark, ("01", 1), ("02", 2), ("03", 3)))
    unchanged_dirs = store.folders(DAYS_TABLE, ["01"])
    with store.commit() as commit:
        commit.replace(DAYS_TABLE, days(spark, ("02", 20)), partitions=["02", "03"])
    reopened_store = Store(spark, store.root)
    assert collect_sorted_rows(reopened_store.read(DAYS_TABLE)) == [
        ("01", 1),
        ("02", 20),
    ]
    assert reopened_store.folders(DAYS_TABLE, ["01"]) == unchanged_dirs
    assert collect_sorted_rows(reopened_store.read(DAYS_TABLE, ["03"])) == []
    assert [Path(path).name for path in reopened_store.unused_paths()] == [
        "0000000001.json"
    ]
    assert sorted(path.name for path in tmp_path.rglob("day=*")) == ["day=01", "day=02"]


def test_stale_files_from_another_run_are_archived_not_deleted(
    spark, store, monkeypatch
):
    root = Path(store.root.removeprefix("file:"))
    with store.commit() as commit:
        commit.replace(DAYS_TABLE, days(spark, ("01", 1), ("02", 2)))
    DAYS_TABLE.write(days(spark, ("03", 3)), f"{root}/days/write=left-by-a-killed-run")
    (root / "days" / "_notes.txt").write_text("not the store's")
    monkeypatch.setattr("tarebook.sources.files._own_folders", set())
    with Store(spark, store.root).commit() as commit:
        commit.replace(DAYS_TABLE, days(spark, ("02", 20)), partitions=["02"])
    assert collect_sorted_rows(spark.read.parquet(f"{root}/days"), "n") == [(1,), (20,)]
    archived_df = spark.read.parquet(f"{root}/_retired/*", recursiveFileLookup=True)
    assert (
        collect_sorted_rows(archived_df, "n") == [(2,), (3,)]
        and (root / "days" / "_notes.txt").exists()
    )


def test_appends_are_compacted_in_tiers(spark, store, monkeypatch):
    monkeypatch.setattr("tarebook.sources.store._MERGED_AT_ONCE", 2)
    folder_counts = []
    for n in range(7):
        with store.commit() as commit:
            commit.append(DAYS_TABLE, days(spark, ("01", n)))
        folder_counts.append(len(store.folders(DAYS_TABLE)))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3]
    assert collect_sorted_rows(store.read(DAYS_TABLE)) == [("01", n) for n in range(7)]


def test_append_rejects_schema_mismatch(spark, store):
    with store.commit() as commit:
        commit.append(LOG_TABLE, days(spark, ("01", 1)))
    with pytest.raises(ValueError, match="has the columns"), store.commit() as commit:
        commit.append(LOG_TABLE, spark.range(1))


def test_partition_values_round_trip(spark, store):
    dates = [None, "", "00000000", "20240305", "other", "a/b=c%", "٢٠٢٤", "9" * 400]
    shipments_df = make_df(
        spark, "shipments", [{"planning_date": value} for value in dates]
    )
    with store.commit() as commit:
        commit.replace(SHIPMENTS, shipments_df)
    assert store.read(SHIPMENTS).schema == shipments_df.schema
    assert collect_sorted_rows(store.read(SHIPMENTS)) == collect_sorted_rows(
        shipments_df
    )
    assert len(store.folders(SHIPMENTS)) == 3


def test_failed_commit_leaves_tables_and_metadata_unchanged(spark, store, tmp_path):
    with store.commit() as commit:
        commit.append(LOG_TABLE, days(spark, ("01", 1)))
    with pytest.raises(PySparkException, match="stopped"), store.commit() as commit:
        commit.notes["done"] = True
        commit.append(LOG_TABLE, days(spark, ("02", 2)))
        commit.replace(DAYS_TABLE, make_failing_df(spark))
    for store_instance in (store, Store(spark, store.root)):
        assert collect_sorted_rows(store_instance.read(LOG_TABLE)) == [("01", 1)]
        assert store_instance.notes == {}
    assert len(list(tmp_path.rglob("write=*"))) == 1
    with pytest.raises(FileNotFoundError):
        store.read(DAYS_TABLE)


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    concurrent_store = Store(spark, store.root)
    with store.commit() as commit:
        commit.notes["by"] = "first"
    with pytest.raises(FileExistsError), concurrent_store.commit() as commit:
        commit.notes["by"] = "second"
    assert Store(spark, store.root).notes == {"by": "first"}


def test_publish_lines_preserves_order_and_keeps_output_after_failed_rerun(
    spark, tmp_path
):
    output_path = tmp_path / "lines.txt"
    output_path.write_text("earlier")
    sorted_df = spark.range(50).repartitionByRange(7, "id").sortWithinPartitions("id")
    publish_lines(
        sorted_df.selectExpr("string(id)"), str(output_path), head="é\n", tail="end"
    )
    with pytest.raises(PySparkException):
        publish_lines(make_failing_df(spark).selectExpr("string(n)"), str(output_path))
    assert output_path.read_text("utf-8").split("\n") == [
        "é",
        *map(str, range(50)),
        "end",
    ]


def test_executors_write_named_files(spark, tmp_path):
    output_dir = tmp_path / "with space"
    write_files(
        make_df(spark, "name STRING, content STRING", [("a/b.txt", "🏗")]),
        str(output_dir),
    )
    assert [path.relative_to(output_dir) for path in output_dir.rglob("*.*")] == [
        Path("a/b.txt")
    ]
    assert (output_dir / "a/b.txt").read_text("utf-8") == "🏗"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_write_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "string(id) AS name",
        "concat(id, repeat('🏗', if(id = 7, 750000, 125000))) AS content",
    )
    map_in_arrow = type(files_df).mapInArrow
    original_conf = spark.conf.getAll

    def check_batch_size(batch):
        if batch.nbytes > 6_000_000:
            raise MemoryError(f"A batch has {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", checked_map_in_arrow)
    write_files(files_df, str(tmp_path))
    assert {f.name: f.read_text("utf-8") for f in tmp_path.iterdir()} == dict(
        collect_sorted_rows(files_df)
    )
    assert spark.conf.getAll == original_conf
