import json
from datetime import date

import pytest

from tarebook import cli
from tarebook.catalog import get_named_queries
from tarebook.ingest.upsert import read_merged_shipments
from tarebook.sources.feed import FEED_KEYS
from tarebook.sources.layout import REJECTED_RESPONSES
from tarebook.sources.store import Store
from tests.awkward import write_tables
from tests.support import make_change, collect_sorted_rows, shipment


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_named_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_uses_run_settings_from_cli_options(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, shipments=[shipment(planned="20230101 060000", planned_qty=4)]
    )
    options = ["--as-of=2023-01-31", "--history=30", f"--output={tmp_path}/out"]
    cli.main(["query", "sum_waiting_qty", input_dir, *options])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [("M", 4)]


def test_merge_and_backfill(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path, shipments=[shipment("a")], shipment_changes=[make_change(1, "b")]
    )
    shipments_path = f"{input_dir}/shipments.parquet"
    changes_path = f"{input_dir}/shipment_changes.parquet"
    cli.main(
        ["merge", changes_path, f"{tmp_path}/merged", f"--start-from={shipments_path}"]
    )
    merged_df = read_merged_shipments(Store(spark, f"{tmp_path}/merged"))
    assert collect_sorted_rows(merged_df, "shipment_no") == [("a",), ("b",)]
    date_options = ["--first-day=2024-03-04", "--last-day=2024-03-05"]
    cli.main(["backfill", shipments_path, f"{tmp_path}/status", *date_options])
    assert capsys.readouterr().out == "Rebuilt 2 days\n"


@pytest.mark.parametrize("command", ["ingest", "refresh"])
def test_populated_store_can_be_published(spark, tmp_path, command):
    landing_dir = tmp_path / "landing"
    store_dir = f"{tmp_path}/store"
    page_path = tmp_path / "status.html"
    landing_dir.mkdir()
    waiting_shipment = shipment(
        planned=f"{date.today():%Y%m%d} 000000", material_description="Lime"
    )
    (landing_dir / "1.json").write_text(
        json.dumps([{k: waiting_shipment.get(f) for f, k in FEED_KEYS.items()}])
    )
    (landing_dir / "2.json").write_text("cut off for this test")
    cli.main([command, str(landing_dir), store_dir])
    cli.main(["publish", store_dir, str(page_path)])
    assert collect_sorted_rows(
        Store(spark, store_dir).read(REJECTED_RESPONSES), "verdict"
    ) == [("not_json",)]
    assert "<td>Lime</td><td></td><td>1</td>" in page_path.read_text("utf-8")
