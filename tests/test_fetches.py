"""Tests for last-known-good publishing. All fetches are synthetic, and most are deliberately invalid."""

from datetime import datetime

import pytest

from tarebook import cli
from tarebook.plans.fetches import RUN_LOG, publish_last_good
from tarebook.sources.landing import land_responses
from tarebook.sources.store import Store
from tests.awkward import write_tables
from tests.support import body, make_df, collect_sorted_rows, shipment

HALF_BAG_SHIPMENT = shipment(
    left="20240305 080000", division="01", customer_name="A", planned_qty=0.5
)
BAD_BODIES = {
    "rejected": "<html>",
    "empty": "[]",
    "malformed_time": body(shipment(), shipment(planned="20230101 240000")),
    "fractional_bagged": body(HALF_BAG_SHIPMENT),
}


def write_fetches(spark, landing_dir, *fetches: tuple[int, datetime, str]) -> str:
    responses_df = make_df(
        spark, "response_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING", fetches
    )
    land_responses(responses_df, str(landing_dir), stamped=True)
    return str(landing_dir)


def test_last_good_fetch_stays_published_after_failed_fetches(spark, tmp_path):
    page_path = tmp_path / "status.html"
    plants_df = make_df(spark, "plants", [("1000", "South")])
    valid_body = body(
        shipment(planned="20240226 000000", planned_qty=4), shipment(planned_qty=1)
    )
    bodies = [
        text.replace("shp_", "x.") for text in ("[", valid_body, *BAD_BODIES.values())
    ]
    fetches = [(-n, datetime(2024, 3, 5, n), text) for n, text in enumerate(bodies)]
    result = publish_last_good(
        spark,
        write_fetches(spark, tmp_path / "a", *fetches),
        str(page_path),
        plants_df,
        "x.",
    )
    columns = ("fetched_at", "outcome", "shown_response_id", "failed_runs", "qty")
    assert result.succeeded and [
        row[1:] for row in collect_sorted_rows(result.log, *columns)
    ] == [
        ("rejected", None, 1, None),
        ("published", -1, 0, 5),
        *((outcome, -1, n, 5) for n, outcome in enumerate(BAD_BODIES, 1)),
    ]
    published_html = page_path.read_text("utf-8")
    assert (
        "05-03-2024 at 01:00" in published_html
        and "South Dispatch Status" in published_html
    )

    invalid_fetches_dir = write_fetches(
        spark, tmp_path / "b", fetches[0], (7, datetime(2024, 3, 6), "[]")
    )
    with pytest.raises(SystemExit, match="No fetch was good"):
        cli.main(["latest", invalid_fetches_dir, str(page_path)])
    log_rows = collect_sorted_rows(
        Store(spark, f"{page_path}.runs").read(RUN_LOG), *columns
    )
    assert page_path.read_text("utf-8") == published_html
    assert len(log_rows) == 7 and log_rows[-1][1:] == ("empty", -1, 5, 5)


@pytest.mark.parametrize("fault", BAD_BODIES)
def test_strict_report_fails_without_overwriting_page(spark, tmp_path, fault):
    page_path = tmp_path / "status.html"
    page_path.write_text("earlier")
    (tmp_path / "1.json").write_text(BAD_BODIES[fault])
    with pytest.raises(SystemExit, match="left as it was"):
        cli.main(
            [
                "report",
                f"{tmp_path}/1.json",
                str(page_path),
                "--strict",
                "--as-of=2024-03-05",
            ]
        )
    assert page_path.read_text() == "earlier"


def test_labels_fall_back_to_plants_table_next_to_input(spark, tmp_path):
    write_tables(tmp_path)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.json").write_text(body(shipment()).replace("shp_", ""))
    plant_options = ["--plants", "2000=Typed", "1000", "7"]
    options = ["--key-prefix=", "--strict", "--as-of=2024-03-05", *plant_options]
    cli.main(["report", f"{tmp_path}/landing", f"{tmp_path}/status.html", *options])
    html = (tmp_path / "status.html").read_text("utf-8")
    assert all(f"<h2>{label} Packer</h2>" in html for label in ("Typed", "South", "7"))
