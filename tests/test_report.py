"""Tests for the report on a small dataset with hand-computed expected tables."""

import codecs
import json
import re
from dataclasses import replace
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarebook import cli
from tarebook.operators import display
from tarebook.plans import archive, page, tables
from tarebook.plans.report import build_report
from tarebook.schema import MissingColumnsError
from tarebook.settings import STORED_RUN as RUN
from tarebook.sources.feed import FEED_KEYS
from tarebook.sources.layout import QUARANTINE, REJECTED_RESPONSES
from tarebook.sources.store import Store
from tests.support import make_df, collect_sorted_rows, shipment

TODAY = "20240305 080000"
DEPARTED_TIMES = (TODAY, TODAY, TODAY)
FIELDS = "plant division customer_name material_description packerid planned_qty net_weight".split()
CASE = [
    shipment(str(shipment_no), *times, **dict(zip(FIELDS, values)))
    for shipment_no, (*values, times) in enumerate(
        [
            ("1000", "01", "Alpha", "BAG-A", "P1", 10, None, (TODAY,)),
            (
                "1000",
                "01",
                "Alpha",
                "BAG-A",
                "P1",
                5,
                None,
                ("20240226 000000", " ", " "),
            ),
            ("1000", "01", "Alpha", "BAG-A", "P1", 20, 20.1, DEPARTED_TIMES),
            (
                "1000",
                "01",
                "Alpha",
                "BAG-B",
                "P2",
                30,
                29.9,
                ("20240304 220000",) * 2 + (TODAY,),
            ),
            ("1000", "02", "Alpha", "BULK-A", "P1", 40, 39.5, DEPARTED_TIMES),
            ("1000", "02", "Alpha", "BULK-B", None, 25, 24.25, DEPARTED_TIMES),
            ("1000", "01", "Alpha", "OLD", "P1", 7, None, ("20240304 210000",) * 2),
            ("2000", "01", "B&B <Ltd>", "BAG-A", "P3", 15, 15, DEPARTED_TIMES),
            ("2000", "01", "B&B <Ltd>", "BAG-A", "P3", 15, 15, DEPARTED_TIMES),
            ("2000", "02", "Gamma", "BULK-A", "P4", None, None, DEPARTED_TIMES),
            ("2000", "01", "Gamma", None, "P3", 8, 8, DEPARTED_TIMES),
            ("2000", "03", "Delta", "BAG-B", "P10", 6, 6, DEPARTED_TIMES),
            ("3000", "01", "Epsilon", "BAG-A", "P5", 9, None, (TODAY, TODAY)),
            ("2000", "02", None, "BULK-A", "P3", 11, 10.5, DEPARTED_TIMES),
            ("1000", "01", "Zeta", "BAG-A", "P1", 50, 50, ("20240205 060000",) * 3),
        ]
    )
]


@pytest.fixture(scope="module")
def shipments(spark):
    return make_df(spark, "shipments", CASE)


@pytest.fixture(scope="module")
def plants(spark):
    return make_df(spark, "plants", [("2000", "North & East"), ("9", "Idle")])


@pytest.fixture(scope="module")
def report(shipments):
    return build_report(shipments, RUN)


def parse_table_cells(html):
    return [
        re.findall("<t[dh]>(.*?)</t[dh]>", row)
        for row in re.findall("<tr>(.*?)</tr>", html)
    ]


def test_consolidated_status(report):
    assert collect_sorted_rows(report.table(tables.STATUS_CONSOLIDATED)) == [
        (1, "BAG-A", 15, 2, 4, 3, False),
        (2, "BAG-B", 0, 0, 1, 2, False),
        (3, "BULK-A", 0, 0, 3, 3, False),
        (4, "BULK-B", 0, 0, 1, 1, False),
        (5, "Total", 15, 2, 9, 9, True),
    ]


def test_malformed_weigh_in_is_quarantined_and_not_counted_as_waiting(
    spark, report, store
):
    df = make_df(spark, "shipments", [*CASE, shipment("z", entered="00000000 000000")])
    status_df = tables.build_validated_status(df, RUN, store)
    assert collect_sorted_rows(status_df) == collect_sorted_rows(
        report.table(tables.STATUS_CONSOLIDATED)
    )
    assert collect_sorted_rows(
        store.read(QUARANTINE), "shipment_no", "malformed_steps"
    ) == [("z", "weighin")]
    assert store.read(QUARANTINE).columns == [*df.columns, "malformed_steps"]


def test_status_display_uses_headers_as_column_names(shipments, plants):
    display_df = tables.status_display(shipments, plants, RUN, with_headers=True)
    assert display_df.columns[3:] == list(tables.STATUS_HEADERS.values())
    assert collect_sorted_rows(display_df)[-1] == (
        "9",
        "Idle",
        1,
        "Total",
        "",
        "",
        "",
        "",
    )


def test_fractional_bagged_sum_is_logged_and_set_to_null(spark, caplog):
    fractional_row = shipment(
        "f", *DEPARTED_TIMES, division="01", customer_name="Half", planned_qty=0.5
    )
    deliveries_df = tables.CUSTOMER_DELIVERIES.build(
        make_df(spark, "shipments", [fractional_row]), RUN
    )
    assert collect_sorted_rows(deliveries_df, "qty_bagged") == [(None,)]
    assert "1000 / Half / M / 0.500" in caplog.text


def test_status_by_plant(report):
    assert collect_sorted_rows(report.table(tables.STATUS_BY_PLANT)) == [
        ("1000", 1, "BAG-A", 15, 2, 1, 1, False),
        ("1000", 2, "BAG-B", 0, 0, 0, 1, False),
        ("1000", 3, "BULK-A", 0, 0, 1, 1, False),
        ("1000", 4, "BULK-B", 0, 0, 1, 1, False),
        ("1000", 5, "Total", 15, 2, 3, 4, True),
        ("2000", 1, "BAG-A", 0, 0, 2, 2, False),
        ("2000", 2, "BAG-B", 0, 0, 1, 1, False),
        ("2000", 3, "BULK-A", 0, 0, 2, 2, False),
        ("2000", 4, "Total", 0, 0, 5, 5, True),
    ]


def test_customer_deliveries_pair_each_bagged_with_each_bulk_material(report):
    assert collect_sorted_rows(report.table(tables.CUSTOMER_DELIVERIES)) == [
        ("1000", 1, "Alpha", "BAG-A", 20, "BULK-A", 39.5),
        ("1000", 2, "Alpha", "BAG-A", 20, "BULK-B", 24.25),
        ("1000", 3, "Alpha", "BAG-B", 30, "BULK-A", 39.5),
        ("1000", 4, "Alpha", "BAG-B", 30, "BULK-B", 24.25),
        ("2000", 1, "B&B <Ltd>", "BAG-A", 30, None, None),
        ("2000", 2, "Gamma", None, 0, "BULK-A", 0),
    ]


def test_sections_render_zeros_as_blank_except_for_packers(report, plants):
    sections = collect_sorted_rows(report.sections(plants))
    assert [section[:4] for section in sections] == [
        (1, RUN.title, "Consolidated Dispatch Status", 5),
        (2, RUN.title, "North & East Dispatch Status", 4),
        (3, RUN.title, "1000 Dispatch Status", 5),
        (4, RUN.title, "North & East Customers", 2),
        (5, RUN.title, "1000 Customers", 4),
        (6, RUN.title, "North & East Packer", 3),
        (7, RUN.title, "1000 Packer", 2),
    ]
    assert parse_table_cells(sections[1][4])[-1] == ["Total", "", "", "5", "5"]
    assert parse_table_cells(sections[3][4]) == [
        list(tables.CUSTOMER_HEADERS.values()),
        ["B&amp;B &lt;Ltd&gt;", "BAG-A", "30", "", ""],
        ["Gamma", "", "", "BULK-A", ""],
    ]
    assert parse_table_cells(sections[5][4]) == [
        ["Packer id", "Qty"],
        ["P10", "6"],
        ["P3", "49"],
        ["P4", "0"],
    ]


def test_renders_one_html_table_per_group(report):
    table_spec = tables.PACKER_OUTPUT
    display_df = table_spec.display(report.table(table_spec))
    plant, count, html = collect_sorted_rows(
        display.render_html_tables(display_df, table_spec.by, table_spec.headers)
    )[0]
    assert (plant, count, parse_table_cells(html)[1:]) == (
        "1000",
        2,
        [["P1", "60"], ["P2", "30"]],
    )


def test_renders_over_a_million_rows_in_order_without_truncation(spark):
    numbers_df = spark.range(1_100_000, 0, -1)
    df = numbers_df.selectExpr("1 AS section", "id AS row_no", "string(id) AS n")
    [(_, count, html)] = collect_sorted_rows(
        display.render_html_tables(df, ["section"], {"n": "N"})
    )
    assert count == 1_100_000
    assert re.findall("<td>(.*)</td>", html) == list(map(str, range(1, count + 1)))


def test_report_without_activity_keeps_all_sections_and_totals(shipments, plants):
    empty_report = build_report(shipments.where("material_description = 'OLD'"), RUN)
    sections = collect_sorted_rows(
        empty_report.sections(plants), "section_no", "row_count", "html"
    )
    assert [count for _, count, _ in sections] == [1, 1, 1, 0, 0, 0, 0]
    assert parse_table_cells(sections[6][2]) == [["Packer id", "Qty"]]


@pytest.mark.parametrize(
    ("day_match", "counts"), [("day_of_month", (5, 4)), ("date", (4, 3))]
)
def test_long_lookback_requires_full_date_matching(shipments, day_match, counts):
    run = replace(RUN, history=29, day_match=day_match)
    bagged_df = tables.STATUS_CONSOLIDATED.build(shipments, run).where(
        "material = 'BAG-A'"
    )
    assert collect_sorted_rows(bagged_df, "trucks_inside", "trucks_departed") == [
        counts
    ]


def test_missing_column_raises_even_if_unused(shipments):
    with pytest.raises(MissingColumnsError, match="dispatcher"):
        build_report(shipments.drop("dispatcher"), RUN)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(CASE), max_size=40))
def test_total_row_equals_sum_of_detail_rows(spark, rows):
    status_df = tables.STATUS_CONSOLIDATED.build(make_df(spark, "shipments", rows), RUN)
    *details, total = collect_sorted_rows(status_df)
    assert total[1:] == (
        "Total",
        *(sum(row[n] for row in details) for n in range(2, 6)),
        True,
    )


def test_cli_publishes_report_and_stores_invalid_records(spark, tmp_path):
    fractional_row = shipment(
        "f", *DEPARTED_TIMES, division="01", customer_name="Half", planned_qty=0.5
    )
    malformed_row = shipment("z", entered="00000000 000000")
    rows = (*CASE, fractional_row, malformed_row)
    records = [
        {key: row.get(field) for field, key in FEED_KEYS.items()} for row in rows
    ]
    landing_dir = tmp_path / "landing"
    output_path = tmp_path / "out" / "status.html"
    landing_dir.mkdir()
    (landing_dir / "morning.json").write_text(
        json.dumps(records, default=float, indent=1)
    )
    (landing_dir / "response-7.json").write_text('{"error": "made up for this test"}')

    options = ["--as-of", "2024-03-05T14:30", "--plants", "2000=N&E", "1000"]
    cli.main(
        [
            "report",
            str(landing_dir),
            str(output_path),
            "--archive",
            f"{tmp_path}/archive",
            *options,
        ]
    )

    assert output_path.read_bytes().startswith(codecs.BOM_UTF8)
    html = output_path.read_text("utf-8-sig")
    assert re.findall("<h[12]>(.*)</h", html)[:4] == [
        RUN.title,
        "Consolidated Dispatch Status",
        "N&amp;E Dispatch Status",
        "1000 Dispatch Status",
    ]
    parsed_tables = [
        parse_table_cells(table)
        for table in re.findall("</h2>\n<table>(.*?)</table>", html, re.S)
    ]
    assert [len(table) - 1 for table in parsed_tables] == [6, 4, 6, 2, 5, 3, 2]
    assert parsed_tables[0][-1] == ["Total", "15", "2", "10", "10"]
    assert parsed_tables[4][-1] == ["Half", "M", "", "", ""]
    error_store = Store(spark, f"{output_path}.faults")
    rejected_df = error_store.read(REJECTED_RESPONSES)
    assert collect_sorted_rows(rejected_df, "response_id", "verdict") == [
        (7, "not_records")
    ]
    assert collect_sorted_rows(
        error_store.read(QUARANTINE), "shipment_no", "malformed_steps"
    ) == [("z", "weighin")]
    assert collect_sorted_rows(error_store.read(page.FRACTIONAL_SUMS)) == [
        ("1000", "Half", "M", 0.5)
    ]
    assert (
        len(
            collect_sorted_rows(
                archive.summarize_archive(Store(spark, f"{tmp_path}/archive"))
            )
        )
        == 7
    )


def test_republishing_customer_pages_removes_stale_pages(shipments, plants, tmp_path):
    single_row_pages_df = page.customer_pages(shipments, plants, RUN, page_size=1)
    assert [row[:5] for row in collect_sorted_rows(single_row_pages_df)] == [
        ("2000", 1, 1, "B&B <Ltd>", "B&B <Ltd>"),
        ("2000", 2, 1, "Gamma", "Gamma"),
        ("9", 1, 0, None, None),
    ]
    page.publish_customer_pages(single_row_pages_df, str(tmp_path), RUN)
    default_pages_df = page.customer_pages(shipments, plants, RUN)
    page.publish_customer_pages(default_pages_df, str(tmp_path), RUN)
    links = re.findall('href="(.*?)"', (tmp_path / "index.html").read_text("utf-8"))
    assert [tmp_path / link for link in links] == sorted(tmp_path.rglob("page-*.html"))
    assert [
        len(parse_table_cells((tmp_path / link).read_text("utf-8"))) for link in links
    ] == [3, 1]


def test_rerun_overwrites_only_its_date_partition(
    spark, shipments, report, store, tmp_path
):
    previous_day_run = replace(RUN, as_of=RUN.as_of - timedelta(1))
    rerun = replace(RUN, plants=("2000",))
    for daily_report in (
        build_report(shipments, previous_day_run),
        report,
        build_report(shipments, rerun),
    ):
        archive.sink_report(daily_report, store)
    for table_spec in tables.REPORT_TABLES:
        assert (
            len(list(tmp_path.glob(f"**/{table_spec.name}/*/report_date=2024-03-05")))
            == 1
        )
    archived_df = spark.read.parquet(f"{store.root}/status_by_plant")
    assert collect_sorted_rows(
        archived_df.selectExpr("day(report_date)", "plant").distinct()
    ) == [
        (4, "1000"),
        (4, "2000"),
        (5, "2000"),
    ]


def test_interrupted_backfill_resumes_from_last_commit(spark, shipments, tmp_path):
    class StopsAfterOneCommit(Store):
        def commit(self):
            if self.version:
                raise KeyboardInterrupt
            return super().commit()

    start_date, end_date = date(2024, 2, 26), RUN.day
    with pytest.raises(KeyboardInterrupt):
        interrupted_store = StopsAfterOneCommit(spark, f"{tmp_path}/stopped")
        archive.backfill_status(
            shipments, interrupted_store, start_date, end_date, days_per_commit=7
        )
    resumed_store = Store(spark, f"{tmp_path}/stopped")
    baseline_store = Store(spark, f"{tmp_path}/straight")
    assert archive.backfill_status(shipments, resumed_store, start_date, end_date) == [
        end_date - timedelta(1),
        end_date,
    ]
    assert archive.backfill_status(shipments, resumed_store, start_date, end_date) == []
    archive.backfill_status(shipments, baseline_store, start_date, end_date)
    table = archive.END_OF_DAY_STATUS
    assert collect_sorted_rows(resumed_store.read(table)) == collect_sorted_rows(
        baseline_store.read(table)
    )
