"""Tests for named queries that cannot be expressed in SQL, run against complete datasets."""

import html
import re
from itertools import groupby

import numpy as np
import pandas as pd
import pytest

from tarebook.catalog import get_named_queries, get_reference_sql
from tarebook.session import run_concurrently
from tests.awkward import write_awkward_tables, write_tables
from tests.support import connect_duckdb, collect_sorted_rows

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


def parse_rendered_rows(html_tables):
    """Return the cell text of each data row in the given HTML tables."""
    rows = re.findall("<tr>(<td>.*?)</tr>", "".join(html_tables), re.S)
    return [
        [html.unescape(cell) for cell in re.findall("<td>([^<>]*)</td>", row)]
        for row in rows
    ]


def get_expected_rows(
    data_dir, query_name, columns, predicate="true", show_zeros=False
):
    """Run a query's reference SQL and format the rows as they should be rendered."""

    def format_cell(value):
        if isinstance(value, str):
            return value.strip(" ")
        if value is None or (value == 0 and not show_zeros):
            return ""
        return f"{value:.3f}".rstrip("0").rstrip(".")

    sql = f"SELECT {columns} FROM ({get_reference_sql(QUERIES[query_name])}) WHERE {predicate} ORDER BY row_no"
    return [
        list(map(format_cell, row))
        for row in connect_duckdb(data_dir).sql(sql).fetchall()
    ]


def test_rendered_sections_match_report_tables(spark, awkward):
    expected = [
        get_expected_rows(
            awkward, "status_consolidated", "* EXCLUDE (row_no, is_total)"
        )
    ]
    for query_name, columns in [
        ("status_by_plant", "* EXCLUDE (plant, row_no, is_total)"),
        ("customer_deliveries", "* EXCLUDE (plant, row_no)"),
        ("packer_output", "packer_id, qty"),
    ]:
        expected += [
            get_expected_rows(
                awkward,
                query_name,
                columns,
                f"plant = '{plant}'",
                query_name == "packer_output",
            )
            for plant in ("2000", "1000")
        ]
    sections = collect_sorted_rows(QUERIES["assemble_report"](spark, awkward))
    assert [parse_rendered_rows([section[-1]]) for section in sections] == expected
    assert [section[-2] for section in sections] == list(map(len, expected))
    packer_html_by_plant = dict(
        collect_sorted_rows(
            QUERIES["render_html_tables"](spark, awkward), "plant", "html"
        )
    )
    assert packer_html_by_plant["2000"] == sections[5][-1]


def test_pages_contain_every_customer_row_once_in_order(spark, data_dir):
    pages = collect_sorted_rows(QUERIES["render_customer_pages"](spark, data_dir))
    expected_plants = (
        connect_duckdb(data_dir).sql("SELECT plant FROM plants").fetchall()
    )
    assert {page[:1] for page in pages} == set(expected_plants)
    for plant, plant_pages in groupby(pages, key=lambda page: page[0]):
        _, page_numbers, row_counts, _, _, html_tables = zip(*plant_pages)
        expected_rows = get_expected_rows(
            data_dir,
            "order_report_rows",
            "* EXCLUDE (plant, row_no)",
            f"plant = '{plant}'",
        )
        assert parse_rendered_rows(html_tables) == expected_rows
        assert page_numbers == tuple(range(1, len(page_numbers) + 1))
        assert set(row_counts[:-1]) <= {50} and sum(row_counts) == len(expected_rows)


def test_scale_offsets_match_least_squares_fit_on_sample_data(spark, data_dir):
    readings = (
        connect_duckdb(data_dir)
        .sql(
            "SELECT truck_number, plant, weighin::DOUBLE AS weighin FROM shipments "
            "WHERE truck_number <> '' AND plant IS NOT NULL AND weighin > 0"
        )
        .df()
    )
    design_matrix = pd.get_dummies(readings[["truck_number", "plant"]]).drop(
        columns="plant_1000"
    )
    coefficients = dict(
        zip(
            design_matrix,
            np.linalg.lstsq(design_matrix.astype(float), readings.weighin)[0],
        )
    )
    offsets = dict(
        collect_sorted_rows(
            QUERIES["weighbridge_bias"](spark, data_dir), "plant", "scale_offset"
        )
    )
    expected = {
        plant: coefficients.get(f"plant_{plant}", 0) for plant in set(readings.plant)
    }
    assert offsets == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_queries_return_finite_values_on_edge_case_and_empty_tables(
    spark, awkward, tmp_path, tables
):
    input_dir = awkward if tables == "awkward" else write_tables(tmp_path)
    query_names = [
        name for name, query in QUERIES.items() if not get_reference_sql(query)
    ]
    actions = [
        lambda name=name: collect_sorted_rows(QUERIES[name](spark, input_dir))
        for name in query_names
    ]
    for name, rows in zip(query_names, run_concurrently(spark, *actions)):
        float_values = [
            value for row in rows for value in row if isinstance(value, float)
        ]
        assert np.isfinite(float_values).all(), name
