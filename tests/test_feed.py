"""Tests for feed parsing. All response bodies are synthetic, and most are deliberately malformed."""

import json
from decimal import Decimal

from tarebook.ingest.loading import ingest_feed
from tarebook.quality.responses import schema_drift, validate_and_quarantine_responses
from tarebook.sources.feed import FEED_KEYS, feed_records
from tarebook.sources.landing import land_responses
from tarebook.sources.layout import REJECTED_RESPONSES, SHIPMENTS
from tests.support import make_df, collect_sorted_rows

ALL_NULL_JSON = json.dumps(dict.fromkeys(FEED_KEYS.values()))


def make_json_record(extra_members):
    """Build a JSON object with every feed key set to null, followed by `extra_members`."""
    return f"{ALL_NULL_JSON[:-1]}, {extra_members}}}"


def responses(spark, *bodies):
    return make_df(spark, "response_id BIGINT, body STRING", enumerate(bodies))


def test_classifies_responses_and_quarantines_invalid_ones(spark, store):
    bodies_by_verdict = {
        "no_body": [None, "", " \t\r\n"],
        "not_json": [
            "<html>",
            f"[{ALL_NULL_JSON}",
            "[] []",
            "[],[]",
            "[]]",
            "[] x",
            '[]],"more":[1',
            '[],[{"end of body":1}]]} junk',
            '[]],"enclosed":[[],[]',
            "[{1.5: 2}]",
            "[{},]",
            "[{'a': 1}]",
            "[{a: 1}]",
            '[{"a": NaN}]',
            '[{"shp_weighin": 01.5}]',
            '[{"shp_weighin": 1.}]',
            '[{"a": "tab\there"}]',
            "[] // note",
        ],
        "not_records": [
            "null",
            "7",
            '""',
            ALL_NULL_JSON,
            "[null]",
            "[[]]",
            f"[{ALL_NULL_JSON}, 3]",
        ],
        "missing_keys": [
            "[{}]",
            f"[{ALL_NULL_JSON.replace('_name', '_NAME')}]",
            f'[{{"a": {ALL_NULL_JSON}}}]',
        ],
        "accepted": ["[]", f"\n [{ALL_NULL_JSON}] \n", f"[{{}}, {ALL_NULL_JSON}]"],
    }
    expected = [
        (body, verdict)
        for verdict, bodies in bodies_by_verdict.items()
        for body in bodies
    ]
    verdicts_df = validate_and_quarantine_responses(
        responses(spark, *(body for body, _ in expected)), store
    )
    assert [
        (expected[n][0], v)
        for n, v in collect_sorted_rows(verdicts_df, "response_id", "verdict")
    ] == expected
    quarantined_rows = collect_sorted_rows(
        store.read(REJECTED_RESPONSES), "body", "verdict"
    )
    assert set(quarantined_rows) == {case for case in expected if case[1] != "accepted"}


def test_string_fields_accept_any_json_value_and_preserve_literals(spark):
    expected_by_input = {
        '" 007 "': " 007 ",
        '""': "",
        json.dumps("é🏗"): "é🏗",
        r'"\"shp_plant\": 1.50"': '"shp_plant": 1.50',
        "2000": "2000",
        "1.50": "1.50",
        "1e3": "1e3",
        "true": "true",
        '{"a":[1]}': '{"a":[1]}',
        '{"shp_a": 1.50, "b": ["1.50", -0, "#"]}': '{"shp_a":1.50,"b":["1.50",-0,"#"]}',
        r'0, "shp_\u0070lant": 1.50': "1.50",
        r'": 1.5, \\"': ": 1.5, \\",
        "-0": "-0",
        '"first", "shp_plant": null': None,
        '"first", "shp_plant": "last"': "last",
    }
    body = (
        "["
        + ",".join(
            make_json_record(f'"shp_plant": {value}') for value in expected_by_input
        )
        + "]"
    )
    parsed_rows = collect_sorted_rows(
        feed_records(responses(spark, body)), "record_no", "plant"
    )
    assert parsed_rows == list(enumerate(expected_by_input.values(), 1))


def test_quantity_parsing_preserves_precision_and_other_fields(spark):
    expected_by_input = {
        "999999999999999.999": Decimal("999999999999999.999"),
        "12.34549999999999999999": Decimal("12.345"),
        '"-12.3455"': Decimal("-12.346"),
        r'0, "shp_\u0077eighin": 999999999999999.999': Decimal("999999999999999.999"),
        "1e00001": 10,
        "1e-999999999999": 0,
        "0e999999999999": 0,
        f"0.{'0' * 20_000}1e20002": 10,
        "1e999999999999": None,
        "1e15": None,
        '"12,5"': None,
        "[1]": None,
    }
    records = (
        make_json_record(f'"shp_weighin": {value}, "shp_plant": "P"')
        for value in expected_by_input
    )
    parsed_df = feed_records(responses(spark, "[" + ",".join(records) + "]"))
    assert collect_sorted_rows(parsed_df, "record_no", "weighin", "plant") == [
        (n, quantity, "P") for n, quantity in enumerate(expected_by_input.values(), 1)
    ]


def test_schema_drift_distinguishes_strings_from_other_json_types(spark):
    first_body = r'[{"a": "1", "b": 1, "b": "[", "c:": {"d": 1, "d": 2}, "e\":": ["x", ":"], "f": ""}]'
    drift_df = schema_drift(
        responses(spark, first_body, '[{"a": 1.5}, {"a": "true"}, {"a": null}]', "[1]")
    )
    assert collect_sorted_rows(
        drift_df, "json_key", "json_type", "records", "responses"
    ) == [
        ("a", "null", 1, 1),
        ("a", "number", 1, 1),
        ("a", "string", 2, 2),
        ("b", "string", 1, 1),
        ("c:", "object", 1, 1),
        ('e":', "array", 1, 1),
        ("f", "string", 1, 1),
    ]


def test_ingest_feed_is_idempotent(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    land_responses(
        responses(spark, f"[{ALL_NULL_JSON}, {ALL_NULL_JSON}]", None, "<html>"),
        landing_dir,
    )
    ingest_feed(landing_dir, store)
    ingest_feed(landing_dir, store)
    assert collect_sorted_rows(store.read(SHIPMENTS), "response_id", "record_no") == [
        (0, 1),
        (0, 2),
    ]
    rejected_rows = collect_sorted_rows(
        store.read(REJECTED_RESPONSES), "response_id", "verdict"
    )
    assert rejected_rows == [(1, "no_body"), (2, "not_json")]
