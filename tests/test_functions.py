import math
import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tarebook import ReportRun
from tarebook.functions import geo, numbers, text, times
from tarebook.operators.lifecycle import malformed, filter_well_formed
from tarebook.settings import STORED_RUN
from tests.support import make_df, collect_sorted_rows, shipment


def evaluate_column(spark, schema, values, column):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]


def parse_timestamp_strict(packed):
    match = re.fullmatch(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", packed, re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def test_parse_packed_timestamp_matches_python_datetime(spark):
    rng = random.Random(0)
    timestamps = [
        f"{year:04}{month:02}{day:02}{time_of_day}"
        for year in (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
        for month in (0, 2, 3, 4, 10, 12, 13)
        for day in (0, 1, 10, 29, 30, 31, 32)
        for time_of_day in ("000000", "023000", "235959", "240000", "236000", "235960")
    ]
    # Fuzz a valid timestamp by corrupting one position at a time.
    for _ in range(500):
        index = rng.randrange(14)
        replacement = rng.choice([*" +-.e\n\x00٣７", "", "00"])
        timestamps.append(
            "20240305143000"[:index] + replacement + "20240305143000"[index + 1 :]
        )
    date_time_pairs = [(packed[:8], packed[8:]) for packed in timestamps]
    parsed = evaluate_column(
        spark,
        "d STRING, t STRING",
        date_time_pairs,
        times.parse_packed_timestamp("d", "t"),
    )
    assert parsed == [parse_timestamp_strict(packed) for packed in timestamps]


def test_missing_timestamps_are_valid_and_unparseable_ones_are_malformed(spark):
    rows = [
        shipment("null"),
        shipment("empty", entered=" "),
        shipment("date only", weighin_date="20240305"),
        shipment("zeros", entered="00000000 000000"),
        shipment("two", planned="20240305 ", left="20240230 120000"),
    ]
    shipments_df = make_df(spark, "shipments", rows)
    assert collect_sorted_rows(filter_well_formed(shipments_df), "shipment_no") == [
        ("date only",),
        ("empty",),
        ("null",),
    ]
    assert collect_sorted_rows(
        malformed(shipments_df), "shipment_no", "malformed_steps"
    ) == [
        ("two", "planning,weighout"),
        ("zeros", "weighin"),
    ]


def test_record_timestamps_are_parsed_strictly(spark):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-3-10 02:30:00",
        "2024-03-10T02:30:00",
        "2024-03-10",
    ]
    timestamps += [
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    parsed = evaluate_column(
        spark, "s STRING", timestamps, times.parse_record_stamp("s")
    )
    assert parsed == [datetime(2024, 3, 10, 2, 30)] + [None] * 7


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_rows = [
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30, 0, 900_000))
    ]
    schema = "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ"
    shift_start = times.period_start(
        "b", 8 * times.SECONDS_PER_HOUR, offset=6 * times.SECONDS_PER_HOUR
    )
    assert evaluate_column(
        spark, schema, dst_rows, times.seconds_between("a", "b")
    ) == [3600]
    assert evaluate_column(spark, schema, dst_rows, shift_start) == [
        datetime(2024, 3, 9, 22)
    ]
    assert evaluate_column(spark, schema, dst_rows, times.week_start("b")) == [
        date(2024, 3, 4)
    ]


def test_cutoff_and_title_expressions_match_report_run(spark):
    schema_and_values = ("t TIMESTAMP_NTZ", [STORED_RUN.as_of])
    assert STORED_RUN.cutoff == "20240226"
    assert STORED_RUN.title == "Dispatch Status for 05-03-2024 at 14:30"
    assert evaluate_column(
        spark, *schema_and_values, times.lookback_cutoff("t", 8)
    ) == [STORED_RUN.cutoff]
    assert evaluate_column(spark, *schema_and_values, times.report_title("t")) == [
        STORED_RUN.title
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"history": -1},
        {"plants": ()},
        {"plants": ("1", "1")},
        {"day_match": "week"},
        {"as_of": datetime(2024, 3, 5, tzinfo=timezone.utc)},
    ],
)
def test_report_run_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ReportRun(**{"as_of": STORED_RUN.as_of, **options})


def test_quantities_round_half_away_from_zero_or_become_null(spark):
    expected_by_input = {
        "12.3455": "12.346",
        "-0.0005": "-0.001",
        "1e3": "1000",
        "7": "7",
    }
    expected_by_input["999999999999999.999"] = "999999999999999.999"
    invalid_inputs = [
        "n/a",
        "12,5",
        "",
        "NaN",
        "١٢",
        "999999999999999.9995",
        "1e400",
        None,
    ]
    quantities = evaluate_column(
        spark,
        "t STRING",
        [*expected_by_input, *invalid_inputs],
        numbers.coerce_numeric("t"),
    )
    assert quantities == [*map(Decimal, expected_by_input.values())] + [None] * len(
        invalid_inputs
    )


def test_cast_exact_integer_never_rounds_fractions(spark):
    schema_and_values = ("q DECIMAL(28,3)", [Decimal(-20), Decimal("20.5"), None])
    assert evaluate_column(
        spark, *schema_and_values, numbers.cast_exact_integer("q")
    ) == [-20, None, None]
    with pytest.raises(PySparkException, match="Not a whole number: 20.500"):
        evaluate_column(
            spark, *schema_and_values, numbers.cast_exact_integer("q", strict=True)
        )


def test_format_plain_number_omits_trailing_decimal_zeros(spark):
    expected = ["39.5", "20", "0.25", "1000000", "-0.001", "0"]
    assert (
        evaluate_column(
            spark,
            "q DECIMAL(28,3)",
            map(Decimal, expected),
            text.format_plain_number("q"),
        )
        == expected
    )


def test_distance_km_handles_antimeridian_and_antipodal_points(spark):
    coordinate_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (8.0, 10.0, -8.0, -170.0),
        (None, 0.0, 0.0, 0.0),
    ]
    schema = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    distances_km = evaluate_column(
        spark, schema, coordinate_pairs, geo.distance_km(("a", "b"), ("c", "d"))
    )
    assert distances_km == [
        pytest.approx(111.195, abs=1e-3),
        pytest.approx(math.pi * 6371),
        None,
    ]
