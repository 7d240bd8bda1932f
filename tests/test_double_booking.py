"""Tests for the correctness and shuffle cost of detecting overlapping truck visits."""

import random

from tarebook.analytics.trucks import truck_double_booking
from tests.support import (
    configured,
    make_df,
    collect_sorted_rows,
    shipment,
    measure_shuffle_bytes,
)


def stay(shipment_no, start_minute, end_minute, truck="T", day="20240305"):
    """Build a shipment with weigh-in and weigh-out times given in minutes after midnight."""
    timestamps = (
        f"{day} {minute // 60:02}{minute % 60:02}00"
        for minute in (start_minute, end_minute)
    )
    return shipment(shipment_no, None, *timestamps, truck_number=truck)


def test_detects_nested_intervals_and_ignores_invalid_rows(spark, either_size):
    nested_rows = [stay(f"{n:02}", 2 * n + 1, 2 * n + 2) for n in range(50)]
    duplicate_rows = [
        *[stay("long", 0, 100)] * 2,
        *[stay("touching", 100, 110)] * 2,
        stay("00", 0, 1),
    ]
    # Synthetic rows that are not valid visits, including one with a malformed timestamp.
    invalid_rows = [
        *(stay(shipment_no, 0, 100) for shipment_no in (None, "")),
        *(
            stay(shipment_no, 0, 100, truck)
            for shipment_no in "xy"
            for truck in (None, "")
        ),
        stay("instant", 5, 5),
        stay("backwards", 9, 5),
        stay("corrupted", 0, 100) | {"planning_date": "2024", "planning_time": "x"},
    ]
    same_start_rows = [stay("a", 0, 5, "U"), stay("b", 0, 2, "U"), stay("b", 1, 4, "U")]
    overlaps_df = truck_double_booking(
        make_df(
            spark,
            "shipments",
            nested_rows + duplicate_rows + invalid_rows + same_start_rows,
        )
    )
    expected_nested_overlaps = [("T", f"{n:02}", "long", 60) for n in range(50)]
    assert collect_sorted_rows(overlaps_df) == [
        *expected_nested_overlaps,
        ("U", "a", "b", 180),
    ]


def test_non_overlapping_intervals_are_shuffled_only_once(spark):
    rng = random.Random(1)
    rows = [
        stay(
            str(n), rng.randrange(700), rng.randrange(700, 1400), truck, f"202403{day}"
        )
        for n, (truck, day) in enumerate(
            (str(t), d) for t in range(200) for d in range(10, 30)
        )
    ]
    shipments_df = make_df(
        spark, "shipments", [*rows, stay("twice", 0, 1400, "0", "20240310")]
    )
    projected_df = shipments_df.select(
        "truck_number", "shipment_no", "weighin_time", "weighout_time"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        single_shuffle_bytes = measure_shuffle_bytes(
            spark, projected_df.repartition(8, "truck_number").collect
        )
        assert (
            measure_shuffle_bytes(
                spark, lambda: truck_double_booking(shipments_df).collect()
            )
            < 2 * single_shuffle_bytes
        )
