"""Tests for queue ranking below and above the per-task row limit, and for its shuffle cost."""

import random

import pytest

from tarebook.analytics.yard import queue_overtaking
from tarebook.session import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tests.support import (
    configured,
    make_df,
    collect_sorted_rows,
    shipment,
    measure_shuffle_bytes,
)


def make_queued_shipment(
    shipment_no, planning_minute, weighin_minute, day="20240305", **fields
):
    """Build a shipment from planning and weigh-in times given in minutes after midnight."""
    times = (
        f"{day} {minute // 60:02}{minute % 60:02}00"
        for minute in (planning_minute, weighin_minute)
    )
    return shipment(shipment_no, *times, **{"division": "01", **fields})


@pytest.mark.parametrize("longest_ranked", ["3", "1000"])
def test_ties_and_duplicates_share_rank_and_invalid_rows_are_excluded(
    spark, longest_ranked
):
    long_queue = [
        *[make_queued_shipment("a", 1, 9)] * 2,
        make_queued_shipment(None, 1, 3),
        make_queued_shipment("", 2, 3),
        make_queued_shipment("b", 5, 5),
    ]
    short_queue = [
        make_queued_shipment("c", 1, 8, division=""),
        make_queued_shipment("d", 2, 7, division=""),
    ]
    # Synthetic rows that belong to no queue, including one with a malformed timestamp.
    invalid_rows = [
        make_queued_shipment("no plant", 0, 0, plant=None),
        make_queued_shipment("no division", 0, 0, division=None),
        make_queued_shipment("too early", 2, 1),
        make_queued_shipment("corrupted", 0, 0, left="20240305 99"),
        shipment("waiting", "20240305 000000", division="01"),
    ]
    with configured(spark, {ROWS_PER_TASK_CONF: longest_ranked}):
        ranked_df = queue_overtaking(
            make_df(spark, "shipments", long_queue + short_queue + invalid_rows)
        )
        assert collect_sorted_rows(
            ranked_df, "shipment_no", "planned_place", "served_place", "wait_seconds"
        ) == [
            (None, 1, 1, 120),
            ("", 4, 1, 60),
            *[("a", 1, 4, 480)] * 2,
            ("b", 5, 3, 0),
            ("c", 1, 2, 420),
            ("d", 2, 1, 300),
        ]


def test_shipments_are_shuffled_only_once(spark):
    rng = random.Random(1)
    rows = [
        make_queued_shipment(
            str(n), rng.randrange(700), rng.randrange(700, 1400), f"202403{10 + n % 20}"
        )
        for n in range(4000)
    ]
    shipments_df = make_df(spark, "shipments", rows)
    projected_df = shipments_df.selectExpr(
        "shipment_no", "planning_date", "planning_time", "weighin_time"
    )
    with configured(
        spark, {BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        single_shuffle_bytes = measure_shuffle_bytes(
            spark, projected_df.repartition(8, "planning_date").collect
        )
        assert (
            measure_shuffle_bytes(
                spark, lambda: queue_overtaking(shipments_df).collect()
            )
            < 2 * single_shuffle_bytes
        )
