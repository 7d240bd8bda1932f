"""Boundary tests that check queries on small synthetic inputs against hand-calculated results.

A query and its reference SQL could misinterpret a requirement in the same way, so these
expected values are derived independently of any code.
"""

import hashlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark import inheritable_thread_target
from pytest import approx

from tarebook.catalog import get_named_queries
from tests.awkward import write_tables
from tests.support import body, make_change, collect_sorted_rows, shipment

TODAY = date(2024, 3, 5)
KM_PER_DEGREE = 111.19493
PLANTS = [
    ("1000", "South", 20.0, 1.0),
    ("2000", "North", 22.0, 1.0),
    ("3000", "Twin", 22.0, 1.0),
]


@dataclass(frozen=True)
class QueryCase:
    """Input tables and the expected result after filtering by `where` and selecting `columns`."""

    columns: str
    expected: list[tuple]
    tables: dict[str, list]
    where: str = "true"


def make_case(
    columns: str, expected: list[tuple], where: str = "true", **tables: list
) -> QueryCase:
    return QueryCase(columns, expected, {"plants": PLANTS, **tables}, where)


def at(time_str: str, date_str: str = "20240305") -> str:
    return f"{date_str} {time_str.replace(':', '').ljust(6, '0')}"


def make_timestamp(time_str: str, date_str: str = "20240305") -> datetime:
    return datetime.strptime(at(time_str, date_str), "%Y%m%d %H%M%S")


def gone(departure_time: str = at("10"), number: str = "1", **fields: object) -> dict:
    return shipment(number, left=departure_time, **{"division": "01", **fields})


def point(
    number: int,
    offset_seconds: int,
    latitude: float,
    longitude: float = 1.0,
    **overrides,
) -> dict:
    timestamp = make_timestamp("12") + timedelta(seconds=offset_seconds)
    record = {
        "point_id": number,
        "truck_number": "T",
        "latitude": latitude,
        "longitude": longitude,
    }
    return (
        record
        | {"recorded_at": timestamp, "received_at": timestamp, "speed_kmh": 0.0}
        | overrides
    )


def lot(number: str) -> bytes:
    return hashlib.sha256(f"audit:{number}".encode()).digest()


CASES = {
    "day_match_audit": make_case(
        "history_days waiting inside_by_day inside_by_date",
        [(8, 1, 1, 1), (29, 2, 2, 1), (64, 3, 2, 1)],
        shipments=[
            *(
                shipment(planned=at("06", day))
                for day in ("20240226", "20240225", "20240204")
            ),
            shipment(planned=at("06", "20240205"), entered=at("07", "20240205")),
            shipment(entered=at("07")),
        ],
    ),
    "report_reconciliation": make_case(
        "in_consolidated in_plant_status in_customers in_packers trucks",
        [(0, 0, 0, 1, 1), (1, 0, 0, 0, 1), (1, 1, 0, 0, 2), (1, 1, 1, 1, 1)],
        shipments=[
            gone(material_description=None, packerid="P1", customer_name="A"),
            gone(plant="1000 ", packerid="P1", customer_name="A"),
            gone(division="03", customer_name="A"),
            gone(),
            gone(material_description="", packerid="", customer_name=""),
        ],
    ),
    "report_restatement": make_case(
        "reported_trucks reported_qty final_trucks final_qty",
        [(1, 10, 2, 42)],
        shipment_changes=[
            make_change(
                1,
                "a",
                left=at("10"),
                planned_qty=10,
                received_at=make_timestamp("23:59:59"),
            ),
            make_change(
                2,
                "a",
                left=at("10"),
                planned_qty=12,
                received_at=make_timestamp("00", "20240306"),
            ),
            make_change(
                3,
                "b",
                left=at("11"),
                planned_qty=30,
                received_at=make_timestamp("00", "20240306"),
            ),
        ],
    ),
    "normalise_shipments": make_case(
        "shipment_no malformed_steps in_lookback is_waiting is_inside",
        [
            ("a", "", True, True, False),
            ("b", "", False, False, True),
            ("c", "weighin,weighout", None, None, None),
        ],
        shipments=[
            shipment("a", at("00", "20240226"), " "),
            shipment("b", at("23:59:59", "20240225"), at("01", "20240105")),
            shipment("c", entered=at("24"), left="20240305 "),
        ],
    ),
    "snapshot_diff": make_case(
        "shipment_no change_kind changed_fields old_rows new_rows",
        [
            ("b", "changed", "name,plant", 1, 1),
            ("c", "removed", None, 1, 0),
            ("d", "added", None, 0, 1),
        ],
        shipments=[*[shipment("a", planned_qty=2)] * 2, shipment("b"), shipment("c")],
        feed_responses=[
            {
                "response_id": 1,
                "body": body(shipment("a", planned_qty="2.000"), shipment("d")),
            },
            {"response_id": 2, "body": body(shipment("b", name="", plant="1000 "))},
        ],
    ),
    "duplicate_shipments": make_case(
        "shipment_no row_count distinct_rows differing_fields last_modifiedon",
        [("a", 2, 1, "", None), ("b", 3, 2, "modifiedon,name", "")],
        shipments=[
            *map(shipment, [*"aabbc", "", ""]),
            shipment("b", name="", modifiedon=""),
        ],
    ),
    "late_corrections": make_case(
        "change_id field_name old_value new_value",
        [(3, "packerid", None, ""), (3, "planned_qty", "11.000", "12.500")],
        shipment_changes=[
            make_change(1, planned_qty=10),
            make_change(2, planned_qty=11, left=at("10")),
            *[make_change(3, planned_qty=12.5, left=at("10"), packerid="")] * 2,
            make_change(4, deleted=True, planned_qty=13, left=at("10")),
            make_change(5, planned_qty=14, left=at("10")),
        ],
    ),
    "shipment_rule_violations": make_case(
        "shipment_no rule_name",
        [
            ("b", "in_before_planning"),
            ("c", "net_mismatch"),
            ("d", "net_missing"),
            ("d", "no_planning"),
            ("d", "out_without_in"),
            ("e", "malformed_time"),
            ("f", "not_positive"),
        ],
        shipments=[
            shipment(
                "a",
                at("06"),
                at("06"),
                at("06"),
                weighin=10,
                weighout=30,
                net_weight=20,
            ),
            shipment("b", at("06"), at("05:59:59")),
            shipment("c", weighin=10, weighout=30, net_weight=20.001),
            shipment("d", None, None, at("06")),
            shipment("e", at("24"), planned_qty=0),
            shipment("f", planned_qty=0),
        ],
    ),
    "column_profile": make_case(
        "column_name null_count empty_count distinct_count max_length top_value top_count",
        [
            ("dispatcher", 4, 0, 0, None, None, 0),
            ("name", 1, 1, 3, 2, "", 1),
            ("weighin", 0, 0, 1, 6, "12.500", 4),
        ],
        where="column_name IN ('dispatcher', 'name', 'weighin')",
        shipments=[shipment(name=name, weighin=12.5) for name in (None, "", "a", "🏗🏗")],
    ),
    "waiting_queue": make_case(
        "shipment_no queue_place qty_ahead waited_seconds",
        [("a", 1, 0, 1800), ("b", 1, 0, 1800), ("c", 3, 3, -1), ("d", 4, 7, None)],
        shipments=[
            shipment("a", at("14"), planned_qty=1),
            shipment("b", at("14"), left=at("15"), planned_qty=2),
            shipment("c", at("14:30:01"), planned_qty=4),
            shipment("d", None, planning_date="20240226"),
            shipment("e", at("13"), at("14")),
        ],
    ),
    "trucks_on_site": make_case(
        "trucks trucks_from_earlier_days longest_stay_seconds",
        [(2, 1, 14.5 * 3600 + 1)],
        shipments=[
            shipment(entered=at("14:30")),
            shipment(entered=at("14:30:01")),
            shipment(entered=at("10"), left=at("14:30")),
            shipment(entered=at("23:59:59", "20240304"), left=at("14:30:01")),
        ],
    ),
    "hourly_status_timeline": make_case(
        "hour_start planned weighed_in departed waiting_at_end waiting_qty_at_end on_site_at_end",
        [
            (make_timestamp("06"), 2, 1, 0, 1, 5, 1),
            (make_timestamp("07"), 0, 1, 0, 0, 0, 2),
            (make_timestamp("09"), 0, 0, 1, 0, 0, 1),
        ],
        shipments=[
            shipment("a", at("06"), at("06:59:59"), at("09"), planned_qty=3),
            shipment("b", at("06"), at("07"), planned_qty=5),
            shipment("backwards", at("06"), at("05")),
        ],
    ),
    "yard_peak_occupancy": make_case(
        "yard_date peak_trucks peak_at truck_seconds",
        [
            (date(2024, 3, 3), 1, make_timestamp("23", "20240303"), 3600),
            (date(2024, 3, 4), 1, make_timestamp("00", "20240304"), 86_400),
            (TODAY, 1, make_timestamp("08"), 7200),
        ],
        shipments=[
            shipment(entered=at("23", "20240303"), left=at("00")),
            shipment(entered=at("08"), left=at("09")),
            shipment(entered=at("09"), left=at("10")),
        ],
    ),
    "turnaround_statistics": make_case(
        "week_start trucks mean_seconds p50_seconds p90_seconds p99_seconds",
        [(date(2024, 2, 26), 1, 0, 0, 0, 0), (date(2024, 3, 4), 10, 5.5, 5, 9, 10)],
        shipments=[
            shipment("", at("23:59:59", "20240303"), entry_time, division="01")
            for entry_time in (
                at("23:59:59", "20240303"),
                *(f"20240304 00000{n}" for n in range(10)),
            )
        ],
    ),
    "queue_overtaking": make_case(
        "shipment_no planned_place served_place places_lost wait_seconds",
        [("a", 1, 3, 2, 7200), ("b", 1, 1, 0, 3600), ("c", 3, 1, -2, 0)],
        shipments=[
            shipment(number, at(planned_time), at(entry_time), division="01")
            for number, planned_time, entry_time in map(
                str.split, ("a 06 08", "b 06 07", "c 07 07")
            )
        ],
    ),
    "packer_shift_output": make_case(
        "shift_start packer_id qty qty_share packer_rank",
        [
            (make_timestamp("22", "20240304"), "P1", 0, None, 1),
            (make_timestamp("06"), "P1", 4, 0.4, 1),
            (make_timestamp("06"), "P2", 4, 0.4, 1),
            (make_timestamp("06"), "P3", 2, 0.2, 3),
        ],
        shipments=[
            gone(at("05:59:59"), packerid="P1"),
            gone(at("06"), packerid="P1", planned_qty=4),
            gone(at("13:59:59"), packerid="P2", planned_qty=4),
            gone(packerid="P3", planned_qty=2),
        ],
    ),
    "packer_idle_gaps": make_case(
        "packer_id idle_from idle_seconds plant_departures",
        [("P1", make_timestamp("08"), 7201, 2)],
        shipments=[
            *(
                gone(at(time_str), packerid="P1")
                for time_str in ("06", "08", "10:00:01")
            ),
            *(gone(at(time_str)) for time_str in ("08", "09", "09", "10:00:01")),
        ],
    ),
    "loading_accuracy": make_case(
        "loads median_ratio overloads underloads excess_qty",
        [(4, approx(1), 1, 1, Decimal("0.001"))],
        shipments=[
            gone(packerid="P1", planned_qty=100, net_weight=net_weight)
            for net_weight in (98.999, 99, 101, 101.002, 0)
        ],
    ),
    "truck_round_trips": make_case(
        "visit_no plant previous_plant away_seconds",
        [
            (1, "1000", None, None),
            (2, "2000", "1000", -3600),
            (3, "1000", "2000", 1800),
        ],
        shipments=[
            shipment(
                "",
                None,
                at(entry_time),
                at(departure_time),
                truck_number="T",
                plant=plant,
            )
            for plant, entry_time, departure_time in [
                ("2000", "06", "07"),
                *[("1000", "06", "07")] * 2,
            ]
            + [("1000", "07:30", "07:30")]
        ],
    ),
    "truck_double_booking": make_case(
        "shipment_a shipment_b overlap_seconds",
        [("b", "c", 1)],
        shipments=[
            shipment(number, None, at(entry_time), at(departure_time), truck_number="T")
            for number, entry_time, departure_time in [
                *[("a", "06", "07")] * 2,
                ("c", "07", "08"),
            ]
            + [("b", "07:59:59", "09")]
        ],
    ),
    "tare_outliers": make_case(
        "deviation usual_weighin readings",
        [(Decimal("-0.501"), 10, 6), (Decimal("0.501"), 10, 6)],
        shipments=[
            *(
                shipment(truck_number="T", weighin=w)
                for w in (9.499, 9.5, 10, 10.2, 10.5, 10.501)
            ),
            *(shipment(truck_number="U", weighin=w) for w in (10, 10, 10, 20, 0)),
        ],
    ),
    "haulier_fleets": make_case(
        "truck_number fleet_id fleet_trucks fleet_drivers fleet_shipments",
        [
            ("A", "A", 3, 2, 5),
            ("B", "A", 3, 2, 5),
            ("C", "A", 3, 2, 5),
            ("D", "D", 1, 0, 1),
        ],
        shipments=[
            shipment(truck_number=pair[0], driver_code=pair[1:])
            for pair in ("Cx", "Bx", "BD", "AD", "A", "D")
        ],
    ),
    "customer_daily_totals": make_case(
        "departure_date division trucks qty trucks_without_qty",
        [(date(2024, 3, 4), "01", 1, 0.5, 0), (TODAY, "02", 2, -7, 1)],
        shipments=[
            gone(
                at("23:59:59", "20240304"),
                customer_name="",
                planned_qty=0.5,
                net_weight=9,
            ),
            gone(at("00"), customer_name="", division="02", planned_qty=9),
            gone(customer_name="", division="02", net_weight=-7),
            gone(planned_qty=9),
        ],
    ),
    "top_customers": make_case(
        "customer_rank qty",
        [*((rank, 21 - rank) for rank in range(1, 10)), (10, 5), (10, 5)],
        shipments=[
            gone(customer_name=str(n), planned_qty=qty)
            for n, qty in enumerate([*range(12, 21), 5, 5, 4.999])
        ],
    ),
    "customer_abc_classes": make_case(
        "customer_no row_no cumulative_share abc_class",
        [("a", 1, 0.4, "A"), ("b", 2, 0.8, "A"), ("c", 3, 0.95, "B"), ("d", 4, 1, "C")],
        shipments=[
            gone(customer_no=c, planned_qty=q)
            for c, q in zip("bacde", (40, 40, 15, 5, 0))
        ],
    ),
    "customer_weekly_retention": make_case(
        "cohort_week weeks_later active_customers retention",
        [(date(2024, 2, 26), 0, 2, 1), (date(2024, 2, 26), 1, 1, 0.5)],
        shipments=[
            gone(at("23:59:59", "20240303"), customer_no="a"),
            *[gone(at("00", "20240304"), customer_no="a")] * 2,
            gone(at("00", "20240226"), customer_no="b"),
        ],
    ),
    "customer_name_near_matches": make_case(
        "name_a name_b edits rows_a",
        [(" ЁЖ  co", "ёж co", 0, 1), ("abcd", "abdc", 2, 2)],
        shipments=[
            shipment(customer_name=name)
            for name in (
                " ЁЖ  co",
                "ёж co",
                "abcd",
                "abcd",
                "abdc",
                "abcdxyz",
                " ",
                "q",
            )
        ],
    ),
    "customer_identity_groups": make_case(
        "customer_no group_id group_numbers group_names",
        [("10", "10", 3, 2), ("2", "10", 3, 2), ("3", "10", 3, 2), ("4", "4", 1, 1)],
        shipments=[
            shipment(customer_no=number, customer_name=name)
            for number, name in [("3", "A B"), ("2", " a b"), ("2", "C"), ("10", "c ")]
            + [("4", "a  b"), ("5", " ")]
        ],
    ),
    "dispatch_cube": make_case(
        "total_level plant trucks bagged_qty bulk_qty",
        [(11, None, 1, 0, 4), (11, "1000", 2, 1, 0), (15, None, 3, 1, 4)],
        where="total_level IN (11, 15)",
        shipments=[
            gone(planned_qty=1, net_weight=2),
            gone(plant=None, division="02", planned_qty=3, net_weight=4),
            gone(division="03", planned_qty=5, net_weight=6),
        ],
    ),
    "daily_dispatch_trend": make_case(
        "departure_date qty qty_7_days qty_month_to_date qty_week_earlier",
        [(date(2024, 1, 1), 4, 6, 4, 1), (date(2024, 1, 2), 0, 4, 4, 2)],
        where="plant = '1000' AND division = '01' AND departure_date < DATE '2024-01-03'",
        shipments=[
            gone(at("23:59:59", "20231224"), planned_qty=100),
            gone("202312 25000000", planned_qty=1),
            gone(at("00", "20231226"), planned_qty=2),
            gone(at("00", "20240101"), planned_qty=4),
        ],
    ),
    "weighing_audit_sample": make_case(
        "draw_no shipment_no stratum_size sample_weight",
        [
            (draw_no, n, 7, 1.4)
            for draw_no, n in enumerate(sorted("abcdefg", key=lot)[:5], 1)
        ],
        shipments=[gone(number=number) for number in [*"aaabcdefg", ""]],
    ),
    "truck_daily_distance": make_case(
        "points distance_km rejected_hops",
        [(5, approx(0.12 * KM_PER_DEGREE), 2)],
        gps_points=[
            point(1, 0, 20.0),
            point(2, 1800, 20.1),
            point(9, 1800, 25.0),
            point(3, 3601, 20.2),
            point(4, 3601 + 53, 20.22),
            point(5, 3601 + 53 + 54, 20.24),
        ],
    ),
    "waiting_truck_positions": make_case(
        "plant truck_number point_id age_seconds distance_km",
        [
            ("1000", "T", 2, 9000, approx(KM_PER_DEGREE)),
            ("1000", "U", None, None, None),
            ("7", "T", 2, 9000, None),
        ],
        shipments=[
            shipment(truck_number=k[0], plant=k[1:]) for k in ("T1000", "U1000", "T7")
        ],
        gps_points=[
            point(3, 0, 22.0),
            point(2, 0, 21.0, received_at=make_timestamp("14:30")),
            point(1, 60, 23.0, received_at=make_timestamp("14:30:01")),
        ],
    ),
    "location_visits": make_case(
        "arrived_at dwell_seconds points",
        [
            (make_timestamp("12"), 1800, 2),
            (make_timestamp("13:00:01"), 0, 1),
            (make_timestamp("13:00:03"), 0, 1),
        ],
        saved_locations=[(1, "Yard", "parking", None, 20.0, 1.0, 1112)],
        gps_points=[
            point(n, offset_seconds, latitude)
            for n, (offset_seconds, latitude) in enumerate(
                [(0, 20.01), (1800, 20.0), (3601, 20.0), (3602, 20.01001), (3603, 20.0)]
            )
        ],
    ),
    "stop_hotspots": make_case(
        "cell_y cell_x cells halts is_saved",
        [(-1, 512, 2, 10, True), (3, 513, 1, 5, False)],
        saved_locations=[(1, "Yard", "parking", None, 0.5 / 512, 513.5 / 512, 10)],
        gps_points=[
            point(n, n, (y + 0.5) / 512, (x + 0.5) / 512, speed_kmh=speed)
            for n, (y, x, speed) in enumerate(
                [(-1, 512, 2.9), (0, 513, 0.0), (3, 513, 0.0)] * 5
                + [(2, 513, 0.0)] * 4
                + [(2, 513, 3.0), (2, 513, None)]
            )
        ],
    ),
    "stream_customer_totals": make_case(
        "customer_name trucks bagged_qty bulk_qty",
        [("New", 1, 0, 7)],
        shipment_changes=[
            make_change(
                1, left=at("10"), customer_name="Old", division="01", planned_qty=5
            ),
            make_change(
                2, left=at("10"), customer_name="New", division="02", net_weight=7
            ),
            make_change(
                3, left=at("10"), customer_name="Stale", division="01", modifiedon=None
            ),
        ],
    ),
    "stream_packer_hourly": make_case(
        "packer_id hour_start trucks qty",
        [("P1", make_timestamp("09"), 1, 5), ("P1", make_timestamp("10"), 1, 0)],
        shipment_changes=[
            make_change(1, "a", left=at("09:59:59"), packerid="P1", planned_qty=5),
            make_change(2, "a", left=at("11"), packerid="P2", planned_qty=6),
            make_change(3, "a", deleted=True),
            make_change(4, "b", left=at("10")),
            make_change(5, "b", left=at("10"), packerid="P3"),
            make_change(6, "c", left=at("10"), packerid="P1"),
        ],
    ),
    "cross_hauling": make_case(
        "plant nearest_plant loads qty tonne_km avoidable_tonne_km",
        [
            ("1000", None, 1, 1, None, None),
            ("1000", "1000", 1, 1, approx(1.5 * KM_PER_DEGREE), 0),
            (
                "1000",
                "2000",
                2,
                20,
                approx(30 * KM_PER_DEGREE),
                approx(20 * KM_PER_DEGREE),
            ),
            ("2000", None, 1, 1, None, None),
            ("3000", "3000", 1, 2, approx(KM_PER_DEGREE), 0),
        ],
        saved_locations=[
            (1, "Near", "customer", "C", 21.5, 1.0, 50),
            (2, "Far", "customer", "C", 30.0, 1.0, 50),
        ],
        shipments=[
            *[gone(material_no="m", customer_no="C", planned_qty=10)] * 2,
            gone(material_no="only here", customer_no="C", planned_qty=1),
            gone(material_no="only here", plant="2000", planned_qty=0),
            gone(material_no="m", customer_no="no site", planned_qty=1),
            gone(material_no="m", plant="2000", division="02", net_weight=1),
            gone(material_no="m", plant="3000", customer_no="C", planned_qty=2),
        ],
    ),
    "waiting_truck_eta": make_case(
        "shipment_no queue_place recent_weighins actual_seconds",
        [("a", 1, 2, None), ("b", 2, 2, 86_400), ("c", 2, 2, 1)],
        where="date(as_of) = DATE '2024-03-05'",
        shipments=[
            shipment("too old", at("23:59:59", "20240225")),
            shipment("a", at("00", "20240226"), at("14:30:01", "20240306")),
            shipment("b", at("14:30"), at("14:30", "20240306")),
            shipment("c", at("14:30"), at("14:30:01")),
            shipment("not yet", at("14:30:01")),
            *(
                shipment("in", at("06"), at(time_str))
                for time_str in ("11:30", "11:30:01", "14:30")
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    @inheritable_thread_target(spark)
    def run_case(name: str, data_dir: str) -> list[tuple]:
        result_df = get_named_queries()[name](spark, data_dir)
        return collect_sorted_rows(
            result_df.where(CASES[name].where), *CASES[name].columns.split()
        )

    case_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name].tables)
        for name in case_names
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(run_case, name, data_dir)
            for name, data_dir in data_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(results, name):
    assert results[name].result() == CASES[name].expected
