"""Tests for route classification on synthetic trips and the cost of joining points to sites."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tarebook.sources.tables import read_shipments, read_table
from tarebook.tracking.deliveries import delivery_confirmation
from tarebook.tracking.routes import RouteRules, route_deviations
from tests.support import make_df, collect_sorted_rows, shipment, measure_shuffle_bytes

START_TIME = datetime(2024, 3, 5, 8)

# Degrees north of the plant for 11 GPS points, from the weighbridge to a site 0.5 degrees east.
STRAIGHT_OFFSETS = [0.0] * 11
ARC_OFFSETS = [0.0, 0.04, 0.08, 0.1, 0.1, 0.1, 0.1, 0.1, 0.08, 0.04, 0.0]


def make_arc(scale: float, end: float = 0.0) -> list[float]:
    return [scale * offset for offset in ARC_OFFSETS[:-1]] + [end]


def evaluate_drives(
    spark, trips: dict[str, tuple[str, str, list]], locations: list[tuple]
):
    """Compute route deviations for trips given as {truck: (plant, customer, latitude offsets)}.

    GPS points are ten minutes apart; a None offset represents a missing point.
    """
    points = [
        (
            truck,
            START_TIME + timedelta(minutes=10 * step),
            START_TIME,
            20 + lat_offset,
            1 + step / 20,
            50.0,
        )
        for truck, (_, _, lat_offsets) in trips.items()
        for step, lat_offset in enumerate(lat_offsets)
        if lat_offset is not None
    ]
    shipments = [
        shipment(
            truck,
            left="20240305 080000",
            truck_number=truck,
            plant=plant,
            customer_no=customer,
        )
        for truck, (plant, customer, _) in trips.items()
    ]
    return route_deviations(
        make_df(spark, "shipments", shipments),
        make_df(spark, "gps_points", [(n, *point) for n, point in enumerate(points)]),
        make_df(
            spark,
            "saved_locations",
            [(n, "Place", *location) for n, location in enumerate(locations)],
        ),
    )


def test_shared_routes_are_usual_and_all_tracked_shipments_are_classified(spark):
    trips = {
        **{f"main road {n}": ("1000", "C", make_arc(1)) for n in range(4)},
        "short cut": ("1000", "C", STRAIGHT_OFFSETS),
        "bad fix": ("1000", "C", STRAIGHT_OFFSETS[:5] + [2.0] + STRAIGHT_OFFSETS[6:]),
        "for fuel": ("1000", "C", make_arc(-1)),
        "astray": ("1000", "C", make_arc(3)),
        "broke down": ("1000", "C", STRAIGHT_OFFSETS[:6]),
        "unloaded elsewhere": ("1000", "C", make_arc(-2)[:6]),
        "one fix": ("1000", "C", STRAIGHT_OFFSETS[:2]),
        "no tracker": ("1000", "C", []),
        "no address": ("1000", "nobody", make_arc(1)),
        **{
            f"bend to site {n}": ("2000", f"D{n}", make_arc(3, end=n / 50))
            for n in (1, 2, 3)
        },
        "late tracker": ("3000", "C", [None, 0.0, *make_arc(3)[2:]]),
    }
    locations = [("customer", "C", 20.0, 1.5, 200), ("fuel", None, 19.9, 1.25, 200)]
    locations += [("customer", f"D{n}", 20 + n / 50, 1.5, 200) for n in (1, 2, 3)]
    deviations_df = evaluate_drives(spark, trips, locations)
    assert collect_sorted_rows(
        deviations_df, "shipment_no", "verdict", "detour_km", "via_service_stop"
    ) == [
        ("astray", "deviated", pytest.approx(33.3, abs=0.1), False),
        ("bad fix", "usual", None, False),
        *((f"bend to site {n}", "usual", None, False) for n in (1, 2, 3)),
        ("broke down", "never_arrived", None, False),
        ("for fuel", "deviated", pytest.approx(11.1, abs=0.1), True),
        ("late tracker", "deviated", pytest.approx(33.3, abs=0.1), False),
        *((f"main road {n}", "usual", None, False) for n in range(4)),
        ("no address", "no_site", None, False),
        ("one fix", "unknown", None, False),
        ("short cut", "usual", None, False),
        ("unloaded elsewhere", "deviated", pytest.approx(22.2, abs=0.1), False),
    ]


def test_learned_routes_reduce_deviation_rate_on_archived_trips(spark, data_dir):
    input_dfs = [read_shipments(spark, data_dir)]
    input_dfs += [
        read_table(spark, data_dir, name) for name in ("gps_archive", "saved_locations")
    ]
    deviations_pdf = route_deviations(*input_dfs).toPandas()
    baseline_pdf = route_deviations(
        *input_dfs, RouteRules(plant_share=2, customer_share=2)
    ).toPandas()
    assert 0.02 < (deviations_pdf.verdict == "deviated").mean() < 0.2
    assert (baseline_pdf.verdict == "deviated").mean() > 0.6

    tracked_pdf = (
        delivery_confirmation(*input_dfs).where("outcome <> 'no_track'").toPandas()
    )
    assert sorted(deviations_pdf.shipment_no) == sorted(tracked_pdf.shipment_no)
    arrivals_pdf = deviations_pdf[["truck_number", "arrived_at"]].dropna()
    assert set(map(tuple, arrivals_pdf.values)) <= set(
        zip(tracked_pdf.truck_number, tracked_pdf.arrived_at)
    )


def test_points_are_not_joined_to_other_customers_sites(spark):
    """With 2,000 customers sharing one yard, a cross join would produce 600 million pairs."""
    shipments = [
        shipment(
            str(n), left="20240305 080000", truck_number=f"T{n}", customer_no=f"C{n}"
        )
        for n in range(100)
    ]
    points_df = spark.range(300_000).selectExpr(
        "id AS point_id",
        "concat('T', id % 100) AS truck_number",
        f"TIMESTAMP_NTZ '{START_TIME}' + make_dt_interval(0, 0, 0, id DIV 100) AS recorded_at",
        "20D AS latitude",
        "1D AS longitude",
        "0D AS speed_kmh",
    )
    sites = [
        (n, "Yard", "customer", f"C{n}", 20.0, 1.0, 100 + n % 50) for n in range(2000)
    ]
    deliveries_df = delivery_confirmation(
        make_df(spark, "shipments", shipments),
        points_df,
        make_df(spark, "saved_locations", sites),
    )
    assert collect_sorted_rows(deliveries_df, "location_id", "outcome") == [
        (n, "confirmed") for n in range(100)
    ]


def evaluate_cell_paths(
    spark, cell_paths: dict[tuple[str, str, str], list], rules=RouteRules()
):
    """Return the number of off-route points for each truck.

    Each (truck, plant, customer) gets synthetic GPS points at the centres of its grid cells.
    """
    points = [
        (
            truck,
            START_TIME + timedelta(minutes=2 * step),
            START_TIME,
            (y + 0.5) / 128,
            (x + 0.5) / 128,
            50.0,
        )
        for (truck, _, _), cells in cell_paths.items()
        for step, (y, x) in enumerate(cells, 1)
    ]
    shipments = [
        shipment(
            truck,
            left="20240305 080000",
            truck_number=truck,
            plant=plant,
            customer_no=customer,
        )
        for truck, plant, customer in cell_paths
    ]
    points_df = make_df(
        spark, "gps_points", [(n, *point) for n, point in enumerate(points)]
    )
    locations_df = make_df(
        spark, "saved_locations", [(1, "Place", "customer", "other", 9.0, 9.0, 200)]
    )
    deviations_df = route_deviations(
        make_df(spark, "shipments", shipments), points_df, locations_df, rules
    )
    return dict(collect_sorted_rows(deviations_df, "truck_number", "off_route_points"))


def test_off_route_counts_are_exact_across_tile_boundaries_and_around_origin(
    spark, either_size
):
    rng, cell_paths = random.Random(0), {}
    for n in range(60):
        cells = [(0, 0)]
        for _ in range(40):
            cells.append(tuple(coord + rng.randint(-3, 3) for coord in cells[-1]))
        cell_paths[f"T{n}", f"P{n % 2}", f"C{n % 5}"] = cells
    trip_counts = Counter(
        (scope, cell)
        for (_, plant, customer), cells in cell_paths.items()
        for cell in {
            (y + dy, x + dx) for y, x in cells for dy in (-1, 0, 1) for dx in (-1, 0, 1)
        }
        for scope in (plant, plant + customer)
    )
    assert evaluate_cell_paths(spark, cell_paths, RouteRules(plant_share=0.25)) == {
        truck: sum(
            trip_counts[plant, c] - 1 < 29 / 4 and trip_counts[plant + customer, c] < 3
            for c in cells
        )
        for (truck, plant, customer), cells in cell_paths.items()
    }


def test_adjacent_cells_are_not_shuffled_individually(spark):
    cell_paths = {
        (f"T{n}", "P", f"C{n}"): [(5 * n, 3 * x) for x in range(300)]
        for n in range(100)
    }
    off_route_counts = {}
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: off_route_counts.update(evaluate_cell_paths(spark, cell_paths))
    )
    assert off_route_counts == {truck: 300 for truck, _, _ in cell_paths}
    assert shuffle_bytes < 100 * sum(off_route_counts.values())
