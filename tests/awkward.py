"""Small synthetic tables with ties, boundary values, hot keys and deliberately corrupted text."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tarebook.schema import FIELDS, SCHEMAS
from tarebook.sources.feed import FEED_KEYS
from tests.support import make_arrow_table

PLANTS = [
    ("2000", "North & <East>", 10.0, 179.999),
    ("1000", "South", 89.999, 0.0),
    ("0600", "Quay", -0.001, 0.001),
    ("9000", "Idle", 45.0, 45.0),
]

_EDGE_CASE_TIMES = [
    ("", ""),
    (None, "120000"),
    ("20240305", None),
    ("20240305", ""),
    ("", "20240305120000"),
    ("2024030", "5060000"),
    ("00000000", "000000"),
    ("20240230", "120000"),
    ("20240305", "240000"),
    ("20240305", "235960"),
    ("2024-03-05", "1200"),
    ("20240305", "12000 "),
    ("+2024030", "512000"),
    ("٢٠٢٤٠٣٠٥", "120000"),
    ("a/b=c%", "120000"),
    ("20240205", "060000"),
    ("20231228", "220000"),
    ("20240310", "023000"),
]
_CUSTOMER_NAMES = [
    "Acme",
    "ACME",
    " acme ",
    "Acne",
    "Ac  me",
    "B&B <Ltd>",
    "Ёж",
    "ёжи",
    "Ａ",
    "🏗",
]
_CUSTOMER_NAMES += [
    "B\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Be\N{COMBINING ACUTE ACCENT}",
]
_TARE_WEIGHTS = ["0", "10", "10", "10", "10.5", "10.501", "9"]
_STEP_SECONDS = [0, -1800, 1800, 7200, 7201, 14400, 14401, 21600, 43200]
_QUANTITIES = [
    "0",
    "-5",
    "20",
    "20",
    "20",
    "20.2",
    "19.8",
    "20.5",
    "0.25",
    "30",
    "10",
    "20000",
]


def write_tables(folder: Path, **tables: list) -> str:
    """Write all tables as Parquet; omitted tables are empty, but `plants` defaults to `PLANTS`."""
    for name in SCHEMAS:
        rows = tables.get(name, PLANTS if name == "plants" else [])
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_awkward_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    shipments = [_generate_shipment(rng) for _ in range(450)]
    shipments += rng.choices(shipments, k=30) + shipments[:1] * 120
    edited = [row | {rng.choice(FIELDS[1:13]): "edited"} for row in shipments[:60]]
    return write_tables(
        folder,
        shipments=shipments,
        feed_responses=_generate_responses(rng, edited + shipments[50:300]),
        shipment_changes=_generate_changes(rng),
        gps_points=_generate_points(rng),
        saved_locations=_generate_locations(rng),
    )


def _pick_skewed_value(rng: random.Random, *values: str) -> str | None:
    """Pick a random value skewed towards the first, occasionally returning null or empty."""
    return rng.choices([values[0], rng.choice(values), None, ""], [30, 62, 4, 4])[0]


def _generate_shipment(rng: random.Random) -> dict:
    row = {
        "shipment_no": _pick_skewed_value(rng, *(f"{n:04}" for n in range(250))),
        "plant": _pick_skewed_value(
            rng, "2000", "1000", "1000", "0600", "7700", "1000 "
        ),
        "division": _pick_skewed_value(rng, "01", "02", "02", "02", "03"),
        "distribution_channel": _pick_skewed_value(rng, "10", "20"),
        "customer_no": _pick_skewed_value(rng, *(f"C{n}" for n in range(6))),
        "customer_name": _pick_skewed_value(rng, *_CUSTOMER_NAMES, "  "),
        "material_no": _pick_skewed_value(rng, *"12345"),
        "material_description": _pick_skewed_value(
            rng, "Bag", "Total", "0", " Bulk <b> ", "Ａ", "🏗"
        ),
        "truck_number": _pick_skewed_value(rng, *(f"T{n}" for n in range(8))),
        "driver_code": rng.choice([None, "", f"D{rng.randrange(2000)}"]),
        "packerid": _pick_skewed_value(rng, "P3", "P10", "p1"),
        "weighin": rng.choice([None, *map(Decimal, _TARE_WEIGHTS)]),
        "weighout": rng.choice([None, Decimal(30), Decimal(30)]),
        "name": rng.choice([None, "", 'said: "shp_plant": 1\\\nand more']),
        "modifiedon": rng.choice(
            [
                None,
                "",
                "2024-02-30 10:00:00",
                "2024-3-5 10:00:00",
                "2024-03-05 10:00:00\n",
            ]
            + [
                f"2024-03-0{day} {hour}:00:00"
                for day in (3, 4, 5)
                for hour in range(10, 16)
            ]
        ),
    }
    for field in ("planned_qty", "net_weight"):
        row[field] = rng.choice([None, *map(Decimal, _QUANTITIES)])
    time = datetime(2024, 3, 5) - timedelta(
        days=rng.choice([0, 0, 0, 0, 1, 1, 2, 8, 9, 20, 64])
    )
    for step in ("planning", "weighin", "weighout"):
        time += timedelta(seconds=rng.choice(_STEP_SECONDS))
        valid_parts = (f"{time:%Y%m%d}", f"{time:%H%M%S}")
        datetime_parts = rng.choices(
            [valid_parts, (None, None), rng.choice(_EDGE_CASE_TIMES)], [80, 12, 8]
        )[0]
        row[f"{step}_date"], row[f"{step}_time"] = datetime_parts
    return row


def _generate_responses(rng: random.Random, shipments: list[dict]) -> list[tuple]:
    records = [
        {key: row.get(field) for field, key in FEED_KEYS.items()} for row in shipments
    ]
    for record in records[::9]:
        edge_case_weight = rng.choice(
            ["n/a", "12,5", "", "12.3455", -0.0005, 1e30, True, [1]]
        )
        record.update(
            shp_plant=2000,
            shp_net_weight=edge_case_weight,
            extra={"shp_plant": [1, "x"]},
        )
    bodies = [
        json.dumps(
            records[n : n + 25],
            default=float,
            indent=n % 2 or None,
            ensure_ascii=n % 3 > 0,
        )
        for n in range(0, len(records), 25)
    ]
    bodies += [
        None,
        "",
        " \n",
        "[]",
        "[{}]",
        "[null]",
        "7",
        '{"error": 1}',
        "<html>",
        '["busy"]',
    ]
    bodies += [
        bodies[0][:-9],
        bodies[0] + "]",
        bodies[0].replace("weighin_date", "WEIGHIN_DATE"),
    ]
    fetched_at = datetime(2024, 3, 10, 2, 30)
    return [(n - 2, fetched_at, "20240226", body) for n, body in enumerate(bodies)]


def _generate_changes(rng: random.Random) -> list[dict]:
    changes = [
        _generate_shipment(rng)
        | {
            "change_id": change_id,
            "received_at": datetime(2024, 3, 4)
            + timedelta(hours=rng.randrange(0, 60, 6)),
            "deleted": rng.random() < 0.1,
        }
        for change_id in range(-5, 500)
    ]
    return changes + rng.choices(changes, k=40)


def _generate_coords_near_plant(
    rng: random.Random, plant: tuple
) -> tuple[float, float]:
    latitude, longitude = (
        degrees + rng.uniform(-0.003, 0.003) for degrees in plant[2:]
    )
    return min(latitude, 90.0), (longitude + 180) % 360 - 180


def _generate_points(rng: random.Random) -> list[tuple]:
    readings = []
    for truck, count in (("T0", 400), ("T1", 150), ("T2", 100), ("", 20), (None, 5)):
        time, plant = datetime(2024, 3, 4, 20), PLANTS[0]
        for _ in range(count):
            time += timedelta(
                seconds=rng.choice([0, 0, 0.5, 300, 300, 900, 1800, 1800.5, 3600])
            )
            time = time.replace(second=0, microsecond=0) if rng.random() < 0.5 else time
            plant = rng.choice(PLANTS) if rng.random() < 0.1 else plant
            invalid_positions = [
                (0.0, 0.0),
                (91.0, 0.0),
                (None, 1.0),
                (float("nan"), 1.0),
                (1.0, -181.0),
            ]
            is_invalid = rng.random() < 0.04
            position = (
                rng.choice(invalid_positions)
                if is_invalid
                else _generate_coords_near_plant(rng, plant)
            )
            speed = rng.choice([None, float("nan"), 3.0, 60.0] + [0.0] * 8)
            received_at = time + timedelta(hours=rng.choice([0, 0, 9]))
            readings.append((truck, time, received_at, *position, speed))
    rng.shuffle(readings)
    points = [(point_id, *reading) for point_id, reading in enumerate(readings)]
    return points + rng.choices(points, k=40)


def _generate_locations(rng: random.Random) -> list[tuple]:
    return [
        (
            location_id,
            f"Place {location_id}",
            rng.choice(["customer", "fuel", None]),
            rng.choice([None, "C0", "C0", "C1", "C2"]),
            *_generate_coords_near_plant(rng, rng.choice(PLANTS[:3])),
            rng.choice([None, 0, 100, 200, 300, 300, 5000, 900_000]),
        )
        for location_id in range(24)
    ]
