"""Detect loaded trips that deviate from the usual route between plant and customer.

No road map is available, so roads are inferred from frequently traversed grid cells. A cell is
on-route for a trip if a minimum share of the *other* trips cover it, among either all trips from
its plant or those from its plant to its customer. The first captures trunk roads and bypasses, and
the second the last miles to a site. The direct line to the site always counts as on-route too.

Cells are grouped into 8x8 tiles, each stored as a 64-bit bitmask with one bit per cell.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    bearing,
    distance_km,
)
from tarebook.functions.times import hours_between
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.ordering import next_non_null, in_order, previous_non_null
from tarebook.operators.sizing import Measured, checkpoint, max_group_size, measure
from tarebook.operators.spatial import points_in_circles
from tarebook.tracking.deliveries import (
    LOAD_COLUMNS,
    MAX_TRIP_INTERVAL,
    get_customer_sites,
    get_departed_loads,
    with_arrivals,
    with_tracking_coverage,
)
from tarebook.tracking.tracks import (
    MAX_GAP_INTERVAL,
    MAX_SPEED_KMH,
    build_tracks,
    filter_valid_locations,
)

_TRIP_KEY = ["truck_number", "weighout_datetime"]
_ROUTE_KEY = ["plant", "customer_no"]
_CELL_KEY = ["cell_y", "cell_x"]
_TILE_KEY = ["tile_y", "tile_x"]
_GATE_COORDS = ("gate_latitude", "gate_longitude")
_SITE_COORDS = ("site.latitude", "site.longitude")


@dataclass(frozen=True)
class RouteRules:
    """Thresholds for inferring roads and detecting route deviations.

    Attributes:
        cells_per_degree: Grid resolution for road inference; a trip also covers adjacent cells.
        min_trips: Minimum number of other trips that must cover a cell for it to be on-route.
        plant_share, customer_share: Minimum share of the other trips from the plant, or from the
            plant to the customer, that must cover the cell.
        corridor_km: Distance from the direct line within which points are always on-route.
        first_visit_slack: Corridor distance as a fraction of the line's length, used when fewer
            than `min_trips` other trips are available to infer the roads to the customer.
        min_points: Minimum off-route points for a deviation; fewer may be GPS errors.
    """

    cells_per_degree: int = 128
    min_trips: int = 2
    plant_share: float = 0.01
    customer_share: float = 0.1
    corridor_km: float = 1.5
    first_visit_slack: float = 0.25
    min_points: int = 3


def route_deviations(
    shipments: DataFrame,
    points: DataFrame,
    locations: DataFrame,
    rules: RouteRules = RouteRules(),
) -> DataFrame:
    """Classify the route of each load whose truck reported within 12 hours of departure.

    `verdict` is the first match among `no_site` (the customer has no saved site), `deviated`,
    `unknown` (too few points to classify), `never_arrived` and `usual`. Metrics are computed
    whether or not a trip arrives. `detour_km` is the maximum distance of an off-route point from
    the direct line, and `via_service_stop` flags detours through a saved fuel or parking location.
    A truck that departs with several loads is tracked to the first site that it reaches.
    """
    tracks = checkpoint(build_tracks(points).drop("speed_kmh"))
    sites = measure(get_customer_sites(locations))
    departed_loads = (
        get_departed_loads(shipments).select(*LOAD_COLUMNS, "plant").distinct()
    )
    loads = checkpoint(
        with_tracking_coverage(departed_loads, tracks)
        .where("is_tracked")
        .drop("is_tracked")
    )
    trips = checkpoint(_build_trips(loads, tracks, sites))
    trip_points = checkpoint(_get_trip_points(trips, tracks, rules))
    direct_lines = measure(_build_direct_lines(trip_points, sites))
    off_route_points = checkpoint(
        _find_off_route_points(trip_points, direct_lines, rules)
    )
    verdict = f"""
        CASE WHEN NOT has_site THEN 'no_site'
             WHEN off_route_points >= {rules.min_points} THEN 'deviated'
             WHEN coalesce(points, 0) < {rules.min_points} THEN 'unknown'
             WHEN NOT has_arrived THEN 'never_arrived'
             ELSE 'usual' END AS verdict"""
    trip_metrics = (
        trips.select(*_TRIP_KEY, "arrived_at", "location_id", "has_site")
        .join(
            direct_lines.rows.select(*_TRIP_KEY, "points", "has_arrived"),
            _TRIP_KEY,
            "left",
        )
        .join(_summarise_detours(off_route_points, locations), _TRIP_KEY, "left")
    )
    return skew_aware_join(loads, trip_metrics, _TRIP_KEY).selectExpr(
        *loads.columns,
        verdict,
        "if(has_arrived, arrived_at, NULL) AS arrived_at",
        "if(has_arrived, location_id, NULL) AS location_id",
        "coalesce(points, 0) AS points",
        "coalesce(off_route_points, 0) AS off_route_points",
        "detour_km",
        "via_service_stop IS TRUE AS via_service_stop",
    )


def _build_trips(loads: DataFrame, tracks: DataFrame, sites: Measured) -> DataFrame:
    """Keep one load per truck and weigh-out: the first to arrive, else prefer one with a site."""
    customers_with_sites = sites.rows.selectExpr(
        "customer_no", "true AS has_site"
    ).distinct()
    trip_fields = "arrived_at, location_id, customer_no, coalesce(plant, '') AS plant"
    sort_key = f"struct(arrived_at IS NULL AS is_lost, has_site IS NULL AS is_siteless, {trip_fields})"
    return (
        with_arrivals(
            skew_aware_join(loads, customers_with_sites, ["customer_no"], "left"),
            tracks,
            sites.rows,
        )
        .groupBy(*_TRIP_KEY)
        .agg(F.expr(f"min({sort_key}) AS first"))
        .selectExpr(*_TRIP_KEY, "first.*", "NOT first.is_siteless AS has_site")
        .drop("is_lost", "is_siteless")
    )


def _get_trip_points(
    trips: DataFrame, tracks: DataFrame, rules: RouteRules
) -> DataFrame:
    """Return points from each weigh-out until arrival, the next weigh-out or the trip timeout."""
    timeline = tracks.selectExpr(
        "truck_number", "recorded_at", "struct(recorded_at, latitude, longitude) AS fix"
    ).unionByName(
        trips.selectExpr(
            "truck_number",
            "weighout_datetime AS recorded_at",
            "struct(weighout_datetime, arrived_at, plant, customer_no, location_id) AS departure",
        ),
        allowMissingColumns=True,
    )
    is_outlier = _exceeds_max_speed("before", "fix") & _exceeds_max_speed(
        "fix", "after"
    )
    return (
        in_order(
            timeline,
            ["truck_number"],
            ["recorded_at", "fix IS NULL"],
            max_group_size(timeline, ["truck_number"]),
            trip=previous_non_null("departure"),
            before=previous_non_null("fix"),
            after=next_non_null("fix"),
        )
        .where(
            f"fix.recorded_at <= coalesce(trip.arrived_at, trip.weighout_datetime + {MAX_TRIP_INTERVAL})"
        )
        .withColumn("is_arrival", F.expr("fix.recorded_at <=> trip.arrived_at"))
        .where(F.col("is_arrival") | ~is_outlier.eqNullSafe(True))
        .selectExpr(
            "truck_number",
            "trip.*",
            "fix.*",
            "is_arrival",
            f"if(before.recorded_at BETWEEN trip.weighout_datetime - {MAX_GAP_INTERVAL} "
            "AND trip.weighout_datetime, before, NULL) AS at_the_scale",
            *(
                f"floor(fix.{axis} * {rules.cells_per_degree}) AS {cell}"
                for axis, cell in zip(POSITION_COLUMNS, _CELL_KEY)
            ),
        )
    )


def _exceeds_max_speed(start: str, end: str) -> Column:
    km = distance_km(*((f"{fix}.latitude", f"{fix}.longitude") for fix in (start, end)))
    return (
        km > hours_between(f"{start}.recorded_at", f"{end}.recorded_at") * MAX_SPEED_KMH
    )


def _build_direct_lines(trip_points: DataFrame, sites: Measured) -> DataFrame:
    """Return each trip's `points` count, `has_arrived` flag and direct line endpoints.

    A plant's gate is the median start position of its trips. A trip starts at the last GPS fix
    before weigh-out, falling back to the first one after it. If a trip never arrives, its
    destination is assumed to be the customer site nearest to the centroid of its points.
    """
    fix_struct = "struct(recorded_at, latitude, longitude)"
    trips = checkpoint(
        trip_points.groupBy(
            *_TRIP_KEY, *_ROUTE_KEY, F.expr("location_id AS reached")
        ).agg(
            *exprs(
                "count(*) AS points",
                "any(is_arrival) AS has_arrived",
                f"coalesce(min(at_the_scale), min({fix_struct})) AS start",
                *(f"avg({axis}) AS middle_{axis}" for axis in POSITION_COLUMNS),
            )
        )
    )
    gates = trips.groupBy("plant").agg(
        *exprs(
            *(
                f"percentile_approx(start.{axis}, 0.5) AS {alias}"
                for axis, alias in zip(POSITION_COLUMNS, _GATE_COORDS)
            )
        ),
    )
    route_counts = trips.groupBy(*_ROUTE_KEY).agg(F.expr("count(*) AS customer_trips"))
    site_sort_key = F.when(F.expr("location_id = reached"), -1.0).otherwise(
        distance_km(POSITION_COLUMNS, ("middle_latitude", "middle_longitude"))
    )
    destinations = (
        skew_aware_join(trips, sites, ["customer_no"], fans_out=True)
        .groupBy(*_TRIP_KEY)
        .agg(F.min(F.struct(site_sort_key, *POSITION_COLUMNS)).alias("site"))
    )
    enriched_trips = skew_aware_join(
        skew_aware_join(trips, gates, ["plant"]),
        route_counts,
        _ROUTE_KEY,
        keys_from=trips,
    )
    return enriched_trips.join(destinations, _TRIP_KEY, "left").select(
        *_TRIP_KEY,
        *_ROUTE_KEY,
        "points",
        "has_arrived",
        "customer_trips",
        *_GATE_COORDS,
        "site",
    )


def _find_off_route_points(
    trip_points: DataFrame, direct_lines: Measured, rules: RouteRules
) -> DataFrame:
    """Return points neither on inferred roads nor near the direct line, with `detour_km`."""
    covered_tiles = checkpoint(_get_covered_tiles(trip_points))
    candidates = trip_points.where("NOT is_arrival").selectExpr(
        *_TRIP_KEY,
        *_ROUTE_KEY,
        *POSITION_COLUMNS,
        *(
            f"shiftright({cell}, 3) AS {tile}"
            for cell, tile in zip(_CELL_KEY, _TILE_KEY)
        ),
        "int((cell_y & 7) * 8 + (cell_x & 7)) AS place",
    )
    for group_keys, min_share in (
        (["plant"], rules.plant_share),
        (_ROUTE_KEY, rules.customer_share),
    ):
        roads = _infer_road_cells(
            covered_tiles, direct_lines.rows, group_keys, min_share, rules.min_trips
        )
        candidates = (
            skew_aware_join(candidates, roads, [*group_keys, *_TILE_KEY], "left")
            .where("road IS NULL OR getbit(road, place) = 0")
            .drop("road")
        )
    endpoints = direct_lines.select(*_TRIP_KEY, "customer_trips", *_GATE_COORDS, "site")
    tolerance_km = (
        f"if(customer_trips > {rules.min_trips}, 0, {rules.first_visit_slack} * direct)"
    )
    return (
        _with_detour(
            skew_aware_join(
                checkpoint(candidates.select(*_TRIP_KEY, *POSITION_COLUMNS)),
                endpoints,
                _TRIP_KEY,
            )
        )
        .where(
            f"site IS NULL OR detour_km > greatest({rules.corridor_km}, {tolerance_km})"
        )
        .select(*_TRIP_KEY, *POSITION_COLUMNS, "detour_km")
    )


def _get_covered_tiles(trip_points: DataFrame) -> DataFrame:
    """Return the route key and a `cells` bitmask of visited or adjacent cells per trip and tile."""
    point_tiles = trip_points
    for cell, tile in zip(_CELL_KEY, _TILE_KEY):
        tile_range = f"sequence(shiftright({cell} - 1, 3), shiftright({cell} + 1, 3))"
        point_tiles = point_tiles.selectExpr("*", f"explode({tile_range}) AS {tile}")
    y, x = (f"int({cell} - 8 * {tile})" for cell, tile in zip(_CELL_KEY, _TILE_KEY))
    row_mask = f"shiftright(shiftleft(7L, {x} + 1), 2) & 255"
    neighbourhood_mask = " | ".join(
        f"if({row} BETWEEN 0 AND 7, shiftleft({row_mask}, 8 * ({row})), 0L)"
        for row in (f"{y} - 1", y, f"{y} + 1")
    )
    # Co-locate each tile's rows so that fewer partial aggregates (64 counts each) are shuffled.
    return (
        point_tiles.groupBy(*_TRIP_KEY, *_ROUTE_KEY, *_TILE_KEY)
        .agg(F.expr(f"bit_or({neighbourhood_mask}) AS cells"))
        .drop(*_TRIP_KEY)
        .hint("rebalance", *_ROUTE_KEY, *_TILE_KEY)
    )


def _infer_road_cells(
    covered_tiles: DataFrame,
    trips: DataFrame,
    group_keys: list[str],
    min_share: float,
    min_trips: int,
) -> DataFrame:
    """Return a `road` bitmask of the cells covered by enough trips, per group and tile."""
    trip_counts = (
        trips.groupBy(*group_keys)
        .agg(F.expr("count(*) AS trips"))
        .where(f"trips > {min_trips}")
    )
    cell_count_exprs = (
        f"sum(getbit(cells, {bit})) AS passes_{bit}" for bit in range(64)
    )
    pass_counts = covered_tiles.groupBy(*group_keys, *_TILE_KEY).agg(
        *exprs("count(*) AS passes", *cell_count_exprs)
    )
    # A trip always covers its own points, so exclude it from both the pass and trip counts.
    threshold = (
        f"bigint(ceil(greatest({min_trips}, {min_share} * (trips - 1)))) AS others"
    )
    road_bits = ", ".join(
        f"if(passes_{bit} > others, shiftleft(1L, {bit}), 0L)" for bit in range(64)
    )
    return (
        skew_aware_join(
            pass_counts.where(f"passes > {min_trips}"),
            trip_counts.selectExpr(*group_keys, threshold),
            group_keys,
        )
        .selectExpr(
            *group_keys,
            *_TILE_KEY,
            f"reduce(array({road_bits}), 0L, (a, b) -> a | b) AS road",
        )
        .where("road <> 0")
    )


def _with_detour(points: DataFrame) -> DataFrame:
    """Add the direct line's length (`direct`) and each point's distance from it (`detour_km`)."""
    cross_track_km = f"abs({EARTH_RADIUS_KM} * asin(sin(from_gate / {EARTH_RADIUS_KM}) * sin(angle)))"
    projects_onto_segment = "from_gate * cos(angle) BETWEEN 0 AND direct"
    return points.withColumns(
        {
            "direct": distance_km(_GATE_COORDS, _SITE_COORDS),
            "from_gate": distance_km(_GATE_COORDS, POSITION_COLUMNS),
            "to_site": distance_km(POSITION_COLUMNS, _SITE_COORDS),
            "angle": bearing(_GATE_COORDS, POSITION_COLUMNS)
            - bearing(_GATE_COORDS, _SITE_COORDS),
        }
    ).selectExpr(
        "*",
        f"if({projects_onto_segment}, {cross_track_km}, nvl2(site, least(from_gate, to_site), NULL)) AS detour_km",
    )


def _summarise_detours(off_route_points: DataFrame, locations: DataFrame) -> DataFrame:
    service_stops = filter_valid_locations(locations).where(
        "location_kind IN ('fuel', 'parking')"
    )
    trips_with_service_stop = (
        points_in_circles(
            off_route_points,
            service_stops.select(*POSITION_COLUMNS, "radius_m").distinct(),
        )
        .selectExpr(*_TRIP_KEY, "true AS via_service_stop")
        .distinct()
    )
    return (
        off_route_points.groupBy(*_TRIP_KEY)
        .agg(*exprs("count(*) AS off_route_points", "max(detour_km) AS detour_km"))
        .join(trips_with_service_stop, _TRIP_KEY, "left")
    )
