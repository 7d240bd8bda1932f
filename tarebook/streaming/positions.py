"""Streaming jobs that maintain trips and departure tracking from truck GPS points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_non_empty
from tarebook.functions.times import period_start
from tarebook.ingest.merging import Batch
from tarebook.operators.intervals import count_events_within
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import departures
from tarebook.operators.sizing import Measured, checkpoint, measure
from tarebook.sources.store import Commit, Store, Table
from tarebook.streaming.runner import LiveJob
from tarebook.tracking.tracks import (
    MAX_GAP_INTERVAL,
    MAX_GAP_SECONDS,
    filter_valid_points,
)

POINTS = Table("points", "recorded_at", "date(recorded_at)", sort_by=("point_id",))
TRIPS = Table("trips", "ended_at", "date(ended_at)")
TRACKED_DEPARTURES = Table(
    "tracked_departures", "weighout_datetime", "date(weighout_datetime)"
)

_POINT_COLUMNS = ("point_id", "truck_number", "recorded_at")
_DEPARTURE_COLUMNS = ("shipment_no", "truck_number", "weighout_datetime")
_TRACKING_INTERVAL = "INTERVAL 1 HOUR"


def truck_trips(points: DataFrame, store: Store) -> LiveJob:
    """Build a job that sessionizes points into trips. A late point can merge two stored trips."""
    return LiveJob(
        filter_valid_points(points).select(*_POINT_COLUMNS, "speed_kmh"),
        store,
        _extend_trips,
    )


def departure_tracking(changes: DataFrame, points: DataFrame, store: Store) -> LiveJob:
    """Build a job that counts a truck's GPS points in the hour after each reported departure.

    Both inputs are stored in daily partitions, so arrival order and lateness do not matter.
    """
    departures_df = departures(
        changes.where("NOT deleted").where(all_non_empty("shipment_no", "truck_number"))
    )
    events_df = departures_df.select(*_DEPARTURE_COLUMNS).unionByName(
        filter_valid_points(points).select(*_POINT_COLUMNS), allowMissingColumns=True
    )
    return LiveJob(events_df, store, _match_departures)


def _extend_trips(points: DataFrame, commit: Commit) -> None:
    """Deduplicate a batch's points and merge them with stored trips within the maximum gap."""
    store = commit.store
    # A redelivered point is an exact duplicate, so the original is in the same daily partition.
    batch = Batch.of(points, "point_id", days=POINTS.partitions())
    stored_points_df = batch.matching(
        store.read(POINTS, batch.facts["days"], like=batch.rows)
    )
    deduplicated_batch = Batch.of(
        batch.rows.distinct().join(stored_points_df, "point_id", "anti"),
        "truck_number",
        first_day=F.expr(f"string(date(min(recorded_at) - {MAX_GAP_INTERVAL}))"),
    )
    commit.append(POINTS, deduplicated_batch.rows)

    segments_df = _build_trip_segments(deduplicated_batch.rows)
    first_day = deduplicated_batch.facts["first_day"]
    stored_trips_df = store.read(
        TRIPS, lambda day: bool(first_day) and day >= first_day, like=segments_df
    )
    candidates_df = deduplicated_batch.matching(stored_trips_df).withColumn(
        "is_new", F.lit(False)
    )
    trips = measure(
        _merge_trip_segments(
            candidates_df.unionByName(segments_df.withColumn("is_new", F.lit(True)))
        ),
        touched=F.expr("array_distinct(flatten(collect_set(if(is_new, days, NULL))))"),
    )
    affected_days = trips.facts["touched"]
    updated_df = trips.rows.where(TRIPS.partition().isin(affected_days)).select(
        *segments_df.columns
    )
    unchanged_df = deduplicated_batch.others(
        store.read(TRIPS, affected_days, like=segments_df)
    )
    commit.replace(TRIPS, updated_df.unionByName(unchanged_df), affected_days)


def _build_trip_segments(points: DataFrame) -> DataFrame:
    """Pre-aggregate points into tumbling windows as long as the maximum gap.

    A truck's points within one such window always belong to the same trip.
    """
    period = period_start("recorded_at", MAX_GAP_SECONDS).alias("period")
    return (
        points.groupBy("truck_number", period)
        .agg(
            *exprs(
                "min(recorded_at) AS started_at",
                "max(recorded_at) AS ended_at",
                "count(*) AS points",
                "max(nanvl(speed_kmh, NULL)) AS max_speed_kmh",
            )
        )
        .drop("period")
    )


def _merge_trip_segments(segments_df: DataFrame) -> DataFrame:
    """Merge segments separated by no more than the maximum gap.

    A truck has at most 96 segments per day, regardless of how many points it sends.
    """
    window_spec = "PARTITION BY truck_number ORDER BY started_at, ended_at"
    previous_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        segments_df.selectExpr(
            "*",
            f"started_at > {previous_max_end} + {MAX_GAP_INTERVAL} AS follows_silence",
        )
        .selectExpr("*", f"count_if(follows_silence) OVER ({window_spec}) AS trip")
        .groupBy("truck_number", "trip")
        .agg(
            *exprs(
                "min(started_at) AS started_at",
                "max(ended_at) AS ended_at",
                "sum(points) AS points",
                "max(max_speed_kmh) AS max_speed_kmh",
                "bool_or(is_new) AS is_new",
            ),
            F.array_sort(TRIPS.partitions()).alias("days"),
        )
    )


def _match_departures(rows: DataFrame, commit: Commit) -> None:
    """Recompute point counts for each truck's departures in the time range the batch can affect."""
    batch_df = checkpoint(rows)
    new_points_df = batch_df.where("point_id IS NOT NULL").select(*_POINT_COLUMNS)
    new_departures_df = batch_df.where("point_id IS NULL").select(*_DEPARTURE_COLUMNS)
    time_ranges = _affected_spans(batch_df)
    affected_days = time_ranges.facts["days"]
    join_keys = ["truck_number"]

    is_affected = "(weighout_datetime BETWEEN earliest AND latest) IS TRUE"
    stored_departures_df = commit.store.read(
        TRACKED_DEPARTURES, affected_days, like=new_departures_df
    )
    joined_df = skew_aware_join(stored_departures_df, time_ranges, join_keys, "left")
    stored_points_df = commit.store.read(
        POINTS, [*affected_days, *time_ranges.facts["next_days"]], like=new_points_df
    )
    points_in_range_df = skew_aware_join(
        stored_points_df, time_ranges, join_keys
    ).where(f"recorded_at BETWEEN earliest AND latest + {_TRACKING_INTERVAL}")
    updated_df = count_events_within(
        joined_df.where(is_affected)
        .select(*_DEPARTURE_COLUMNS)
        .union(new_departures_df)
        .distinct(),
        points_in_range_df.select(*_POINT_COLUMNS).union(new_points_df).distinct(),
        join_keys,
        ("weighout_datetime", f"weighout_datetime + {_TRACKING_INTERVAL}"),
        "recorded_at",
        include_end=True,
    ).toDF(*_DEPARTURE_COLUMNS, "points", "first_point_at", "last_point_at")
    unchanged_df = joined_df.where(f"NOT ({is_affected})").select(
        *stored_departures_df.columns
    )
    commit.append(POINTS, new_points_df)
    commit.replace(
        TRACKED_DEPARTURES,
        updated_df.unionByName(unchanged_df, allowMissingColumns=True),
        affected_days,
    )


def _affected_spans(batch_df: DataFrame) -> Measured:
    """Return each truck's `earliest` and `latest` weigh-out times that the batch can affect.

    In the result's `facts`, `days` lists the partitions of the affected departures and
    `next_days` lists the day after each.
    """
    timestamps_expr = (
        f"array(weighout_datetime, recorded_at, recorded_at - {_TRACKING_INTERVAL})"
    )
    days_expr = "array_distinct(flatten(collect_set(days)))"
    time_ranges_df = (
        batch_df.selectExpr("truck_number", f"explode({timestamps_expr}) AS time")
        .groupBy("truck_number")
        .agg(
            *exprs("min(time) AS earliest", "max(time) AS latest"),
            F.expr("sort_array(collect_set(date(time))) AS days"),
        )
    )
    return measure(
        time_ranges_df,
        days=F.expr(f"transform({days_expr}, day -> string(day))"),
        next_days=F.expr(f"transform({days_expr}, day -> string(day + 1))"),
    ).select("truck_number", "earliest", "latest")
