"""Yard analytics: gate queues, occupancy and turnaround times."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_not_null
from tarebook.functions.numbers import sum_quantity
from tarebook.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    clock,
    period_start,
    seconds_between,
    week_start,
)
from tarebook.operators.cohorts import filter_waiting, filter_recent
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.operators.ordering import in_order, running_sum
from tarebook.operators.quantiles import cumulative_histogram, percentile
from tarebook.operators.sizing import checkpoint, measure
from tarebook.operators.totals import grouped
from tarebook.schema import QUANTITY_SUM_TYPE
from tarebook.session import rows_per_task, shuffle_partitions
from tarebook.settings import ReportRun

_DAILY_QUEUE_KEYS = ("plant", "division", "queue_date")
_POSITION_ORDER_COLUMNS = {
    "planned_place": "planning_datetime",
    "served_place": "weighin_datetime",
}


def waiting_queue(shipments: DataFrame, run: ReportRun) -> DataFrame:
    """Return each waiting truck with its position in the queue for its plant and material.

    Trucks planned for the same second are tied, so positions are computed per timestamp.
    """
    queue_keys = ["plant", "material"]
    waiting_trucks = checkpoint(
        filter_waiting(filter_recent(shipments, run))
        .where(all_not_null("plant", "material_description"))
        .selectExpr(
            "plant",
            "material_description AS material",
            "shipment_no",
            "truck_number",
            "planning_datetime",
            "planned_qty",
            "struct(planning_datetime IS NULL AS is_unplanned, planning_datetime) AS turn",
        )
    )
    timestamp_totals = waiting_trucks.groupBy(*queue_keys, "turn").agg(
        F.expr("count(*) AS trucks"), sum_quantity("planned_qty").alias("qty")
    )
    positions = in_order(
        timestamp_totals,
        queue_keys,
        ["turn"],
        trucks_so_far=running_sum("trucks"),
        qty_so_far=running_sum("qty"),
    ).selectExpr(
        *queue_keys,
        "turn",
        "trucks_so_far - trucks + 1 AS queue_place",
        f"CAST(qty_so_far - qty AS {QUANTITY_SUM_TYPE}) AS qty_ahead",
    )
    ranked_trucks = skew_aware_join(
        waiting_trucks, positions, [*queue_keys, "turn"]
    ).drop("turn")
    wait_seconds = seconds_between("planning_datetime", clock(run.as_of))
    return ranked_trucks.withColumn("waited_seconds", wait_seconds)


def queue_overtaking(shipments: DataFrame) -> DataFrame:
    """Compare each truck's planned and actual queue positions per plant, division and planning day.

    For queues that fit in one task, both ranks are computed with a single shuffle.
    """
    spark = shipments.sparkSession
    trucks = checkpoint(
        filter_well_formed(shipments)
        .where(all_not_null("plant", "division"))
        .where("weighin_datetime >= planning_datetime")
        .withColumn("queue_date", F.expr("date(planning_datetime)"))
        .select(
            *_DAILY_QUEUE_KEYS,
            "shipment_no",
            "dispatcher",
            *_POSITION_ORDER_COLUMNS.values(),
        )
    )
    queue_sizes = measure(
        trucks.groupBy(*_DAILY_QUEUE_KEYS).count(),
        trucks=F.expr("coalesce(sum(count), 0)"),
    )
    skewed_keys = measure(
        queue_sizes.rows.where(f"count > {rows_per_task(spark)}").select(
            *_DAILY_QUEUE_KEYS
        )
    )
    # Each task buffers its rows once per sort order.
    buffered_row_count = len(_POSITION_ORDER_COLUMNS) * queue_sizes.facts["trucks"]
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(buffered_row_count / rows_per_task(spark))
    )
    ranked_regular = _add_positions_by_rank(
        skew_aware_join(trucks, skewed_keys, _DAILY_QUEUE_KEYS, "anti"), num_partitions
    )
    ranked_skewed = _add_positions_by_count(
        skew_aware_join(trucks, skewed_keys, _DAILY_QUEUE_KEYS, "semi")
    )
    return ranked_regular.unionByName(ranked_skewed).select(
        *_DAILY_QUEUE_KEYS,
        "shipment_no",
        "dispatcher",
        *_POSITION_ORDER_COLUMNS,
        F.expr("served_place - planned_place AS places_lost"),
        seconds_between("planning_datetime", "weighin_datetime").alias("wait_seconds"),
    )


def _add_positions_by_rank(trucks: DataFrame, num_partitions: int) -> DataFrame:
    """Add queue positions using window ranks, with each queue in a single partition."""
    rank_template = f"bigint(rank() OVER (PARTITION BY {', '.join(_DAILY_QUEUE_KEYS)} ORDER BY {{}}))"
    return trucks.repartition(num_partitions, *_DAILY_QUEUE_KEYS).withColumns(
        {
            position_col: F.expr(rank_template.format(time_col))
            for position_col, time_col in _POSITION_ORDER_COLUMNS.items()
        }
    )


def _add_positions_by_count(trucks: DataFrame) -> DataFrame:
    """Add positions for queues of any size using cumulative truck counts per timestamp."""
    stack_args = ", ".join(
        f"'{position_col}', {time_col}"
        for position_col, time_col in _POSITION_ORDER_COLUMNS.items()
    )
    events = trucks.selectExpr(
        *_DAILY_QUEUE_KEYS, f"stack(2, {stack_args}) AS (ordering, time)"
    )
    positions = measure(
        in_order(
            events.groupBy(*_DAILY_QUEUE_KEYS, "ordering", "time").count(),
            [*_DAILY_QUEUE_KEYS, "ordering"],
            ["time"],
            so_far=running_sum("count"),
        ).selectExpr(
            *_DAILY_QUEUE_KEYS, "ordering", "time", "so_far - count + 1 AS place"
        )
    )
    for position_col, time_col in _POSITION_ORDER_COLUMNS.items():
        ranks = positions.where(f"ordering = '{position_col}'")
        aliases = {time_col: "time", position_col: "place"}
        trucks = skew_aware_join(
            trucks,
            ranks.select(*_DAILY_QUEUE_KEYS, **aliases),
            [*_DAILY_QUEUE_KEYS, time_col],
        )
    return trucks


def trucks_on_site(shipments: DataFrame, run: ReportRun) -> DataFrame:
    """Summarise trucks weighed in but not yet out at the report time, per plant and material."""
    as_of = clock(run.as_of)
    on_site = filter_recent(shipments, run).where(
        f"weighin_datetime <= {as_of} AND (weighout_datetime IS NULL OR weighout_datetime > {as_of})"
    )
    return grouped(on_site, "plant", "material").agg(
        F.expr("count(*) AS trucks"),
        F.expr(
            f"count_if(date(weighin_datetime) < DATE '{run.day}') AS trucks_from_earlier_days"
        ),
        sum_quantity("planned_qty").alias("planned_qty"),
        seconds_between("min(weighin_datetime)", as_of).alias("longest_stay_seconds"),
    )


def hourly_status_timeline(shipments: DataFrame) -> DataFrame:
    """Return status transition counts and the closing backlog per plant and hour.

    Shipments with out-of-order timestamps are excluded so the backlog cannot go negative.
    Running sums use hourly aggregates, so window size is bounded by the hours in the date range.
    """
    is_chronological = """
        planning_datetime IS NOT NULL
        AND (weighin_datetime IS NULL OR weighin_datetime >= planning_datetime)
        AND (weighout_datetime IS NULL OR weighout_datetime >= weighin_datetime)"""
    unpivot_expr = """
        stack(3, 'planned', planning_datetime, planned_qty,
                 'weighed_in', weighin_datetime, -planned_qty,
                 'departed', weighout_datetime, NULL) AS (step, time, queued)"""
    statuses = ("planned", "weighed_in", "departed")
    running_window = "OVER (PARTITION BY plant ORDER BY hour_start)"
    return (
        filter_well_formed(shipments)
        .where(f"plant IS NOT NULL AND {is_chronological}")
        .selectExpr("plant", unpivot_expr)
        .where("time IS NOT NULL")
        .groupBy("plant", period_start("time", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            *exprs(
                *(f"count_if(step = '{status}') AS {status}" for status in statuses)
            ),
            sum_quantity("queued").alias("queued"),
        )
        .selectExpr(
            "plant",
            "hour_start",
            *statuses,
            f"sum(planned - weighed_in) {running_window} AS waiting_at_end",
            f"CAST(sum(queued) {running_window} AS {QUANTITY_SUM_TYPE}) AS waiting_qty_at_end",
            f"sum(weighed_in - departed) {running_window} AS on_site_at_end",
        )
    )


def yard_peak_occupancy(shipments: DataFrame) -> DataFrame:
    """Compute peak occupancy, time of peak and total truck-seconds on site per plant and day.

    A two-level sweep line keeps window partitions bounded: first over the seconds in each day,
    relative to that day's opening count, then over the days for each plant.
    """
    daily_stats = (
        filter_well_formed(shipments)
        .where("plant IS NOT NULL AND weighout_datetime > weighin_datetime")
        .selectExpr(
            "plant",
            "stack(2, weighin_datetime, 1, weighout_datetime, -1) AS (time, move)",
        )
        .groupBy("plant", "time")
        .agg(F.expr("sum(move) AS move"))
        .withColumn("yard_date", F.expr("date(time)"))
        .withColumn(
            "second", seconds_between("CAST(yard_date AS TIMESTAMP_NTZ)", "time")
        )
        .withColumn(
            "rise",
            F.expr("sum(move) OVER (PARTITION BY plant, yard_date ORDER BY time)"),
        )
        .groupBy("plant", "yard_date")
        .agg(
            *exprs(
                "sum(move) AS net_move",
                f"sum(move * ({SECONDS_PER_DAY} - second)) AS moved_seconds",
                "min(second) AS first_second",
                "max(rise) AS top_rise",
                f"max_by(second, rise * {SECONDS_PER_DAY} - second) AS top_second",
            )
        )
    )
    plant_window = "OVER (PARTITION BY plant ORDER BY yard_date)"
    # Forward-fill overnight occupancy across the days before the plant's next weighing.
    gap_days = "if(closing > 0, datediff(next_date, yard_date) - 1, 0)"
    return (
        daily_stats.selectExpr(
            "*",
            f"sum(net_move) {plant_window} AS closing",
            f"lead(yard_date) {plant_window} AS next_date",
        )
        .selectExpr("*", f"explode(sequence(0, {gap_days})) AS later")
        .selectExpr(
            "plant",
            "yard_date + later AS yard_date",
            "if(later = 0, closing - net_move, closing) AS opening",
            "later = 0 AND (top_rise > 0 OR first_second = 0) AS peaks_at_a_weighing",
            "opening + if(peaks_at_a_weighing, top_rise, 0) AS peak_trucks",
            "if(peaks_at_a_weighing, top_second, 0) AS peak_second",
            f"opening * {SECONDS_PER_DAY} + if(later = 0, moved_seconds, 0) AS truck_seconds",
        )
        .where("peak_trucks > 0")
        .selectExpr(
            "plant",
            "yard_date",
            "peak_trucks",
            "CAST(yard_date AS TIMESTAMP_NTZ) + CAST(peak_second AS INTERVAL SECOND) AS peak_at",
            "truck_seconds",
        )
    )


def turnaround_statistics(shipments: DataFrame) -> DataFrame:
    """Compute exact percentiles of wait time and time on site, by the week each phase ends."""
    group_keys = ["plant", "division", "week_start", "phase"]
    unpivot_expr = """
        stack(2, 'wait', planning_datetime, weighin_datetime,
                 'stay', weighin_datetime, weighout_datetime) AS (phase, began, ended)"""
    durations = (
        filter_well_formed(shipments)
        .where(all_not_null("plant", "division"))
        .selectExpr("plant", "division", unpivot_expr)
        .where("ended >= began")
        .withColumn("week_start", week_start("ended"))
        .withColumn("seconds", seconds_between("began", "ended"))
    )
    return (
        cumulative_histogram(durations, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            F.expr("max(n) AS trucks"),
            F.expr("sum(double(seconds) * frequency) / max(n) AS mean_seconds"),
            *(percentile("seconds", p).alias(f"p{p}_seconds") for p in (50, 90, 99)),
            F.expr("max(seconds) AS max_seconds"),
        )
    )
