"""Output, idle time and accuracy of the loading lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs, all_not_null
from tarebook.functions.numbers import safe_divide, sum_quantity
from tarebook.functions.times import SECONDS_PER_HOUR, period_start, seconds_between
from tarebook.operators.cohorts import filter_division
from tarebook.operators.intervals import count_events_within
from tarebook.operators.lifecycle import departures
from tarebook.operators.quantiles import cumulative_histogram, median
from tarebook.operators.sizing import checkpoint
from tarebook.operators.totals import grouped
from tarebook.schema import BAGGED


def packer_shift_output(
    shipments: DataFrame, shift_hours: int = 8, first_shift_hour: int = 6
) -> DataFrame:
    """Aggregate departures by packer and shift, with each packer's rank and share of plant output.

    Window functions run after aggregation, so each window has only one row per loading line.
    """
    shift_start = period_start(
        "weighout_datetime",
        shift_hours * SECONDS_PER_HOUR,
        first_shift_hour * SECONDS_PER_HOUR,
    )
    loads = departures(shipments).withColumn("shift_start", shift_start)
    shift_window = "PARTITION BY plant, shift_start"
    return (
        grouped(loads, "plant", "shift_start", "packer_id")
        .agg(F.expr("count(*) AS trucks"), sum_quantity("planned_qty").alias("qty"))
        .withColumn("qty_share", safe_divide("qty", f"sum(qty) OVER ({shift_window})"))
        .withColumn(
            "packer_rank", F.expr(f"rank() OVER ({shift_window} ORDER BY qty DESC)")
        )
    )


def packer_idle_gaps(
    shipments: DataFrame, idle_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find packer idle gaps longer than `idle_seconds` and count plant departures during each.

    A qualifying gap cannot fit within a time bucket of `idle_seconds`, so only each packer's
    first and last departure per bucket are kept before sorting.
    """
    departure_events = checkpoint(
        departures(shipments)
        .where(all_not_null("plant"))
        .select("plant", "packerid", "weighout_datetime")
    )
    bucketed_events = departure_events.withColumn(
        "period", period_start("weighout_datetime", idle_seconds)
    )
    gaps = (
        grouped(bucketed_events, "plant", "packer_id", "period")
        .agg(
            *exprs(
                "min(weighout_datetime) AS earliest", "max(weighout_datetime) AS latest"
            )
        )
        .selectExpr(
            "plant",
            "packer_id",
            "lag(latest) OVER (PARTITION BY plant, packer_id ORDER BY period) AS idle_from",
            "earliest AS idle_to",
        )
        .withColumn("idle_seconds", seconds_between("idle_from", "idle_to"))
        .where(f"idle_seconds > {idle_seconds}")
    )
    gaps_with_counts = count_events_within(
        gaps,
        departure_events,
        ["plant"],
        ("idle_from", "idle_to"),
        "weighout_datetime",
        include_end=False,
    )
    return gaps_with_counts.selectExpr(*gaps.columns, "events AS plant_departures")


def loading_accuracy(shipments: DataFrame, tolerance_percent: int = 1) -> DataFrame:
    """Compare net weight with planned quantity for each packer's bagged loads."""
    group_keys = ["plant", "packer_id"]
    loads = (
        departures(filter_division(shipments, BAGGED))
        .withColumnRenamed("packerid", "packer_id")
        .where(all_not_null(*group_keys))
        .where("planned_qty > 0 AND net_weight > 0")
        .withColumn("ratio", safe_divide("net_weight", "planned_qty"))
    )
    histogram_aggs = exprs(
        f"count_if(net_weight * 100 > planned_qty * {100 + tolerance_percent}) AS overloads",
        f"count_if(net_weight * 100 < planned_qty * {100 - tolerance_percent}) AS underloads",
        "sum(net_weight - planned_qty) AS excess",
    )
    return (
        cumulative_histogram(loads, group_keys, "ratio", *histogram_aggs)
        .groupBy(*group_keys)
        .agg(
            F.expr("max(n) AS loads"),
            median("ratio").alias("median_ratio"),
            *exprs("sum(overloads) AS overloads", "sum(underloads) AS underloads"),
            sum_quantity("excess").alias("excess_qty"),
        )
    )
