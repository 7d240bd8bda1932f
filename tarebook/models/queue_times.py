"""Time-to-weigh-in predictions for waiting trucks."""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import all_not_null
from tarebook.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    clock,
    may_fall_between,
    seconds_between,
)
from tarebook.models.effects import EffectsModel
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.operators.ordering import in_order, running_sum
from tarebook.operators.sizing import checkpoint
from tarebook.settings import ReportRun

THROUGHPUT_WINDOW_HOURS = 3

# Long-overdue trucks rarely arrive soon, and they lengthen the queue without delaying it.
# Queue position divided by recent throughput is therefore a feature, not a direct time estimate.
TIME_TO_WEIGH_IN_MODEL = EffectsModel(
    traits={
        "waited": "floor(2 * log2(1 + waited_seconds / 600))",
        "backlog": "floor(2 * log2(queue_place / (recent_weighins + 1)))",
        "plant": "plant",
    },
    target="ln(actual_seconds)",
    prior=(math.log(SECONDS_PER_HOUR),),
    shrinkage=10.0,
)


def waiting_truck_eta(
    shipments: DataFrame,
    run: ReportRun,
    model_path: str,
    days: int = 9,
    training_days: int = 42,
) -> DataFrame:
    """Predict `eta_seconds` for trucks waiting at the run's time of day on its last `days` days.

    The ETA assumes that the truck arrives. The model is trained on earlier queue snapshots, whose
    outcomes are all known by the time of the first prediction. `actual_seconds` is the observed
    time to weigh-in, or null if the truck was not weighed in within a day.
    """
    scoring_start = run.as_of - timedelta(days=days - 1)
    training_start = scoring_start - timedelta(days=training_days)
    snapshots_df = checkpoint(
        replay_queues(shipments, training_start, run.as_of, run.history)
    )
    training_df = snapshots_df.where(
        f"as_of < {clock(scoring_start)} AND actual_seconds IS NOT NULL"
    )
    TIME_TO_WEIGH_IN_MODEL.train(training_df, model_path)
    scored_df = TIME_TO_WEIGH_IN_MODEL.score(
        snapshots_df.where(f"as_of >= {clock(scoring_start)}"), model_path
    )
    return scored_df.selectExpr(
        "* EXCEPT (waited_seconds, estimate)", "exp(estimate) AS eta_seconds"
    )


def replay_queues(
    shipments: DataFrame, start: datetime, end: datetime, lookback_days: int
) -> DataFrame:
    """Build daily snapshots of each plant's queue and recent throughput from `start` to `end`.

    Trucks planned for the same second share a `queue_place`.
    """
    with_plant_df = shipments.where(all_not_null("plant"))
    queue_keys = ["as_of", "plant"]
    in_range = f"as_of BETWEEN {clock(start)} AND {clock(end)}"

    def explode_snapshots(event: str, window_days: int) -> DataFrame:
        """Repeat each row for every `as_of` from its `event` time up to `window_days` days later."""
        date_filter = may_fall_between(
            f"{event}_date", start.date() - timedelta(window_days), end.date()
        )
        offset_sql = f"datediff({event}_datetime, {clock(start)})"
        return (
            filter_well_formed(with_plant_df.where(date_filter))
            .selectExpr(
                "*",
                f"explode(sequence({offset_sql}, {offset_sql} + {window_days})) AS day",
            )
            .selectExpr("*", f"{clock(start)} + make_dt_interval(day) AS as_of")
            .where(f"{in_range} AND {event}_datetime <= as_of")
        )

    seconds_to_weighin = seconds_between("as_of", "weighin_datetime")
    waiting_df = checkpoint(
        explode_snapshots("planning", lookback_days)
        .where("weighin_datetime IS NULL OR weighin_datetime > as_of")
        .select(
            *queue_keys,
            "shipment_no",
            "truck_number",
            "planning_datetime",
            seconds_between("planning_datetime", "as_of").alias("waited_seconds"),
            F.when(seconds_to_weighin <= SECONDS_PER_DAY, seconds_to_weighin).alias(
                "actual_seconds"
            ),
        )
    )
    position_keys = [*queue_keys, "planning_datetime"]
    positions_df = in_order(
        waiting_df.groupBy(*position_keys).count(),
        queue_keys,
        ["planning_datetime"],
        so_far=running_sum("count"),
    ).selectExpr(*position_keys, "so_far - count + 1 AS queue_place")
    throughput_df = (
        explode_snapshots("weighin", 1)
        .where(f"weighin_datetime > as_of - INTERVAL {THROUGHPUT_WINDOW_HOURS} HOURS")
        .groupBy(*queue_keys)
        .count()
    )
    return skew_aware_join(
        skew_aware_join(waiting_df, positions_df, position_keys),
        throughput_df,
        queue_keys,
        "left",
        keys_from=waiting_df,
    ).selectExpr(
        *queue_keys,
        "shipment_no",
        "truck_number",
        "planning_datetime",
        "queue_place",
        "coalesce(count, 0) AS recent_weighins",
        "waited_seconds",
        "actual_seconds",
    )
