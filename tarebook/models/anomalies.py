"""Rank departures by anomaly score to identify candidates for fraud review.

Each signal is converted to a z-score using its peer group's median and interquartile range, which
are robust to outliers. Its surprisal is computed under a heavy-tailed distribution, so several
unusual signals together outrank a single moderate outlier. A departure's score is the sum of its
surprisals.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import all_non_empty
from tarebook.functions.times import seconds_between
from tarebook.models.predictions import LOAD_SIZE_BUCKET
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.lifecycle import departures
from tarebook.operators.ordering import group_sum, in_order, row_number
from tarebook.operators.sizing import checkpoint, measure_parts


class Signal(NamedTuple):
    """SQL expressions for a measurement and its peer group key, plus a floor on the spread."""

    value: str
    peers: str
    min_spread: float


SIGNALS = {
    "tare": Signal("double(weighin)", "nullif(truck_number, '')", 0.15),
    "fill": Signal(
        "double(net_weight) / if(planned_qty > 0, planned_qty, NULL)",
        "concat(division, '/', material_no)",
        0.005,
    ),
    "balance": Signal("double(net_weight - (weighout - weighin))", "''", 0.05),
    "stay": Signal(
        "asinh(stay_seconds / 60)",
        f"concat_ws('/', plant, division, {LOAD_SIZE_BUCKET})",
        0.1,
    ),
    "wait": Signal("asinh(wait_seconds / 60)", "concat_ws('/', plant, division)", 0.1),
}

_ID_COLUMNS = (
    "shipment_no",
    "plant",
    "truck_number",
    "driver_code",
    "weighout_datetime",
)
_TRUCK_DRIVER_KEY = ("truck_number", "driver_code")
_MIN_PEERS = 5
_DEGREES_OF_FREEDOM = 4
_IQR_PER_STDDEV = 1.349


def weighing_anomaly_scores(shipments: DataFrame) -> DataFrame:
    """Return one row per departure with its `score`, 1-based `anomaly_rank` and `main_reason`.

    `<signal>_z` is the signal's robust z-score within its peer group, or null if the value is
    missing or the group is too small. `driver_share` is the driver's fraction of the truck's loads.
    """
    loads = checkpoint(
        departures(shipments)
        .withColumn(
            "stay_seconds", seconds_between("weighin_datetime", "weighout_datetime")
        )
        .withColumn(
            "wait_seconds", seconds_between("planning_datetime", "weighin_datetime")
        )
        .selectExpr(
            *_ID_COLUMNS,
            *(f"{signal.value} AS {name}" for name, signal in SIGNALS.items()),
            *(f"{signal.peers} AS {name}_peers" for name, signal in SIGNALS.items()),
        )
    )
    shares = _driver_shares(loads)
    features = skew_aware_join(
        _with_robust_z_scores(loads), shares, _TRUCK_DRIVER_KEY, "left", keys_from=loads
    )
    surprisals = {name: _surprisal_sql(f"{name}_z") for name in SIGNALS} | {
        "driver": "-ln(driver_share)"
    }
    reason_structs = ", ".join(
        f"struct({sql} AS surprise, '{name}' AS reason)"
        for name, sql in surprisals.items()
    )
    scored = features.selectExpr(
        *_ID_COLUMNS,
        *(f"{name}_z" for name in SIGNALS),
        "driver_share",
        f"greatest({reason_structs}).reason AS main_reason",
        " + ".join(f"coalesce({sql}, 0)" for sql in surprisals.values()) + " AS score",
    )
    return in_order(scored, [], ["-score", *_ID_COLUMNS], anomaly_rank=row_number())


def _surprisal_sql(z_score: str) -> str:
    """Build SQL for a z-score's surprisal under Student's t, in nats, relative to the centre."""
    weight = (_DEGREES_OF_FREEDOM + 1) / 2
    return f"{weight}D * log1p({z_score} * {z_score} / {_DEGREES_OF_FREEDOM})"


def _with_robust_z_scores(loads: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{name}', {name}_peers, {name}" for name in SIGNALS)
    peer_stats = (
        loads.selectExpr(
            f"stack({len(SIGNALS)}, {stack_args}) AS (signal, peers, value)"
        )
        .where("peers IS NOT NULL AND value IS NOT NULL")
        .groupBy("signal", "peers")
        .agg(
            F.expr("count(*) AS members"),
            F.expr(
                "percentile_approx(value, array(0.25, 0.5, 0.75), 1000) AS quartiles"
            ),
        )
        .where(f"members >= {_MIN_PEERS}")
        .selectExpr(
            "signal",
            "peers",
            "quartiles[1] AS centre",
            f"(quartiles[2] - quartiles[0]) / {_IQR_PER_STDDEV} AS spread",
        )
    )
    # Only the per-truck statistics grow with the data. Size each signal's statistics separately
    # so that they do not force a shuffle in the other joins.
    stats_by_signal = measure_parts(peer_stats, "signal", SIGNALS)
    result = loads
    for name, signal in SIGNALS.items():
        peer_key = f"{name}_peers"
        stats = stats_by_signal[name].select("centre", "spread", **{peer_key: "peers"})
        result = skew_aware_join(
            result, stats, [peer_key], "left", keys_from=loads
        ).selectExpr(
            f"* EXCEPT ({name}, {peer_key}, centre, spread)",
            f"({name} - centre) / greatest(spread, {signal.min_spread}) AS {name}_z",
        )
    return result


def _driver_shares(loads: DataFrame) -> DataFrame:
    pair_counts = (
        loads.where(all_non_empty(*_TRUCK_DRIVER_KEY))
        .groupBy(*_TRUCK_DRIVER_KEY)
        .count()
    )
    with_totals = in_order(
        pair_counts, ["truck_number"], ["driver_code"], loads=group_sum("count")
    )
    return with_totals.selectExpr(*_TRUCK_DRIVER_KEY, "count / loads AS driver_share")
