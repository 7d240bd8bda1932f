"""Sort-based time range joins whose cost scales with input plus output size.

An equi-join with a range condition compares every pair of rows that share a join key, so a
single hot key, such as a busy truck or plant, makes it quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.operators.ordering import (
    next_non_null,
    in_order,
    previous_non_null,
    previous_max,
    running_sum,
)
from tarebook.operators.sizing import checkpoint

_SPANS_PER_BLOCK = 64


def join_next_event(
    df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    row_time: str,
    event_time: str,
) -> DataFrame:
    """As-of join each row to its group's first event with `event_time` strictly after `row_time`.

    The event's non-key columns are added as the struct `event`, which is null if there is no
    match. Each group must have at most one event per timestamp.
    """
    fields_sql = ", ".join(
        column for column in events_df.columns if column not in join_keys
    )
    timeline_df = df.selectExpr(
        "*", f"{row_time} AS _time", "true AS _is_row"
    ).unionByName(
        events_df.selectExpr(
            *join_keys, f"{event_time} AS _time", f"struct({fields_sql}) AS _event"
        ),
        allowMissingColumns=True,
    )
    matched_df = in_order(
        timeline_df, join_keys, ["_time", "_is_row"], event=next_non_null("_event")
    )
    return matched_df.where("_is_row").select(*df.columns, "event")


def count_events_within(
    intervals_df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    bounds: tuple[str, str],
    event_time: str,
    include_end: bool,
) -> DataFrame:
    """Count the events in each interval's group that fall after its start and before its end.

    Interval rows must be distinct. `bounds` gives their start and end as SQL expressions, and
    `include_end` makes the end inclusive. Adds the count `events`, plus `first_at` and `last_at`,
    which are null if there are no events.
    """
    start, end = bounds
    # `_turn` breaks timestamp ties: events use 0, so a bound with a higher value sorts after them.
    bounds_df = intervals_df.selectExpr(
        "*",
        f"stack(2, {start}, true, 1, {end}, false, {1 if include_end else -1}) "
        "AS (_time, _is_start, _turn)",
    )
    event_counts_df = (
        events_df.groupBy(*join_keys, F.col(event_time).alias("_time"))
        .agg(F.expr("count(*) AS _events"))
        .selectExpr("*", "_time AS _event_time", "0 AS _turn")
    )
    timeline_df = in_order(
        bounds_df.unionByName(event_counts_df, allowMissingColumns=True),
        join_keys,
        ["_time", "_turn"],
        _seen=running_sum("_events"),
        _next=next_non_null("_event_time"),
        _last=previous_non_null("_event_time"),
    )
    return (
        timeline_df.where("_turn <> 0")
        .groupBy(*intervals_df.columns)
        .agg(
            *exprs(
                "sum(if(_is_start, -_seen, _seen)) AS events",
                "max(_next) FILTER (WHERE _is_start) AS first_at",
                "max(_last) FILTER (WHERE NOT _is_start) AS last_at",
            )
        )
        .withColumns(
            {c: F.expr(f"if(events > 0, {c}, NULL)") for c in ("first_at", "last_at")}
        )
    )


def overlapping_pairs(
    intervals_df: DataFrame,
    join_keys: Sequence[str],
    start: str,
    end: str,
    max_group_size: int | None = None,
) -> DataFrame:
    """Return pairs of overlapping intervals within each group, as structs `earlier` and `later`.

    Intervals must have positive length and are deduplicated. A first sweep drops those with no
    overlap, passing `max_group_size` to `in_order` as an upper bound on rows per group. The rest
    are numbered by start time. An interval's matches are exactly those numbered after it, up to
    the last one that starts before it ends, so it is joined only to the blocks covering that range.
    """
    window_exprs = {
        "_busy_until": previous_max(end),
        "_next_start": next_non_null(start),
    }
    overlapping_df = (
        in_order(intervals_df, join_keys, [start], max_group_size, **window_exprs)
        .where(f"_busy_until > {start} OR _next_start < {end}")
        .select(*intervals_df.columns)
        .distinct()
    )
    fields_sql = ", ".join(
        column for column in intervals_df.columns if column not in join_keys
    )
    bounds_df = overlapping_df.selectExpr(
        *join_keys,
        f"struct({fields_sql}) AS span",
        f"stack(2, {start}, 1, {end}, 0) AS (time, opens)",
    )
    numbered_df = checkpoint(
        in_order(
            bounds_df,
            join_keys,
            ["time", "opens", "span"],
            started=running_sum("opens"),
        )
        .groupBy(*join_keys, "span")
        .agg(*exprs("min(started) AS number", "max(started) AS last_partner"))
    )
    blocks_sql = f"sequence((number + 1) DIV {_SPANS_PER_BLOCK}, last_partner DIV {_SPANS_PER_BLOCK})"
    earlier_df = numbered_df.where("last_partner > number").selectExpr(
        *join_keys,
        "span AS earlier",
        "number",
        "last_partner",
        f"explode({blocks_sql}) AS block",
    )
    later_df = numbered_df.selectExpr(
        *join_keys,
        "span AS later",
        "number AS partner",
        f"number DIV {_SPANS_PER_BLOCK} AS block",
    )
    return (
        earlier_df.join(later_df, [*join_keys, "block"])
        .where("partner > number AND partner <= last_partner")
        .select(*join_keys, "earlier", "later")
    )
