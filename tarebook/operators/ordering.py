"""Window functions over groups too large for one task.

A standard window sends a whole group to one task. `in_order` range-partitions the rows into
evenly sized slices, evaluates the window within each slice, and merges in a carry value from the
group's other slices. Only groups that span a slice boundary need a carry, so the carry table has
at most two rows per slice regardless of group count. Slicing is skipped if all groups are small.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import compute_once, exprs
from tarebook.operators.sizing import Measured, measure
from tarebook.session import rows_per_task

_MAX_SLICES = 1 << 16
_SAMPLES_PER_SLICE = 16

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SlicedWindow:
    """A window function defined by four SQL templates so that it can be evaluated per slice.

    Attributes:
        local: Window function over the rows of one slice.
        summary: Partial aggregate of a slice, used by other slices; `_key` is the row sort key.
        carry: Window function over the summaries that gives the other slices' contribution.
        merge: Expression combining the local value and the carry (null if there is none).
    """

    local: str
    summary: str
    carry: str
    merge: str = "coalesce({local}, {carry})"


def row_number() -> SlicedWindow:
    """Return the 1-based row number within the group."""
    return running_sum("1")


def running_sum(value: str) -> SlicedWindow:
    """Return the group's cumulative sum through the current row, or 0 if all values are null."""
    return SlicedWindow(
        local=f"sum({value}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        summary=f"sum({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        merge="coalesce({local}, 0) + coalesce({carry}, 0)",
    )


def group_sum(value: str) -> SlicedWindow:
    """Return the sum over the whole group."""
    return SlicedWindow(
        local=f"sum({value}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        summary=f"sum({value})",
        carry=f"sum({{summary}}) OVER ({{window}} {_UNBOUNDED_FRAME})",
        merge="coalesce({carry}, {local})",
    )


def previous_max(value: str) -> SlicedWindow:
    """Return the maximum value in the preceding rows, or null if there is none."""
    return SlicedWindow(
        local=f"max({value}) OVER ({{window}} {_PRECEDING_FRAME})",
        summary=f"max({value})",
        carry=f"max({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        merge="greatest({local}, {carry})",
    )


def lag(value: str) -> SlicedWindow:
    """Return the previous row's value, or null for the group's first row."""
    return _offset_window(value, "lag", "max_by")


def lead(value: str) -> SlicedWindow:
    """Return the next row's value, or null for the group's last row."""
    return _offset_window(value, "lead", "min_by")


def previous_non_null(value: str) -> SlicedWindow:
    """Return the last non-null value in the preceding rows."""
    return _nearest_non_null(value, "lag", "max_by")


def next_non_null(value: str) -> SlicedWindow:
    """Return the first non-null value in the following rows."""
    return _nearest_non_null(value, "lead", "min_by")


def in_order(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_group_rows: int | None = None,
    **outputs: SlicedWindow,
) -> DataFrame:
    """Add window function columns partitioned by `by`, splitting large groups across tasks.

    `order` holds SQL expressions that sort ascending with nulls first: negate a number to sort
    it descending, and prepend `x IS NULL` to put nulls last. Ties are broken arbitrarily, so even
    a large set of exact duplicates can be split.

    By default the input is checkpointed to get its row count, which suits aggregated data. For
    large inputs, pass `max_group_rows`, an upper bound on group size such as `max_group_size`
    computes from the keys alone. The input is then checkpointed only if a group may need splitting.
    """
    sort_keys = ", ".join([*order, "_tie"])
    group_sql = f"struct({', '.join(by) or '0'})"
    key_sql = f"struct({group_sql} AS grouped, struct({sort_keys}) AS ordered) AS _key"
    window = f"PARTITION BY {', '.join([*by, '_slice'])} ORDER BY {sort_keys}"
    local_exprs = [
        f"{output.local.format(window=window)} AS _local_{name}"
        for name, output in outputs.items()
    ]

    if max_group_rows is not None and max_group_rows <= rows_per_task(
        rows.sparkSession
    ):
        unsliced = rows.selectExpr("*", "0 AS _slice", "0 AS _tie")
        boundaries = None
    else:
        with_tiebreaker = rows.selectExpr(
            "*", "0 AS _slice", "monotonically_increasing_id() AS _tie"
        )
        measured = measure(with_tiebreaker)
        num_slices = min(
            math.ceil(measured.count / rows_per_task(rows.sparkSession)), _MAX_SLICES
        )
        unsliced = measured.rows
        boundaries = (
            _sample_slice_boundaries(measured, key_sql, num_slices)
            if num_slices > 1
            else None
        )
    if boundaries is None:
        partials = unsliced.selectExpr(
            "*", *local_exprs, *(f"NULL AS _carry_{name}" for name in outputs)
        )
    else:
        sliced = _with_slice(
            measured.rows.selectExpr("*", key_sql), boundaries, num_slices
        )
        partials = (
            sliced.selectExpr("*", *local_exprs)
            .withColumn("_group", F.expr(group_sql))
            .join(
                F.broadcast(_compute_carries(sliced, boundaries, outputs)),
                ["_group", "_slice"],
                "left",
            )
        )
    merge_exprs = (
        f"{output.merge.format(local=f'_local_{name}', carry=f'_carry_{name}')} AS {name}"
        for name, output in outputs.items()
    )
    return partials.selectExpr(*rows.columns, *merge_exprs)


def _offset_window(value: str, offset_func: str, summary_func: str) -> SlicedWindow:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    value_struct = f"struct({value} AS value)"
    return SlicedWindow(
        local=f"{offset_func}({value_struct}) OVER ({{window}})",
        summary=f"{summary_func}({value_struct}, _key)",
        carry=f"{offset_func}({{summary}}) OVER ({{window}})",
        merge="coalesce({local}, {carry}).value",
    )


def _nearest_non_null(value: str, offset_func: str, summary_func: str) -> SlicedWindow:
    return SlicedWindow(
        local=f"{offset_func}({value}) IGNORE NULLS OVER ({{window}})",
        summary=f"{summary_func}({value}, _key) FILTER (WHERE {value} IS NOT NULL)",
        carry=f"{offset_func}({{summary}}) IGNORE NULLS OVER ({{window}})",
    )


def _sample_slice_boundaries(
    measured: Measured, key_sql: str, num_slices: int
) -> Column | None:
    """Return a sorted array of up to `num_slices` boundary keys, or None if no group fills a slice.

    The boundaries come from a bounded sample and are checkpointed so that all consumers see the
    same values.
    """
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / measured.count)
    stride = max(1, round(fraction * measured.count / num_slices))
    in_large_group = f"(key, i) -> key.grouped = get(keys, i + {stride - 1}).grouped"
    strided_keys = f"filter(keys, (_, i) -> (i + 1) % {stride} = 0)"
    boundaries = measure(
        measured.rows.sample(fraction, seed=0)
        .selectExpr(key_sql)
        .selectExpr("sort_array(collect_list(_key)) AS keys")
        .where(f"size(filter(keys, {in_large_group})) > 0")
        .selectExpr(f"slice({strided_keys}, 1, {num_slices}) AS cuts")
    )
    return boundaries.rows.scalar() if boundaries.count else None


def _with_slice(rows: DataFrame, boundaries: Column, num_slices: int) -> DataFrame:
    """Set `_slice` to the number of boundaries below each row's key, using binary search."""
    rows = rows.withColumnRenamed("_slice", "_below")
    for bit in reversed(range(num_slices.bit_length())):
        candidate = F.expr(f"_below + {1 << bit}")
        is_above_boundary = F.get(boundaries, candidate - 1) < F.col("_key")
        rows = rows.withColumn(
            "_below", F.when(is_above_boundary, candidate).otherwise(F.col("_below"))
        )
    # Block predicate pushdown on `_slice`: each search step would triple the predicate's size.
    return compute_once(rows, "_slice", F.col("_below"))


def _compute_carries(
    sliced: DataFrame, boundaries: Column, outputs: dict[str, SlicedWindow]
) -> DataFrame:
    """Compute the carry values from other slices for the first and last group of each slice."""
    group = F.col("_key.grouped")
    lower, upper = (
        F.get(boundaries, F.col("_slice") + offset)["grouped"] for offset in (-1, 0)
    )
    window = "PARTITION BY _group ORDER BY _slice"
    return (
        sliced.where((group == lower) | (group == upper))
        .groupBy(group.alias("_group"), "_slice")
        .agg(
            *exprs(*(f"{output.summary} AS {name}" for name, output in outputs.items()))
        )
        .selectExpr(
            "_group",
            "_slice",
            *(
                f"{output.carry.format(summary=name, window=window)} AS _carry_{name}"
                for name, output in outputs.items()
            ),
        )
    )
