"""Exact order statistics without holding a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarebook.operators.ordering import group_sum, in_order, running_sum


def cumulative_histogram(
    df: DataFrame, by: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Build a histogram with one row per group and distinct value, for use with `value_at`.

    `frequency` is the value's row count, `through` is the cumulative count including that value,
    and `n` is the group's total row count. Additional aggregates are computed per value.
    """
    histogram = df.groupBy(*by, value_column).agg(
        F.expr("count(*) AS frequency"), *aggregates
    )
    return in_order(
        histogram,
        by,
        [value_column],
        through=running_sum("frequency"),
        n=group_sum("frequency"),
    )


def value_at(value_column: str, rank: str) -> Column:
    """Aggregate a cumulative histogram to the value at a 1-based ascending rank."""
    return F.expr(f"min({value_column}) FILTER (WHERE through >= {rank})")


def percentile(value_column: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile."""
    return value_at(value_column, f"(n * {percent} + 99) DIV 100")


def median(value_column: str) -> Column:
    """Aggregate a cumulative histogram to its median, averaging the middle two for even counts."""
    return (
        value_at(value_column, "(n + 1) DIV 2") + value_at(value_column, "n DIV 2 + 1")
    ) / 2
