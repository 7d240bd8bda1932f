"""Helpers for building projections, aggregates and filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, so `agg` can be called like `selectExpr`."""
    return [F.expr(expression) for expression in expressions]


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def all_non_empty(*columns: str) -> Column:
    """Return true where all string columns are non-null and non-empty. Never returns null."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL AND {column} <> ''" for column in columns)
    )


def compute_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With a plain `withColumn`, Spark inlines the expression into every filter that references it.
    A generator prevents this while still allowing predicate pushdown on other columns.
    """
    return df.withColumn(name, F.explode(F.array(column)))
