"""Checkpointing helpers that truncate lineage and collect size statistics in the same pass."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tarebook.session import rows_per_task, shared_folder


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count, approximate byte size and observed metrics."""

    rows: DataFrame
    count: int
    column_bytes: dict[str, int]
    facts: dict[str, Any]

    @property
    def bytes(self) -> int:
        return sum(self.column_bytes.values())

    def select(self, *columns: str, **aliases: str) -> "Measured":
        """Select columns, renaming those passed as `new="old"`."""
        source_columns = {column: column for column in columns} | aliases
        return replace(
            self,
            rows=self.rows.selectExpr(
                *(f"{old} AS {new}" for new, old in source_columns.items())
            ),
            column_bytes={
                new: self.column_bytes[old] for new, old in source_columns.items()
            },
        )

    def where(self, condition: str) -> "Measured":
        """Filter rows; the measured size remains an upper bound."""
        return replace(self, rows=self.rows.where(condition))

    def compact(self) -> "Measured":
        """Coalesce to the partitions the row count needs, or the default parallelism if greater."""
        spark = self.rows.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            -(-self.count // rows_per_task(spark)),
        )
        return replace(self, rows=self.rows.coalesce(num_partitions))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame, /, **metrics: Column) -> Measured:
    """Checkpoint a DataFrame, observing its size and the given metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation,
        _sizes(rows).alias("_sizes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    checkpointed = _drop_size_estimate(checkpoint(observed))
    metric_values = observation.get
    return _build_measured(checkpointed, metric_values.pop("_sizes"), metric_values)


def measure_parts(
    rows: DataFrame, column: str, values: Iterable[str]
) -> dict[str, Measured]:
    """Checkpoint once and return a separately measured subset for each given value of `column`."""
    conditions = {value: f"{column} = '{value}'" for value in values}
    measured = measure(
        rows,
        **{value: _sizes(rows, condition) for value, condition in conditions.items()},
    )
    return {
        value: _build_measured(
            measured.rows.where(conditions[value]), measured.facts[value], {}
        )
        for value in conditions
    }


def max_group_size(rows: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group, reading only the `by` columns."""
    return rows.groupBy(*by).count().agg(F.expr("coalesce(max(count), 0)")).first()[0]


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition up to the default parallelism so costly work on few file splits uses all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *keys)
    )


def _drop_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Drop the size estimate that a checkpoint inherits from its source plan.

    A join's estimate is the product of its inputs' estimates. In a loop that joins its own
    results, the number of digits would multiply on every iteration until query planning hangs.
    """
    spark = checkpointed.sparkSession
    jdf = checkpointed._jdf
    rdd = jdf.queryExecution().analyzed().rdd()
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        rdd, jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def _sizes(rows: DataFrame, condition: str = "true") -> Column:
    """Build an aggregate array of the row count followed by each column's size in bytes."""
    sizes = [
        "1",
        *(_byte_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema),
    ]
    sums = (f"coalesce(sum(if({condition}, {size}, 0)), 0)" for size in sizes)
    return F.expr(f"array({', '.join(sums)})")


def _build_measured(
    rows: DataFrame, sizes: Sequence[int], metrics: dict[str, Any]
) -> Measured:
    count, *column_bytes = sizes
    return Measured(rows, count, dict(zip(rows.columns, column_bytes)), metrics)


def _byte_size_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{column}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return _byte_size_sql(f"string({column})", StringType())
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({column}), 0)"
    return "8"
