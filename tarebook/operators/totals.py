"""Grouped shipment counts and sums, and their total rows.

Rows with a null grouping key are excluded, while '' is a valid key. Rows are not deduplicated,
and a sum with no non-null values is 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from tarebook.functions.columns import all_not_null
from tarebook.functions.numbers import DELIVERED_QTY, sum_quantity
from tarebook.operators.cohorts import filter_division
from tarebook.schema import BAGGED, BULK

TOTAL_LABEL = "Total"

_REPORT_NAMES = {"material_description": "material", "packerid": "packer_id"}


def grouped(shipments: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys`, dropping rows with a null key. Keys may include `material` and `packer_id`."""
    return (
        shipments.withColumnsRenamed(_REPORT_NAMES)
        .where(all_not_null(*keys))
        .groupBy(*keys)
    )


def count_trucks_by_material(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `trucks` per material."""
    return grouped(cohort, *by, "material").agg(F.expr("count(*) AS trucks"))


def sum_qty_by_material(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the planned `qty` per material."""
    return grouped(cohort, *by, "material").agg(
        sum_quantity("planned_qty").alias("qty")
    )


def sum_qty_by_packer(departed: DataFrame) -> DataFrame:
    """Sum the planned `qty` per plant and packer, across all divisions."""
    return grouped(departed, "plant", "packer_id").agg(
        sum_quantity("planned_qty").alias("qty")
    )


def sum_qty_by_customer(departed: DataFrame) -> DataFrame:
    """Sum the delivered `qty` per plant, customer name, division (bagged or bulk) and material."""
    delivered = filter_division(departed, BAGGED, BULK)
    return grouped(delivered, "plant", "customer_name", "division", "material").agg(
        sum_quantity(DELIVERED_QTY).alias("qty")
    )


def total_numeric_columns(
    df: DataFrame, label_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum every numeric column into one row per group, with 'Total' in `label_column`."""
    sums = [
        (
            sum_quantity(field.name).alias(field.name)
            if isinstance(field.dataType, DecimalType)
            else F.expr(f"coalesce(sum({field.name}), 0) AS {field.name}")
        )
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in by
    ]
    return df.groupBy(*by).agg(F.lit(TOTAL_LABEL).alias(label_column), *sums)


def append_total_row(details: DataFrame, total: DataFrame) -> DataFrame:
    """Union detail and total rows. `is_total` distinguishes totals from a material named 'Total'."""
    return details.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn("is_total", F.lit(True))
    )
