"""Dispatch volumes aggregated over time and across dimensions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.analytics.customers import get_deliveries
from tarebook.functions.numbers import sum_quantity
from tarebook.functions.times import may_fall_between, month_start
from tarebook.operators.lifecycle import departures
from tarebook.schema import BAGGED, BULK, QUANTITY_SUM_TYPE
from tarebook.sources.tables import parameter_table


def dispatch_cube(shipments: DataFrame) -> DataFrame:
    """Aggregate departures by month, plant, channel and material across all 16 grouping sets.

    Pre-aggregating at the finest grain avoids expanding every shipment row 16 times.
    """
    dimensions = ("month_start", "plant", "distribution_channel", "material")
    base_totals = (
        departures(shipments)
        .withColumn("month_start", month_start("departure_date"))
        .withColumnRenamed("material_description", "material")
        .groupBy(*dimensions)
        .agg(
            F.expr("count(*) AS trucks"),
            sum_quantity("planned_qty", f"division = '{BAGGED}'").alias("bagged_qty"),
            sum_quantity("net_weight", f"division = '{BULK}'").alias("bulk_qty"),
        )
    )
    # Add a zero-count row so the cube still produces a grand total for empty input.
    placeholder_row = parameter_table(shipments.sparkSession, trucks=[0])
    return (
        base_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            F.expr("int(grouping_id()) AS total_level"),
            F.expr("sum(trucks) AS trucks"),
            *(
                sum_quantity(qty_col).alias(qty_col)
                for qty_col in ("bagged_qty", "bulk_qty")
            ),
        )
        .where(f"trucks > 0 OR total_level = {2 ** len(dimensions) - 1}")
        .select("total_level", *base_totals.columns)
    )


def build_plant_calendar(
    plants: DataFrame, first_day: date, last_day: date, date_col: str
) -> DataFrame:
    """Build a date spine with one row per listed plant, `division` (bagged or bulk) and day."""
    return plants.selectExpr(
        "plant", f"explode(array('{BAGGED}', '{BULK}')) AS division"
    ).selectExpr(
        "*", f"explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS {date_col}"
    )


def daily_dispatch_trend(
    shipments: DataFrame, plants: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily output per listed plant, with 7-day, month-to-date and prior-week metrics.

    Days without departures are filled with zeros.
    """
    keys = ["plant", "division", "departure_date"]
    lookback_start = min(first_day - timedelta(days=7), first_day.replace(day=1))
    daily_totals = (
        get_deliveries(
            shipments.where(may_fall_between("weighout_date", lookback_start, last_day))
        )
        .where(f"departure_date BETWEEN DATE '{lookback_start}' AND DATE '{last_day}'")
        .groupBy(*keys)
        .agg(F.expr("count(*) AS trucks"), sum_quantity("qty").alias("qty"))
    )
    partition_by = "PARTITION BY plant, division"
    order_by = "ORDER BY departure_date"
    window_exprs = {
        "qty_7_days": f"sum(qty) OVER ({partition_by} {order_by} ROWS 6 PRECEDING)",
        "qty_month_to_date": f"sum(qty) OVER ({partition_by}, trunc(departure_date, 'month') {order_by})",
        "qty_week_earlier": f"lag(qty, 7) OVER ({partition_by} {order_by})",
    }
    return (
        build_plant_calendar(plants, lookback_start, last_day, "departure_date")
        .join(daily_totals, keys, "left")
        .selectExpr(*keys, "coalesce(trucks, 0) AS trucks", "coalesce(qty, 0) AS qty")
        .withColumns(
            {
                name: F.expr(sql).cast(QUANTITY_SUM_TYPE)
                for name, sql in window_exprs.items()
            }
        )
        .where(f"departure_date >= DATE '{first_day}'")
    )
