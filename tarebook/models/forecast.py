"""Short-term daily demand forecasting."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.analytics.volumes import build_plant_calendar
from tarebook.functions.numbers import sum_quantity
from tarebook.functions.times import may_fall_between
from tarebook.operators.cohorts import filter_division
from tarebook.operators.lifecycle import filter_well_formed
from tarebook.schema import BAGGED, BULK

_DIVISION_WINDOW = "PARTITION BY division"
_SERIES_WINDOW = "PARTITION BY division, plant"


def demand_forecast(
    shipments: DataFrame,
    plants: DataFrame,
    first_day: date,
    horizon_days: int = 7,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Forecast each listed plant's bagged and bulk demand from the weeks before `first_day`.

    The daily truck count is the plant's level times the division's trend and weekday seasonality.
    Pooling those across plants keeps small plants from overfitting. Counts are converted to
    quantities using the plant's median load, so one mistyped quantity does not skew the forecast.
    After the first aggregation, data size depends on plants times days, not on shipment volume.
    """
    start = first_day - timedelta(weeks=lookback_weeks)
    end = first_day + timedelta(days=horizon_days - 1)
    keys = ["plant", "division", "forecast_date"]
    planned_df = shipments.where(may_fall_between("planning_date", start, end))
    demand_df = (
        filter_well_formed(filter_division(planned_df, BAGGED, BULK))
        .withColumn("forecast_date", F.expr("date(planning_datetime)"))
        .where(f"forecast_date BETWEEN DATE '{start}' AND DATE '{end}'")
        .groupBy(*keys)
        .agg(F.expr("count(*) AS trucks"), sum_quantity("planned_qty").alias("qty"))
    )
    # To prevent leakage, demand from `first_day` onwards is only used for `actual_qty`.
    grid_df = (
        build_plant_calendar(plants, start, end, "forecast_date")
        .join(demand_df, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(qty, 0) AS actual_qty",
            f"datediff(forecast_date, DATE '{first_day}') AS day",
            "if(day < 0, coalesce(trucks, 0), NULL) AS past_trucks",
            "if(day < 0, double(qty) / trucks, NULL) AS past_load",
        )
    )
    level_sql = _scale_factor_sql("past_trucks", "shape", _SERIES_WINDOW)
    return (
        _with_trend_and_seasonality(grid_df)
        .selectExpr(
            "*",
            f"{level_sql} * shape * median(past_load) OVER ({_SERIES_WINDOW}) AS forecast",
        )
        .where("day >= 0")
        .selectExpr(*keys, "actual_qty", "greatest(forecast, 0D) AS forecast_qty")
    )


def _with_trend_and_seasonality(grid_df: DataFrame) -> DataFrame:
    """Add `shape`: the compounded median weekly growth times the weekday's seasonal factor."""
    day_window = f"{_DIVISION_WINDOW} ORDER BY day"
    this_week_sql = f"sum(past_trucks) OVER ({day_window} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    last_week_sql = f"sum(past_trucks) OVER ({day_window} RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)"
    has_two_full_weeks = f"day < 0 AND day - 13 >= min(day) OVER ({day_window})"
    growth_sql = f"if({has_two_full_weeks}, ln(try_divide({this_week_sql}, {last_week_sql})), NULL)"
    seasonality_sql = _scale_factor_sql(
        "past_trucks", "trend", f"{_DIVISION_WINDOW}, pmod(day, 7)"
    )
    return (
        grid_df.selectExpr("*", f"{growth_sql} AS growth")
        .selectExpr(
            "*",
            f"exp(coalesce(median(growth) OVER ({_DIVISION_WINDOW}), 0) * day / 7) AS trend",
        )
        .selectExpr("*", f"trend * {seasonality_sql} AS shape")
    )


def _scale_factor_sql(observed: str, expected: str, window: str) -> str:
    """Return SQL for the ratio of `observed` to `expected` totals over a window's past days."""
    sums = (
        f"sum(if(day < 0, {value}, 0)) OVER ({window})"
        for value in (observed, expected)
    )
    return f"try_divide({', '.join(sums)})"
