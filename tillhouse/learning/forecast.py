"""Forecast daily revenue per state.

Small states have too few sales to estimate their own trend or weekly seasonality, so both are fitted globally
and the forecast is allocated top-down by state share. All three components weight recent days more heavily.
After the first aggregation there is one row per state and day, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    dayofweek,
    greatest,
    lit,
    when,
)

from tillhouse.functions.money import from_cents, zero_if_null, safe_divide
from tillhouse.models.sales import Sales
from tillhouse.operators.calendars import fill_missing_days

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 182


def backtest_revenue(sales: Sales, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days from the preceding history, alongside the actual ``revenue``.

    Only states with sales in the training period are forecast. Sales with a null state are excluded, so the
    date range ends at the latest sale with a state.
    """
    lines = sales.lines("state").where(col("state").isNotNull())
    daily_sales = lines.groupBy("state", "full_date").agg(
        from_cents(F.sum("revenue_cents")).alias("revenue"),
        F.sum("units").alias("units"),
    )
    global_window = Window.partitionBy()
    state_window = Window.partitionBy("state")
    weekday_window = Window.partitionBy(dayofweek("full_date"))

    # Day 0 is the last training day. Later days have a null weight, so they cannot leak into the means below.
    day, revenue = col("day"), col("revenue")
    series = fill_missing_days(daily_sales, "full_date", ["state"])
    series = series.withColumn(
        "day", datediff("full_date", F.max("full_date").over(global_window)) + horizon
    )
    series = series.withColumn(
        "weight", when(day <= 0, F.pow(2.0, day / HALF_LIFE_DAYS))
    )
    series = series.withColumns(
        {
            "level": _weighted_mean(revenue, global_window),
            "offset": day - _weighted_mean(day, global_window),
            "weekday_factor": safe_divide(
                _weighted_mean(revenue, weekday_window),
                _weighted_mean(revenue, global_window),
            ),
            "state_factor": safe_divide(
                _weighted_mean(revenue, state_window),
                _weighted_mean(revenue, global_window),
            ),
            "has_history": bool_or((day <= 0) & (col("units") > 0)).over(state_window),
        }
    )

    offset = col("offset")
    slope = zero_if_null(
        safe_divide(
            _weighted_mean(offset * revenue, global_window),
            _weighted_mean(offset * offset, global_window),
        )
    )
    forecast = (
        (col("level") + slope * offset)
        * coalesce("weekday_factor", lit(1))
        * col("state_factor")
    )
    forecasts = series.withColumn("forecast", greatest(forecast, lit(0.0)))
    return forecasts.where((day > 0) & col("has_history")).select(
        "state", "full_date", "revenue", "forecast"
    )


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    return safe_divide(
        F.sum(value * col("weight")).over(window), F.sum("weight").over(window)
    )
