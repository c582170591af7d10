"""Revenue time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import from_cents
from tillhouse.models.sales import Sales, sales_totals
from tillhouse.operators.calendars import fill_missing_days

# A 52-week lag aligns weekdays, which matters more for sales than matching the calendar date.
YOY_LAG_DAYS = 364


def compute_daily_revenue(sales: Sales) -> DataFrame:
    """Compute daily, rolling 7-day, month-to-date and prior-year revenue for every day from first to last sale.

    The window functions process one row per calendar day, regardless of sales volume.
    """
    daily = sales_totals(sales.lines(), "full_date").select(
        "full_date", "revenue_cents", "orders"
    )
    date_window = Window.orderBy("full_date")
    month_window = date_window.partitionBy(month_start("full_date"))
    return fill_missing_days(daily, "full_date").select(
        "full_date",
        from_cents("revenue_cents").alias("revenue"),
        "orders",
        from_cents(F.sum("revenue_cents").over(date_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_cents(F.sum("revenue_cents").over(month_window)).alias("revenue_mtd"),
        from_cents(lag("revenue_cents", YOY_LAG_DAYS).over(date_window)).alias(
            "revenue_last_year"
        ),
    )
