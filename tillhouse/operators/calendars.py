"""Gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    when,
)


def fill_missing_days(
    df: DataFrame,
    date_column: str,
    series_keys: Sequence[str] = (),
    until: date | None = None,
) -> DataFrame:
    """Fill in missing days for each series over the whole table's date range, extended to ``until`` if later.

    ``df`` must already be aggregated to one row per series and day, so the date range bounds its size. All
    other columns are treated as measures and set to zero on the added days.
    """
    measures = [
        name for name in df.columns if name != date_column and name not in series_keys
    ]
    global_window = Window.partitionBy()
    series_window = Window.partitionBy(*series_keys).orderBy(date_column)
    span_start = when(
        row_number().over(series_window) == 1, F.min(date_column).over(global_window)
    ).otherwise(col(date_column))
    span_end = coalesce(
        date_sub(lead(date_column).over(series_window), 1),
        greatest(F.max(date_column).over(global_window), lit(until)),
    )
    spans = df.withColumns({"_first": span_start, "_last": span_end})
    exploded = spans.withColumn("_day", explode(sequence("_first", "_last")))
    is_original_row = col("_day") == col(date_column)
    return exploded.select(
        *series_keys,
        col("_day").alias(date_column),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )
