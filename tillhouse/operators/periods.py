"""Build SCD Type 2 validity periods from timestamped events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    hour,
    lag,
    last,
    lead,
    lit,
    nullif,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import to_date
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.rows import union_all


def build_scd2_periods(
    events: DataFrame, key_col: str, time_col: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and period of unchanged attributes: 1-based ``version``, ``valid_from``, ``valid_to``.

    ``events`` has one row per non-null key and timestamp; null timestamps sort first. To avoid putting all of
    a key's events in one window partition, they are compared per hour, then linked by one summary row per hour.
    """
    hourly_events = events.select(
        key_col,
        struct(to_date(time_col), hour(time_col)).alias("hour"),
        col(time_col).alias("valid_from"),
        struct(*attribute_cols).alias("value"),
    )
    hour_window = Window.partitionBy(key_col, "hour").orderBy("valid_from")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        hourly_events.withColumn(
            "is_repeat", equal_null("value", lag("value").over(hour_window))
        )
        .where(~col("is_repeat"))
        .withColumns(
            {
                "place": row_number().over(hour_window),
                "next_in_hour": lead("valid_from").over(hour_window),
                "later_in_hour": count("*").over(full_hour_window) - 1,
                "last_value": last("value").over(full_hour_window),
            }
        )
    )

    # Only an hour's first event can duplicate the previous value; every later one starts a new version.
    key_window = Window.partitionBy(key_col).orderBy("hour")
    hour_summaries = changes.where(col("place") == 1).withColumn(
        "opens", ~equal_null("value", lag("last_value").over(key_window))
    )
    hour_summaries = hour_summaries.where(col("opens") | (col("later_in_hour") > 0))
    first_change_time = when(col("opens"), col("valid_from")).otherwise(
        col("next_in_hour")
    )
    new_version_count = col("opens").cast("int") + col("later_in_hour")
    hour_summaries = hour_summaries.withColumns(
        {
            "first_version": F.sum(new_version_count).over(key_window)
            - col("later_in_hour"),
            "next_after_hour": lead(first_change_time).over(key_window),
        }
    )

    hour_offsets = hour_summaries.where(col("later_in_hour") > 0).select(
        key_col, "hour", "first_version", "next_after_hour"
    )
    later_changes = skew_safe_join(
        changes.where(col("place") > 1), hour_offsets, [key_col, "hour"]
    )
    return union_all([hour_summaries.where("opens"), later_changes]).select(
        key_col,
        (col("first_version") + col("place") - 1).cast("int").alias("version"),
        "value.*",
        "valid_from",
        coalesce("next_in_hour", "next_after_hour").alias("valid_to"),
    )


def with_version_as_of(
    df: DataFrame, periods: DataFrame, key_col: str, time_col: str
) -> DataFrame:
    """Add the ``version`` from ``build_scd2_periods`` valid for each row's key and timestamp, or null if none was.

    The version equals the number of periods started by that time, so this as-of join is a running count.
    Joining on the key would compare each row of a hot key with every one of its periods.
    """
    has_key_and_time = col(key_col).isNotNull() & col(time_col).isNotNull()
    period_starts = periods.select(
        key_col, col("valid_from").alias(time_col), lit(1).alias("_begins")
    )
    timeline = union_all(
        [df.where(has_key_and_time).withColumn("_begins", lit(0)), period_starts]
    )
    order_by = [time_col, desc("_begins"), xxhash64(*df.columns)]
    versioned_df = with_running_totals(
        timeline, order_by, {"version": col("_begins")}, within=[key_col]
    ).where("_begins = 0")
    version = nullif("version", lit(0)).cast("int").alias("version")
    return union_all(
        [versioned_df.select(*df.columns, version), df.where(~has_key_and_time)]
    )
