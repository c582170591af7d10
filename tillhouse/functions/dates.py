"""Date and time expressions. Source timestamps are timezone-naive; results ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    make_date,
    month,
    nullif,
    quarter,
    trunc,
    year,
)

from tillhouse.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

NO_MONTH = 0


def to_date(timestamp_col: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp_col).cast("date")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def month_key(date_key_col: ColumnOrName) -> Column:
    """Convert a date key to the yyyyMM partition key of stored tables, or ``NO_MONTH`` if it is null."""
    return coalesce((as_column(date_key_col) / 100).cast("int"), lit(NO_MONTH))


def month_key_to_date(key: ColumnOrName) -> Column:
    """Convert a yyyyMM key to the first day of that month, or null for ``NO_MONTH``."""
    key = nullif(key, lit(NO_MONTH))
    return make_date((key / 100).cast("int"), key % 100, lit(1))


def day_of_week(date_col: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def is_weekend(date_col: ColumnOrName) -> Column:
    """Check whether a date falls on a Saturday or Sunday."""
    return day_of_week(date_col).isin(0, 6)


def calendar_attributes(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension's attribute expressions, keyed by column name."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": date_format(date_col, "MMMM"),
        "day": dayofmonth(date_col),
        "day_of_week": day_of_week(date_col),
        "day_name": date_format(date_col, "EEEE"),
        "is_weekend": is_weekend(date_col),
    }


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference in microseconds; negative if ``end`` precedes ``start``.

    ``timestampdiff`` would apply the session time zone and shift timestamps that fall in a DST gap.
    """
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional 24-hour days."""
    return micros_between(start, end) / MICROS_PER_DAY
