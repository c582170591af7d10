"""Monetary arithmetic in integer cents.

Floating-point sums depend on row order, and therefore on partitioning. Sums of cents are exact and as
fast as any integer sum. An amount whose cents overflow a 64-bit integer raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    nullif,
    rint,
    try_divide,
)

from tillhouse.functions import ColumnOrName, as_column

CURRENCY_PREFIX = "R$ "


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding to the nearest cent."""
    return rint(as_column(amount) * 100).cast("bigint")


def from_cents(amount_in_cents: ColumnOrName) -> Column:
    """Convert integer cents to currency units."""
    return as_column(amount_in_cents) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's amounts, or null if it has no non-null values."""
    return from_cents(F.sum(cents(amount)))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero, for sums over empty input."""
    return coalesce(value, lit(0))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two columns, returning null instead of raising on division by zero."""
    return try_divide(dividend, divisor)


def format_count(count: ColumnOrName) -> Column:
    """Format an integer with commas as thousands separators."""
    return format_number(count, 0)


def format_money(
    amount_in_cents: ColumnOrName, per: ColumnOrName | None = None
) -> Column:
    """Format non-negative cents as a string such as ``R$ 1,234``, optionally dividing by the count ``per``.

    Rounds half to even to whole currency units, using integer arithmetic so that ties are detected exactly.
    Returns null when ``per`` is zero.
    """
    amount = as_column(amount_in_cents)
    divisor = lit(100) if per is None else nullif(per, lit(0)) * 100
    quotient = call_function("div", amount, divisor)
    twice_remainder = amount % divisor * 2
    should_round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return concat(
        lit(CURRENCY_PREFIX), format_count(quotient + should_round_up.cast("int"))
    )
