"""Surrogate keys, hashed from natural keys so that they are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, md5, unhex, when

from tillhouse.functions import ColumnOrName, as_column


def surrogate_key(natural_key: ColumnOrName) -> Column:
    """Return the MD5 hash of a natural key as 32 hex digits, or null if the key is null."""
    return md5(as_column(natural_key).cast("string"))


def composite_key(first_col: ColumnOrName, *other_cols: ColumnOrName) -> Column:
    """Return the MD5 hash of the key columns concatenated with ``-``, or null if any is null."""
    parts = [as_column(first_col).cast("string")]
    for column in other_cols:
        parts += [lit("-"), as_column(column).cast("string")]
    return md5(concat(*parts))


def key_bytes(key: ColumnOrName) -> Column:
    """Convert a surrogate or composite key from hex to 16-byte binary, halving its shuffle size."""
    return unhex(as_column(key))


def key_to_hex(binary_key: ColumnOrName) -> Column:
    """Convert a binary key back to lowercase hex; the inverse of ``key_bytes``."""
    return lower(F.hex(as_column(binary_key)))


def format_whole_number(number: ColumnOrName) -> Column:
    """Format a double as a string, omitting the ``.0`` or exponent for integer values.

    A single blank field causes an integer column to be inferred as double, which must not change the keys.
    """
    number = as_column(number)
    integer_value = number.try_cast("bigint")
    return when(integer_value == number, integer_value.cast("string")).otherwise(
        number.cast("string")
    )
