"""Join helpers for skewed data."""

import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions import quoted
from tillhouse.sources.storage import estimate_size_bytes

# A key is hot if it accounts for at least this fraction of the rows in a table too large for one task.
HOT_KEY_THRESHOLD = 0.001
ONE_TASK_BYTES = 64 * 2**20

_SALT_COLUMN = "_spread"


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)``, using a plan eligible for skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition into multiple tasks, but only if both sides read
    directly from a shuffle and nothing downstream relies on the join's partitioning. An adjacent aggregation
    or join on the same key silently disables this. Adding a hash of the key, seeded per join, to the join keys
    forces dedicated shuffles. A side that turns out to be small is still broadcast.

    Inner joins are split on both sides; left, semi and anti joins on the left side only.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in join_keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} must have one type to hash alike, not {left_types[key]} and {right_types[key]}"
            )
    seed = zlib.crc32(repr((left.columns, right.columns, how)).encode())
    salt_sql = f"hash({seed}, {', '.join(map(quoted, join_keys))}) AS {_SALT_COLUMN}"
    return (
        left.selectExpr("*", salt_sql)
        .join(right.selectExpr("*", salt_sql), [_SALT_COLUMN, *join_keys], how)
        .drop(_SALT_COLUMN)
    )


def find_hot_keys(rows: DataFrame, column: str) -> list:
    """Return up to ``1 / HOT_KEY_THRESHOLD`` non-null hot keys, using a top-k sketch to avoid shuffling the rows.

    The list is approximate, so it may influence query plans but not results. Small tables return an empty
    list without being scanned.
    """
    if estimate_size_bytes(rows) <= ONE_TASK_BYTES:
        return []
    max_keys = round(1 / HOT_KEY_THRESHOLD)
    sketch = expr(f"approx_top_k({quoted(column)}, {max_keys}, {20 * max_keys})")
    row_count, top_values = (
        rows.where(col(column).isNotNull()).agg(F.count("*"), sketch).first()
    )
    return sorted(
        value
        for value, count in top_values
        if count > 1 and count >= HOT_KEY_THRESHOLD * row_count
    )


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by key so later steps share one shuffle. Leave skewed data as is, to aggregate map-side first."""
    return rows if find_hot_keys(rows, key) else rows.repartition(key)


def choose_join_strategy(rows: DataFrame, key: str) -> Callable[..., DataFrame]:
    """Return a function for joining ``rows`` to an aggregate grouped by ``key``.

    Use ``skew_safe_join`` if there are hot keys, otherwise a regular join, which reuses the aggregate's shuffle.
    """
    return (
        skew_safe_join
        if find_hot_keys(rows, key)
        else lambda left, *args: left.join(*args)
    )


def skew_aware_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two DataFrames, handling skew on either side.

    Spark cannot split skewed partitions on the right side of a left join. Keys that are hot on the right are
    guaranteed to match, so their rows use an inner join instead.
    """
    hot_keys = find_hot_keys(right, key)
    if not hot_keys:
        return skew_safe_join(left, right, key, "left")
    is_hot = col(key).isin(hot_keys).eqNullSafe(True)
    non_skewed_rows = skew_safe_join(
        left.where(~is_hot), right.where(~is_hot), key, "left"
    )
    return non_skewed_rows.unionByName(
        skew_safe_join(left.where(is_hot), right.where(is_hot), key)
    )


def lookup_surrogate_key(
    rows: DataFrame, dimension: DataFrame, natural_key: str, key: str
) -> DataFrame:
    """Look up a dimension's surrogate key by natural key. Unmatched rows get null; duplicate natural keys fan out."""
    return skew_aware_left_join(rows, dimension.select(natural_key, key), natural_key)


def with_group_totals(rows: DataFrame, key: str, *aggregations: Column) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key get null aggregates.

    A window function would sort each group in a single task. This aggregates map-side first and joins the result back.
    """
    return skew_safe_join(rows, rows.groupBy(key).agg(*aggregations), key, "left")
