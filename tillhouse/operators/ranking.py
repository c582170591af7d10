"""Row numbers and running totals, for small summaries and for tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from tillhouse.functions import ColumnOrName
from tillhouse.sources.storage import materialize

_RANGE_COLUMN = "_range"


def with_row_number(summary_df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add a 1-based ``position`` to a small summary, such as one with a row per state.

    This sorts in a single task. Use ``with_running_totals`` for anything that grows with the data.
    """
    return summary_df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )


def top_n_rows(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``n`` rows in sort order, with their ``position``. Each task emits only its local top ``n``."""
    return with_row_number(df.orderBy(*order_by).limit(n), *order_by)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running sums of non-null integer measures over a total ordering; ``lit(1)`` gives the row number.

    The sums reset for each group of the non-null columns ``within``. No task has to process a whole group: rows
    are range-partitioned, and each partition is summed independently, then offset by the preceding partitions.
    Range boundaries are sampled, so the partitioned rows are materialized to keep both reads consistent.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by).withColumn(
        _RANGE_COLUMN, spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df.withColumns(dict(measures)), "ranges")
    partition_cols = [*within, _RANGE_COLUMN]

    offset_window = (
        Window.partitionBy(*within)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned_df.groupBy(*partition_cols).agg(
        *(
            coalesce(F.sum(F.sum(name)).over(offset_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        partitioned_df.join(offsets, partition_cols)
        .withColumns(running_sums)
        .select(*df.columns, *measures)
    )
