"""Exact medians and quantile scores of integer columns, for groups of any size.

Spark's exact ``percentile`` and ``ntile`` process a whole group in one task. Here a coarse histogram finds
the buckets containing the target ranks, and only the distinct values in those buckets are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
)


def values_at_ranks(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
    width: int,
) -> DataFrame:
    """Return each group's values at the given 0-based ranks as the ascending array ``picked``.

    ``value_counts`` has one row per group and ``value``, with its frequency ``n``; null keys also form groups.
    ``ranks_fn`` computes the ranks from the group size. Each histogram bucket spans ``width`` values.
    """
    bucket = col("value") - pmod("value", lit(width))
    bucketed_counts = value_counts.select(
        struct(*group_cols).alias("group"), bucket.alias("bucket"), "value", "n"
    )
    contains_rank = (col("before") <= col("rank")) & (
        col("rank") < col("before") + col("n")
    )

    group_window = Window.partitionBy("group")
    histogram = (
        bucketed_counts.groupBy("group", "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "before": F.sum("n").over(group_window.orderBy("bucket")) - col("n"),
                "size": F.sum("n").over(group_window),
            }
        )
    )
    target_buckets = histogram.select(
        "*", posexplode(array(*ranks_fn(col("size")))).alias("which", "rank")
    )
    target_buckets = target_buckets.where(contains_rank).drop("n", "size")

    bucket_window = Window.partitionBy("group", "which").orderBy("value")
    candidates = bucketed_counts.join(target_buckets, ["group", "bucket"])
    ranked_values = candidates.withColumn(
        "before", col("before") + F.sum("n").over(bucket_window) - col("n")
    )
    selected_values = (
        ranked_values.where(contains_rank)
        .groupBy("group")
        .agg(sort_array(collect_list("value")).alias("picked"))
    )
    return selected_values.select("group.*", "picked")


def exact_medians(
    value_counts: DataFrame, group_cols: Sequence[str], width: int
) -> DataFrame:
    """Return the ``median`` of each group in ``value_counts``, averaging the middle two values for an even size."""
    middle_values = values_at_ranks(
        value_counts,
        group_cols,
        lambda size: [shiftright(size - 1, 1), shiftright(size, 1)],
        width,
    )
    return middle_values.select(
        *group_cols, ((col("picked")[0] + col("picked")[1]) / 2).alias("median")
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int, width: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each non-null integer measure, in a column named after the measure.

    The score is 1 plus ``levels`` times the fraction of rows with a smaller value, rounded down, so ties get
    the same score. Only the few quantile boundaries are attached to the input, which is scanned twice.
    """
    measure_array = array(*(measure.cast("bigint") for measure in measures.values()))
    measure_values = df.select(posexplode(measure_array).alias("measure", "value"))
    value_counts = measure_values.groupBy("measure", "value").agg(count("*").alias("n"))

    def get_boundary_ranks(size: Column) -> list[Column]:
        return [
            call_function("div", size * level - 1, lit(levels))
            for level in range(1, levels)
        ]

    boundaries = values_at_ranks(value_counts, ["measure"], get_boundary_ranks, width)
    boundaries_by_measure = boundaries.agg(
        sort_array(collect_list(struct("measure", "picked")))["picked"]
    )

    def compute_score(index: int, measure: Column) -> Column:
        above_boundary_flags = (
            measure > col("_boundaries")[index][level] for level in range(levels - 1)
        )
        return sum((is_above.cast("int") for is_above in above_boundary_flags), lit(1))

    scores = {
        name: compute_score(index, measure)
        for index, (name, measure) in enumerate(measures.items())
    }
    return (
        df.withColumn("_boundaries", boundaries_by_measure.scalar())
        .withColumns(scores)
        .drop("_boundaries")
    )
