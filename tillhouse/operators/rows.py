"""Helpers to union, count, sum and repeat rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tillhouse.functions import ColumnOrName, sql_literal

_REPEAT_BLOCK_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, including empty tables, with its name in ``name_col`` and its count in ``n_rows``."""
    return union_all(
        df.selectExpr(f"{sql_literal(name)} AS {name_col}", "count(*) AS n_rows")
        for name, df in tables.items()
    )


def sum_by(
    df: DataFrame, group_cols: Iterable[ColumnOrName], measures: Iterable[str]
) -> DataFrame:
    """Sum each measure per group, keeping the original column names."""
    return df.groupBy(*group_cols).agg(*(F.sum(name).alias(name) for name in measures))


def find_duplicate_values(
    df: DataFrame, column: str, count_col: str = "n_records"
) -> DataFrame:
    """Return the non-null values that occur more than once in a column, with their row counts."""
    value_counts = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )
    return value_counts.where(col(count_col) > 1)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be at least 1), numbering the copies from 1 in ``index_col``.

    Rows are exploded in blocks so that a very large count never produces a single huge array.
    """
    blocks = df.withColumn(
        index_col, explode(sequence(lit(1), count_col, lit(_REPEAT_BLOCK_SIZE)))
    )
    block_end = least(col(index_col) + (_REPEAT_BLOCK_SIZE - 1), count_col)
    return blocks.withColumn(index_col, explode(sequence(index_col, block_end)))
