"""Exact column profiles: nulls, distinct values, the most frequent value's rows and ranges."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions import quoted
from tillhouse.operators.rows import union_all
from tillhouse.session import create_small_df

# Values of all columns share one shuffle, each in the first slot that holds its type without loss.
_TYPED_VALUE_COLUMNS = {
    "whole": (IntegralType, "bigint"),
    "number": (NumericType, "double"),
    "time": (TimestampNTZType, "timestamp_ntz"),
    "text": (StringType, "string"),
    "other": (DataType, "string"),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column, from one scan of each table. Values are counted map-side first."""
    columns = [
        (table, field) for table, rows in tables.items() for field in rows.schema
    ]

    def cells_of(table: str) -> DataFrame:
        cells = [
            _unpivot_entry_sql(number, field.name, field.dataType)
            for number, (of, field) in enumerate(columns)
            if of == table
        ]
        return tables[table].selectExpr(
            f"stack({len(cells)}, {', '.join(cells)}) AS (column_no, {', '.join(_TYPED_VALUE_COLUMNS)})"
        )

    values = (
        union_all(map(cells_of, tables))
        .groupBy("column_no", *_TYPED_VALUE_COLUMNS)
        .agg(count("*").alias("n"))
    )
    is_null = expr(" AND ".join(f"{slot} IS NULL" for slot in _TYPED_VALUE_COLUMNS))
    number = coalesce("number", "whole")
    statistics = values.groupBy("column_no").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_null, col("n"))).alias("n_null"),
        count_if(~is_null).alias("n_distinct"),
        F.max(when(~is_null, col("n"))).alias("top_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.max(length("text")).alias("max_length"),
    )
    names = create_small_df(
        values.sparkSession,
        [(number, table, field.name) for number, (table, field) in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    profiled = names.join(broadcast(statistics), "column_no", "left").drop("column_no")
    return profiled.fillna(0, ["n_rows", "n_null", "n_distinct", "top_count"])


def _unpivot_entry_sql(number: int, column: str, data_type: DataType) -> str:
    own = next(
        slot
        for slot, (kind, _) in _TYPED_VALUE_COLUMNS.items()
        if isinstance(data_type, kind)
    )
    slots = [
        f"CAST({quoted(column) if slot == own else 'NULL'} AS {sql})"
        for slot, (_, sql) in _TYPED_VALUE_COLUMNS.items()
    ]
    return ", ".join([str(number), *slots])
