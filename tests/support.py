"""Test helpers for building small input directories and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.definitions import build_sql_query
from tillhouse.functions import to_ddl_schema
from tillhouse.schemas import INPUT_SCHEMAS, INTEGER, NUMBER, TEXT, TIME
from tillhouse.session import run_concurrently

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    TEXT: pa.string(),
    INTEGER: pa.int64(),
    NUMBER: pa.float64(),
    TIME: pa.timestamp("us"),
    "date": pa.date32(),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows),
        StructType.fromDDL(to_ddl_schema(INPUT_SCHEMAS[name])),
    )


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def query(data_dir: str, sql: str, definition: str) -> pa.Table:
    """Run a query with the named library SQL definition available as a CTE."""
    return run_sql(
        data_dir, f"WITH {definition} AS ({build_sql_query(definition)}) FROM ({sql})"
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_job_equals_sql(
    spark: SparkSession,
    job: Callable[[SparkSession, str], DataFrame],
    sql: str,
    data_dirs: Iterable[str],
) -> list[DataFrame]:
    """Check a job against reference SQL on each input directory concurrently, and return the job's results."""

    def run_and_compare(data_dir: str) -> DataFrame:
        result_df = job(spark.newSession(), data_dir)
        assert_same_rows(result_df, run_sql(data_dir, sql))
        return result_df

    return run_concurrently(spark, run_and_compare, data_dirs)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def find_scan_consumers(plans: Iterable[str], column: str) -> list[str]:
    """Return the first join or exchange downstream of each file scan that reads the column."""
    pattern = r"FileScan \S+ \S+|\w*(?:Join|Exchange)"
    nodes = [node for plan in plans for node in ["Result", *re.findall(pattern, plan)]]
    return [consumer for consumer, node in pairwise(nodes) if f"{column}#" in node]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted and type(got) is type(wanted)
