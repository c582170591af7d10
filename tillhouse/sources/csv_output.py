"""Lossless CSV output: exports with a header, and headerless bulk-load files.

Spark's defaults would trim surrounding whitespace, escape with backslashes and truncate timestamps to milliseconds.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions import quoted
from tillhouse.functions.csv_fields import NULL_MARKER, parse_field
from tillhouse.schemas import TEXT

# Each bulk file is read by a single task, so cap its size at write time.
ROWS_PER_BULK_FILE = 500_000

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files, each with a header, to a new directory. Nulls are written as empty fields."""
    df.write.options(**_CSV_OPTIONS, timestampNTZFormat=_TIME_FORMAT).csv(
        path, header=True
    )


def write_bulk_files(df: DataFrame, path: str) -> None:
    r"""Write headerless files to a new directory, with ``\N`` for null as database bulk loaders expect.

    Strings that match a null marker are also written as null, so ``\N`` is never ambiguous. All other
    strings are quoted, which also prevents a leading U+FEFF from being read as the file's byte order mark.
    """
    fields_sql = ", ".join(
        _bulk_field_sql(quoted(name), data_type) for name, data_type in df.dtypes
    )
    lines = df.selectExpr(f"concat_ws(',', {fields_sql})")
    lines.write.option("maxRecordsPerFile", ROWS_PER_BULK_FILE).text(
        path, lineSep=_CSV_OPTIONS["lineSep"]
    )


def read_bulk_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read bulk files using their source table's schema. A malformed record fails the read."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, nullValue=NULL_MARKER, multiLine=True, mode="FAILFAST"
    )


def _bulk_field_sql(column: str, data_type: str) -> str:
    quoted_value = (
        f"""concat('"', replace({parse_field(column, TEXT)}, '"', '""'), '"')"""
    )
    return f"coalesce({quoted_value if data_type == TEXT else f'string({column})'}, r'{NULL_MARKER}')"
