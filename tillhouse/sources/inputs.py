"""Readers for the input directory, which has one Parquet file or directory per table, named ``<table>.parquet``.

A warehouse stores its raw tables in the same layout, so every job can also use them as input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import join_path
from tillhouse.sources.tables import SINGLE_PARTITION_COLUMN

RAW_PREFIX, TABLE_SUFFIX = "raw_", ".parquet"


def raw_table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in the input directory, given its short name, such as ``orders``."""
    return join_path(data_dir, RAW_PREFIX + name + TABLE_SUFFIX)


def read_input_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the input directory."""
    return spark.read.parquet(join_path(data_dir, table_name + TABLE_SUFFIX)).drop(
        SINGLE_PARTITION_COLUMN
    )


class RawTables(dict[str, DataFrame]):
    """The ``raw_*`` tables of an input directory, keyed by short name. Loads all five unless ``names`` is given.

    Loading a table lists its files and reads a Parquet footer, so the tables are loaded concurrently.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *names: str):
        self._data_dir = data_dir
        names = names or tuple(RAW_SCHEMAS)
        tables = run_concurrently(
            spark,
            lambda name: read_input_table(spark, data_dir, RAW_PREFIX + name),
            names,
        )
        super().__init__(zip(names, tables, strict=True))

    def path(self, name: str) -> str:
        """Return the path of the raw table with the given short name."""
        return raw_table_path(self._data_dir, name)
