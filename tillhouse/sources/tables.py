"""Parquet tables that can be overwritten in full or by partition.

Every write uses dynamic partition overwrite mode. Spark stages the new files and commits them only after all
tasks succeed, so a failed job leaves existing data intact, task retries create no duplicates, and a table can
be overwritten by a query that reads from it. A table with no natural partitioning uses one constant partition.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, lit
from pyspark.sql.types import StructType

from tillhouse.functions import quoted
from tillhouse.session import create_small_df
from tillhouse.sources import storage

SINGLE_PARTITION_COLUMN = "stored_part"
_DEFAULT_PARTITION = 0


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column's name and a non-null integer expression for its value.

    With ``rebalance``, a write first shuffles by the partition column, which coalesces small partitions and splits
    skewed ones across tasks. Otherwise, each task writes one file to every partition it has rows for.
    """

    column: str
    value: Column
    rebalance: bool = True


class StoredTable:
    """A Parquet table stored in a directory.

    Concurrent writers are not supported. An instance caches the schema, file listing and row count of its last
    write, so create a new instance to see another writer's changes.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = str(path)
        self.partitioning = partitioning or Partitioning(
            SINGLE_PARTITION_COLUMN, lit(_DEFAULT_PARTITION), False
        )
        self.partition_column = self.partitioning.column
        self._written_schema: StructType | None = None
        self._written_rows: int | None = None
        self._written_scan: DataFrame | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        directory: str | None,
        name: str,
        partitioning: Partitioning | None = None,
    ) -> "StoredTable":
        """Return the named table under ``directory``, or in scratch space if no directory is given."""
        return cls(spark, storage.output_path(spark, directory, name), partitioning)

    def partitions(self) -> list[int]:
        """Return the partition values that have a directory."""
        prefix = f"{self.partition_column}="
        names = storage.list_names(self.spark, self.path)
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._written_schema is not None or bool(self.partitions())

    def scan(self) -> DataFrame:
        """Read the table with its partition column, which can be filtered on for partition pruning."""
        if self._written_schema is None:
            return self.spark.read.parquet(self.path)
        if self._written_scan is None:
            self._written_scan = self.spark.read.schema(self._written_schema).parquet(
                self.path
            )
        return self._written_scan

    def read(self) -> DataFrame:
        """Read the table without its partition column."""
        return self.scan().drop(self.partition_column)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if the table does not exist yet."""
        return self.read() if self.exists() else create_small_df(self.spark, [], schema)

    def size(self) -> tuple[int, int]:
        """Return the row count and column count, excluding the partition column."""
        n_rows = (
            self.scan().count() if self._written_rows is None else self._written_rows
        )
        return n_rows, len(self._written_schema or self.scan().schema) - 1

    def replace(self, df: DataFrame) -> "StoredTable":
        """Overwrite the table's data and schema, creating the table if needed."""
        self._written_rows = self._write(df, "overwrite", cleared=self.partitions())
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        cleared: Collection[int] = (),
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` or ``kept``, and truncate any others listed in ``cleared``.

        ``kept`` holds existing rows read from these same partitions without a shuffle, so it needs no rebalancing.
        """
        self._write(df, "overwrite", cleared, kept)

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data, creating the table if needed."""
        self._write(df, "append")

    def _write(
        self,
        df: DataFrame,
        mode: str,
        cleared: Collection[int] = (),
        kept: DataFrame | None = None,
    ) -> int:
        column = self.partition_column
        value = self.partitioning.value.cast("int")
        observation = Observation()
        self._written_rows = self._written_scan = None
        if self.partitioning.rebalance:
            df = (
                df.withColumn(column, value)
                .hint("rebalance", column)
                .select(*map(quoted, df.columns))
            )
        if kept is not None:
            df = kept.unionByName(df)
        if column == SINGLE_PARTITION_COLUMN:
            # Add the constant partition column last; otherwise Spark still sorts by it.
            output_df = df.observe(observation, count("*").alias("rows")).withColumn(
                column, value
            )
        else:
            metric_exprs = count("*").alias("rows"), collect_set(column).alias(
                "partitions"
            )
            output_df = df.withColumn(column, value).observe(observation, *metric_exprs)
        output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode, partitionBy=column
        )

        # Dynamic overwrite skips partitions with no new rows. An empty file truncates one and preserves the schema.
        metrics = observation.get
        populated = (
            metrics.get("partitions", [_DEFAULT_PARTITION]) if metrics["rows"] else []
        )
        to_truncate = (
            set(cleared) - set(populated)
            if populated or self.exists()
            else {_DEFAULT_PARTITION}
        )
        for partition in to_truncate:
            df.limit(0).write.mode("overwrite").parquet(
                storage.join_path(self.path, f"{column}={partition}")
            )
        self._written_schema = output_df.schema
        return metrics["rows"]


def overwrite_table(
    df: DataFrame,
    directory: str | None,
    name: str,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Overwrite the named table under ``directory`` (or in scratch space) and read it back."""
    return (
        StoredTable.under(df.sparkSession, directory, name, partitioning)
        .replace(df)
        .read()
    )
