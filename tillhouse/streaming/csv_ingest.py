"""Streaming ingestion of CSV files from a landing directory."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.csv_files import day_in_path, read_csv
from tillhouse.sources.csv_records import dated_schema
from tillhouse.sources.tables import StoredTable
from tillhouse.streaming.runner import (
    FILES_PER_BATCH,
    StreamRunner,
    append_batch,
    batch_partitioning,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class CsvIngestStream:
    """Appends each CSV file under a directory to a table exactly once. Files must be added atomically.

    Columns are resolved from each file's header, and ``export_date`` is parsed from the file path.
    Malformed records are dropped and unparseable fields become null. The stream contains only the paths of new
    files, at most ``files_per_batch`` per micro-batch, and each batch reads them the same way as the daily load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        path: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        self._arrivals = reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "path"
        )
        self._columns = columns
        self._table = StoredTable(spark, path, batch_partitioning())

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the stream."""
        return runner.for_each_batch(self._arrivals, self._load)

    def read(self) -> DataFrame:
        """Return the rows ingested so far."""
        return self._table.read_or_empty(dated_schema(self._columns))

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        paths = [_escape_glob(row.path) for row in files_df.collect()]
        if paths:
            records = read_csv(self._table.spark, paths).labelled(
                export_date=day_in_path("file")
            )
            append_batch(
                self._table, records.typed(self._columns, "export_date"), batch_id
            )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
