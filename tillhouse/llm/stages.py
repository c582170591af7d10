"""Checkpoint the output of pipeline stages so that an interrupted run can resume."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import DataError
from tillhouse.session import create_small_df
from tillhouse.sources import storage
from tillhouse.sources.inputs import TABLE_SUFFIX

_INPUTS_MANIFEST = "inputs.json"


class StageStore:
    """A checkpoint directory with the Parquet output of each completed stage. Supports one writer at a time.

    Each attempt writes to a new subdirectory and commits it with a manifest once the write completes. Partial
    output from an interrupted attempt is therefore never read, and nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def claim_for(self, data_dir: str, tables: Sequence[str]) -> None:
        """Record the input tables on first use. Raise ``DataError`` if their paths, file counts or sizes change."""
        paths = [
            storage.qualify_path(
                self.spark, storage.join_path(data_dir, table + TABLE_SUFFIX)
            )
            for table in tables
        ]
        inputs = {path: list(storage.folder_size(self.spark, path)) for path in paths}
        if not self._has(_INPUTS_MANIFEST):
            storage.write_json_file(self.spark, self.folder, _INPUTS_MANIFEST, inputs)
        elif (
            storage.read_json_file(self.spark, self.folder, _INPUTS_MANIFEST) != inputs
        ):
            raise DataError(
                f"{self.folder} holds the results of other input; choose a new folder"
            )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed output, computing it only if no earlier run completed the stage."""
        if not self._has(f"{stage}.json"):
            df = compute()
            attempt_dir = f"{stage}-{uuid.uuid4().hex[:12]}"
            df.write.parquet(storage.join_path(self.folder, attempt_dir))
            manifest = {"folder": attempt_dir, "schema": df.schema.jsonValue()}
            storage.write_json_file(self.spark, self.folder, f"{stage}.json", manifest)
        return self._read(stage)[0]

    def report(self, stages: Sequence[str]) -> DataFrame:
        """Return ``stage``, ``n_rows`` and ``folder`` for each of the given stages that has completed."""
        completed = {
            stage: self._read(stage) for stage in stages if self._has(f"{stage}.json")
        }
        rows = [
            (stage, df.count(), folder) for stage, (df, folder) in completed.items()
        ]
        return create_small_df(
            self.spark, rows, "stage string, n_rows long, folder string"
        )

    def _has(self, manifest_name: str) -> bool:
        return storage.exists(self.spark, storage.join_path(self.folder, manifest_name))

    def _read(self, stage: str) -> tuple[DataFrame, str]:
        manifest = storage.read_json_file(self.spark, self.folder, f"{stage}.json")
        folder = storage.join_path(self.folder, manifest["folder"])
        return (
            self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
                folder
            ),
            folder,
        )
