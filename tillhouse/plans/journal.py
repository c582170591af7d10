"""Persistent log of a run's steps, used to resume an interrupted run in another process."""

from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources import storage


class Journal:
    """Stores one JSON file per step attempt, and one with the outcome of each completed step."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def attempts(self, step: str) -> int:
        """Return the number of times a step has been started."""
        return sum(
            filename.startswith(f"{step}.attempt-") for filename in self._names()
        )

    def begin(self, step: str) -> None:
        """Record the start of a step attempt."""
        filename = f"{step}.attempt-{self.attempts(step) + 1}.json"
        storage.write_json_file(
            self._spark,
            self._folder,
            filename,
            {"started_at": datetime.now(timezone.utc).isoformat()},
        )

    def finish(self, step: str, outcome: Any) -> None:
        """Record that a step has succeeded, with a small JSON-serializable outcome."""
        storage.write_json_file(self._spark, self._folder, f"{step}.done.json", outcome)

    def is_finished(self, step: str) -> bool:
        """Return whether a step has succeeded."""
        return f"{step}.done.json" in self._names()

    def outcome(self, step: str) -> Any:
        """Return the recorded outcome of a completed step."""
        return storage.read_json_file(self._spark, self._folder, f"{step}.done.json")

    def _names(self) -> list[str]:
        return storage.list_names(self._spark, self._folder)
