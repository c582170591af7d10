"""Streaming query runner and shared ``foreachBatch`` sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.rows import union_all
from tillhouse.session import temporary_settings
from tillhouse.sources import storage
from tillhouse.sources.tables import Partitioning, StoredTable

BATCH_ID_COLUMN = "batch_id"

# Limit the batch size so that a failure reprocesses one batch rather than the entire backlog.
FILES_PER_BATCH = 1_000

_STATE_STORE_CONFIG_PREFIX = "spark.sql.streaming.stateStore"

# Without watermarks, state is never evicted, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_CONFIG_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONFIG_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONFIG_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query or resumes it from ``checkpoint``, a directory on shared storage.

    With a trigger ``interval``, such as "1 minute", the query runs until stopped. Otherwise it processes all
    available data and terminates. ``state_partitions`` is fixed on the first run and defaults to the session's
    shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``batch_fn`` on each micro-batch. It must be idempotent, as the last batch is retried after a crash."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.short_lived_scratch(batch_df.sparkSession):
                batch_fn(batch_df, batch_id)

        spark = stream_df.sparkSession
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with temporary_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def batch_partitioning() -> Partitioning:
    """Return a partition spec with one partition per micro-batch."""
    return Partitioning(BATCH_ID_COLUMN, col(BATCH_ID_COLUMN), rebalance=False)


def append_batch(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch to a table that uses ``batch_partitioning``. A retried batch overwrites its previous output."""
    table.replace_partitions(df.withColumn(BATCH_ID_COLUMN, lit(batch_id)))


def merge_batch(
    table: StoredTable,
    df: DataFrame,
    batch_id: int,
    agg_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch into a small summary table by rewriting it in full. An already merged batch leaves it unchanged."""
    existing_dfs = [table.read()] if table.exists() else []
    if (
        existing_dfs
        and not existing_dfs[0].where(col(BATCH_ID_COLUMN) >= batch_id).isEmpty()
    ):
        # Force evaluation: stateful operators commit their state only when the batch is computed.
        df.write.format("noop").mode("overwrite").save()
    else:
        table.replace(
            agg_fn(union_all([df, *existing_dfs])).withColumn(
                BATCH_ID_COLUMN, lit(batch_id)
            )
        )
