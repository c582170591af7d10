"""Merge-on-read tables whose update cost scales with the changes rather than the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.incremental.merge import (
    VERSION_COLUMNS,
    get_latest_per_key,
    merge_latest,
    add_null_version_columns,
)
from tillhouse.operators.bloom import with_keys, without_keys
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import union_all
from tillhouse.sources import storage
from tillhouse.sources.tables import Partitioning, StoredTable

# Compact once the change log reaches both this size and this fraction of the base table, which amortizes the
# rewrite cost. For the same reason, the fraction also applies to each partition individually.
COMPACTION_BYTES = 64 * 2**20
COMPACTION_SHARE = 0.2

_MERGE = "merge_no"
_IS_ROW = "is_row"
_PARTITION = "_partition"


class MergeOnReadTable:
    """The latest version of each key, stored as a ``base`` table and a ``changes`` log under one directory.

    A merge only appends to the log and scans no existing data. Reads resolve the latest version of each key,
    so redelivered, duplicate and out-of-order batches do not affect the result. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        partitioning: Partitioning | None = None,
    ):
        self.spark, self.key = spark, key
        self.base = StoredTable(spark, storage.join_path(path, "base"), partitioning)
        self.changes = StoredTable(spark, storage.join_path(path, "changes"))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.base.exists()

    def create(self, rows: DataFrame) -> None:
        """Write the initial rows, which any update supersedes. Keys may be duplicated or null."""
        self.base.replace(add_null_version_columns(rows))

    def merge(
        self,
        updates: DataFrame,
        to_rows: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert the latest update per non-null key, replacing all its rows unless their version is equal or newer.

        Updates are table rows with ``VERSION_COLUMNS``, unless ``to_rows`` maps each to zero or more such rows.
        In that case a marker is also logged per update, which acts as a tombstone if the update yields no rows.
        """
        with storage.short_lived_scratch(self.spark):
            latest_updates = get_latest_per_key(updates, self.key)
            if to_rows:
                latest_updates = storage.materialize(latest_updates, "winners")
                entries = union_all(
                    [
                        to_rows(latest_updates).withColumn(_IS_ROW, lit(True)),
                        latest_updates[[self.key, *VERSION_COLUMNS]],
                    ]
                )
            else:
                entries = latest_updates.withColumn(_IS_ROW, lit(True))
            # The file count only increases, so a retried merge supersedes a partially written attempt.
            merge_no, _ = storage.folder_size(self.spark, self.changes.path)
            entries = entries.select(
                *self.base.read().columns, _IS_ROW, lit(merge_no).alias(_MERGE)
            )
            self.changes.append(entries.hint("rebalance") if to_rows else entries)

        log_bytes = self._bytes_of(self.changes)
        if (
            log_bytes >= COMPACTION_BYTES
            and log_bytes >= COMPACTION_SHARE * self._bytes_of(self.base)
        ):
            self.compact(COMPACTION_SHARE)

    def read(self) -> DataFrame:
        """Return the current snapshot with ``VERSION_COLUMNS``, which are null for rows that were never updated."""
        base = self.base.read()
        if not self.changes.exists():
            return base
        change_log = self.changes.read()
        versions = union_all(
            [change_log, base.where(col(VERSION_COLUMNS[-1]).isNotNull())]
        )
        newer_versions = self._latest(versions).where(col(_MERGE).isNotNull())
        unchanged = without_keys(base, newer_versions.select(self.key), self.key)
        return union_all([unchanged, self._rows_of(change_log, newer_versions)]).select(
            base.columns
        )

    def compact(self, min_change_ratio: float = 0.0) -> None:
        """Compact the change log into the affected base partitions. An interrupted run loses no data.

        Partitions whose ratio of changes to rows is below ``min_change_ratio`` are skipped and their keys stay in
        the log, unless that would defer most of the log's keys.
        """
        if not self.changes.exists():
            return
        change_log = self.changes.read()
        order_cols = [*VERSION_COLUMNS, _MERGE, _IS_ROW]
        join_keys = [self.key, _MERGE]
        entries = change_log.select(
            self.key,
            *order_cols,
            self.base.partitioning.value.cast("int").alias(_PARTITION)
        )
        with storage.short_lived_scratch(self.spark):
            latest = storage.materialize(
                get_latest_per_key(entries, self.key, order_cols), "latest"
            )
            deferred = (
                self._scattered(latest, min_change_ratio)
                if min_change_ratio
                else latest.limit(0)
            )
            to_compact = without_keys(latest, deferred.select(self.key), self.key)
            merge_latest(
                self.base,
                to_compact,
                self.key,
                VERSION_COLUMNS,
                lambda updates: self._rows_of(change_log, updates),
                _PARTITION,
            )
            # The file count resets here, so renumber each key's retained merge to sort before all future merges.
            retained_log = skew_safe_join(
                change_log, deferred.select(join_keys), join_keys, "left_semi"
            ).withColumn(_MERGE, lit(0))
            self.changes.replace(retained_log.select(change_log.columns))

    def _scattered(self, latest: DataFrame, min_change_ratio: float) -> DataFrame:
        """Return entries whose old or new partition has too few changes to compact, or none if most entries qualify."""
        base_keys = self.base.scan().select(
            self.key, col(self.base.partition_column).alias(_PARTITION)
        )
        superseded = with_keys(base_keys, latest.select(self.key), self.key)
        partition_changes = storage.materialize(
            superseded.union(latest.select(base_keys.columns)), "moves"
        )
        row_counts, change_counts = (
            dict(df.groupBy(_PARTITION).count().collect())
            for df in (base_keys, partition_changes)
        )
        cold_partitions = [
            partition
            for partition, count in change_counts.items()
            if count < min_change_ratio * row_counts.get(partition, 0)
        ]
        keys = (
            partition_changes.where(col(_PARTITION).isin(cold_partitions))
            .select(self.key)
            .distinct()
        )
        deferred = storage.materialize(with_keys(latest, keys, self.key), "scattered")
        return deferred if 2 * deferred.count() <= latest.count() else latest.limit(0)

    def _bytes_of(self, table: StoredTable) -> int:
        return storage.folder_size(self.spark, table.path)[1]

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = versions.groupBy(self.key).agg(
            F.max(struct(*VERSION_COLUMNS, _MERGE)).alias("latest")
        )
        return latest.select(self.key, "latest.*")

    def _rows_of(self, change_log: DataFrame, chosen: DataFrame) -> DataFrame:
        join_keys = [self.key, _MERGE]
        return skew_safe_join(
            change_log.where(_IS_ROW), chosen.select(join_keys), join_keys, "left_semi"
        )
