"""Merge changed rows into a stored table. Merges are idempotent and order-independent."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    max_by,
    octet_length,
    sort_array,
    struct,
)

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.dates import month_start
from tillhouse.operators.bloom import (
    build_bloom_filter,
    filter_possible_matches,
    filter_definite_misses,
    with_keys,
    without_keys,
)
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.keyed import BROADCAST_KEY_BYTES, KEY_OVERHEAD_BYTES
from tillhouse.sources.storage import materialize, short_lived_scratch
from tillhouse.sources.tables import StoredTable

# Updates to the same key are ordered by these columns; the highest version takes precedence.
VERSION_COLUMNS = ("changed_at", "update_id")

_KEY_COLUMN = "_key"


def add_null_version_columns(rows: DataFrame) -> DataFrame:
    """Add null version columns, so that any update supersedes these rows."""
    return rows.selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS changed_at", "bigint(NULL) AS update_id"
    )


def get_latest_per_key(
    updates: DataFrame, key: str, version: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Return the full row of the latest update for each non-null key."""
    payload = struct(*(name for name in updates.columns if name != key))
    keyed_updates = updates.where(col(key).isNotNull())
    latest_updates = keyed_updates.groupBy(key).agg(
        max_by(payload, struct(*version)).alias("winner")
    )
    return latest_updates.select(key, "winner.*").select(updates.columns)


def split_into_monthly_batches(updates: DataFrame) -> list[DataFrame]:
    """Split updates by calendar month of ``sent_at``, oldest first. Range filters allow predicate pushdown."""
    sent_at = col("sent_at")
    months = sorted(
        month for (month,) in updates.select(month_start(sent_at)).distinct().collect()
    )
    bounds = ((lit(month), add_months(lit(month), 1)) for month in months)
    return [
        updates.where((sent_at >= start) & (sent_at < end)) for start, end in bounds
    ]


def merge_latest(
    table: StoredTable,
    updates: DataFrame,
    key: str,
    version: Sequence[str] = VERSION_COLUMNS,
    to_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition: ColumnOrName | None = None,
) -> int:
    """Upsert the latest update per key, replacing all its existing rows unless their version is equal or newer.

    The table must store the version columns. Updates must have its partitioning inputs unless ``partition`` is given.
    ``to_rows`` maps each applied update to zero or more table rows. Only partitions that lose or gain rows are
    rewritten; the others are scanned for just the key and version. Returns the number of updates applied.
    """
    observation = Observation()
    newer_updates = _filter_newer_updates(table, updates, key, version).observe(
        observation,
        count("*").alias("applied"),
        F.sum(octet_length(col(key).cast("string")) + KEY_OVERHEAD_BYTES).alias(
            "key_bytes"
        ),
        array_distinct(flatten(collect_set(sort_array("_partitions")))).alias("left"),
        collect_set(table.partitioning.value if partition is None else partition).alias(
            "entered"
        ),
    )
    with short_lived_scratch(table.spark):
        newer_updates = materialize(newer_updates.select(updates.columns), "winners")
        metrics = observation.get
        if metrics["applied"]:
            affected_partitions = {*metrics["left"], *metrics["entered"]}
            existing_rows = (
                table.scan()
                .where(col(table.partition_column).isin(*affected_partitions))
                .drop(table.partition_column)
            )
            new_rows = to_rows(newer_updates).select(existing_rows.columns)
            keys = newer_updates.select(key)
            if metrics["key_bytes"] <= BROADCAST_KEY_BYTES:
                table.replace_partitions(
                    new_rows,
                    affected_partitions,
                    kept=_exclude_keys(existing_rows, broadcast(keys), key),
                )
            else:
                bloom = build_bloom_filter(keys, key)
                false_positives = _exclude_keys(
                    filter_possible_matches(existing_rows, bloom, key), keys, key
                )
                table.replace_partitions(
                    false_positives.union(new_rows),
                    affected_partitions,
                    kept=filter_definite_misses(existing_rows, bloom, key),
                )
    return metrics["applied"]


def insert_new(table: StoredTable, source_df: DataFrame, key: ColumnOrName) -> None:
    """Insert one full row for each non-null key missing from the table. Existing rows are never modified.

    New and duplicate rows are detected from the keys alone, so an overlapping source costs little more than
    processing its keys and new rows. ``source_df`` is evaluated several times and must be deterministic.
    """
    candidates = source_df.withColumn(_KEY_COLUMN, as_column(key)).where(
        col(_KEY_COLUMN).isNotNull()
    )
    with short_lived_scratch(table.spark):
        if table.exists():
            existing_keys = table.read().select(
                as_column(key)
                .cast(candidates.schema[_KEY_COLUMN].dataType)
                .alias(_KEY_COLUMN)
            )
            new_key_bloom = materialize(
                build_bloom_filter(
                    _count_source_rows_per_key(candidates, existing_keys).where(
                        "NOT is_stored"
                    ),
                    _KEY_COLUMN,
                ),
                "lacking",
            )
            candidates, existing_keys = filter_possible_matches(
                candidates, new_key_bloom, _KEY_COLUMN
            ), filter_possible_matches(existing_keys, new_key_bloom, _KEY_COLUMN)
        else:
            existing_keys = candidates.limit(0)
        conflicts = materialize(
            _count_source_rows_per_key(candidates, existing_keys).where(
                "offers + int(is_stored) > 1"
            ),
            "clashes",
        )
        unique_rows = without_keys(
            candidates, conflicts.select(_KEY_COLUMN), _KEY_COLUMN
        ).drop(_KEY_COLUMN)
        duplicates = with_keys(
            candidates,
            conflicts.where("NOT is_stored").select(_KEY_COLUMN),
            _KEY_COLUMN,
        )
        deduplicated = (
            duplicates.groupBy(_KEY_COLUMN)
            .agg(F.min(struct(*source_df.columns)).alias("row"))
            .select("row.*")
        )
        table.append(unique_rows.union(deduplicated))


def _count_source_rows_per_key(
    source_df: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Return each key in either input with its source row count (``offers``) and an ``is_stored`` flag."""
    keys = source_df.selectExpr(_KEY_COLUMN, "false AS is_stored").union(
        existing_keys.selectExpr(_KEY_COLUMN, "true")
    )
    is_stored = col("is_stored")
    return keys.groupBy(_KEY_COLUMN).agg(
        count_if(~is_stored).alias("offers"), bool_or(is_stored).alias("is_stored")
    )


def _exclude_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return skew_safe_join(rows, keys, key, "left_anti").select(rows.columns)


def _filter_newer_updates(
    table: StoredTable, updates: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Return each key's latest update if newer than any stored version, with the ``_partitions`` of its existing rows."""
    matched_rows = with_keys(table.scan(), updates.select(key).distinct(), key)
    # Compare against each key's oldest row, so a retry completes a merge that replaced only some partitions.
    stored_versions = matched_rows.groupBy(key).agg(
        F.min(struct(*version)).alias("_stored_version"),
        collect_set(table.partition_column).alias("_partitions"),
    )
    is_newer = col("_stored_version").isNull() | (
        struct(*version) > col("_stored_version")
    )
    return (
        get_latest_per_key(updates, key, version)
        .join(stored_versions, key, "left")
        .where(is_newer)
    )
