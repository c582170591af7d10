"""Parquet tables that support per-batch key lookups without shuffling the whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse.operators.bloom import build_bloom_filter, filter_possible_matches
from tillhouse.operators.joins import skew_safe_join
from tillhouse.session import create_small_df
from tillhouse.sources import storage

# Broadcast lookup keys up to this measured size to avoid shuffling the other side of the join.
BROADCAST_KEY_BYTES = 32 * 2**20
KEY_OVERHEAD_BYTES = 64

_BUCKET, _BATCH = "key_bucket", "key_batch"
_NUM_BUCKETS = 4096


class KeyedTable:
    """A Parquet table appended to in batches, with each file sorted by the hash bucket of a key column.

    Lookups push a bucket filter down to the scan, which skips the row groups and pages of other buckets. The
    bucket is a data column rather than a partition column, so a small table needs only a few files.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self._spark = spark
        self._path = str(path)
        self._key = key
        self._schema = schema
        self._bucket = pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("int").alias(_BUCKET)

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "KeyedTable":
        """Create a table from ``rows`` in scratch space."""
        table = cls(
            rows.sparkSession,
            storage.scratch_path(rows.sparkSession, f"by-{key}"),
            key,
            rows.schema,
        )
        table.add(rows, batch_id=0)
        return table

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, dropping rows with a null key. A retried batch overwrites its previous output."""
        bucketed_df = rows.where(col(self._key).isNotNull()).select(
            *self._schema.names, self._bucket
        )
        rebalanced_df = bucketed_df.withColumn(_BATCH, lit(batch_id)).hint(
            "rebalance", _BUCKET
        )
        writer = rebalanced_df.sortWithinPartitions(_BATCH, _BUCKET).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._path, "overwrite", partitionBy=_BATCH)

    def matching(self, lookup_df: DataFrame, before_batch: int = 1) -> DataFrame:
        """Return the rows from batches before ``before_batch`` whose key appears in ``lookup_df``.

        Unless the table itself is small enough to broadcast, the keys are measured and broadcast. Keys that exceed
        the broadcast limit stay on the executors: a Bloom filter built from them prefilters the table, so only
        possible matches are shuffled.
        """
        empty_df = create_small_df(self._spark, [], self._schema)
        if not storage.exists(self._spark, self._path):
            return empty_df
        read_schema = StructType(
            [*self._schema, *StructType.fromDDL(f"{_BUCKET} int, {_BATCH} bigint")]
        )
        table_df = (
            self._spark.read.schema(read_schema)
            .parquet(self._path)
            .where(col(_BATCH) < before_batch)
        )
        keys_df = lookup_df.select(self._key, self._bucket).dropna().distinct()
        if storage.is_broadcastable(table_df):
            return table_df.join(keys_df, self._key, "left_semi").select(
                self._schema.names
            )

        key_bytes = F.sum(
            octet_length(col(self._key).cast("string")) + KEY_OVERHEAD_BYTES
        )
        sizes = dict(keys_df.groupBy(_BUCKET).agg(key_bytes).collect())
        return (
            self._fetch(
                table_df, lookup_df.select(self._key).dropna().distinct(), sizes
            )
            if sizes
            else empty_df
        )

    def _fetch(
        self, table_df: DataFrame, keys_df: DataFrame, sizes: dict[int, int]
    ) -> DataFrame:
        """Return the rows matching the distinct keys in ``keys_df``. ``sizes`` holds the key bytes per bucket."""
        in_range = col(_BUCKET).between(min(sizes), max(sizes))
        is_sparse = len(sizes) < (max(sizes) - min(sizes)) / 2
        table_df = table_df.where(
            f"{_BUCKET} IN ({', '.join(map(str, sizes))})" if is_sparse else in_range
        )
        if sum(sizes.values()) <= BROADCAST_KEY_BYTES:
            keys_df = broadcast(keys_df)
        else:
            table_df = filter_possible_matches(
                table_df, build_bloom_filter(keys_df, self._key), self._key
            )
            # Force a sort-merge join: the planner uses compressed file sizes and might still broadcast the keys.
            keys_df = keys_df.hint("merge")
        return skew_safe_join(table_df, keys_df, self._key, "left_semi").select(
            self._schema.names
        )
