"""Shuffle a table into shards of equal row count using a two-pass external shuffle.

The first pass uses a seeded hash to partition records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform permutation (Rao,
1961; Sandelius, 1962), which is split into shards. Bucket counts and sizes are determined up front from
per-hash row counts and byte sizes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.batches import prepare_workers
from tillhouse.llm.columns import named, text_or_empty
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.rows import repeat_rows
from tillhouse.sources.storage import materialize

RECORD_OVERHEAD_BYTES = 8

_MIN_BUCKETS = 512
_HEAVY_HITTER_BUCKET_FRACTION = 1 / 16
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def record_size(text_column: str) -> Column:
    """Estimate a record's size in bytes as its UTF-8 text length plus a fixed overhead for its id."""
    return octet_length(text_or_empty(text_column)).cast("long") + RECORD_OVERHEAD_BYTES


def write_shuffled_shards(
    records: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 0,
    text_column: str = "text",
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write all rows in random order to a new directory as ``shard=N/*.parquet`` and return the written data.

    Adds ``shard`` and ``slot``, a contiguous 0-based index within the shard, replacing any input columns with
    those names. Shard sizes differ by at most one row. The order depends only on the rows and the arguments,
    not on partitioning or retries. Nulls and duplicate rows are preserved. A text larger than ``bucket_bytes``
    produces an oversized bucket, and empty input produces an empty directory.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError("n_shards must be positive and seed must not be negative")
    spark = records.sparkSession
    bucketed, bucket_counts, n_rows = assign_buckets(
        records.drop("shard", "slot"), seed, text_column, bucket_bytes
    )
    bucket_offsets = with_running_totals(
        bucket_counts, ["bucket"], {"end": col("n_rows")}
    )

    prepare_workers(spark)
    schema = StructType(
        [bucketed.schema["record"], StructField("position", LongType())]
    ).toNullable()
    buckets = bucketed.groupBy("bucket").cogroup(bucket_offsets.groupBy("bucket"))
    arrow_schema = to_arrow_schema(schema)
    shuffled = buckets.applyInArrow(
        lambda rows, stats: _shuffle_bucket(rows, stats, seed).cast(arrow_schema),
        schema,
    )

    shard = f"position * {n_shards} div {max(n_rows, 1)}"
    shard_start = f"({shard} * {n_rows} + {n_shards - 1}) div {n_shards}"
    sharded = shuffled.selectExpr(
        "record.*", f"position - {shard_start} AS slot", f"int({shard}) AS shard"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return spark.read.schema(sharded.schema).parquet(output_dir)


def assign_buckets(
    records: DataFrame, seed: int, text_column: str, bucket_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return each ``record`` with its ``bucket``, the ``n_rows`` per bucket, and the total row count.

    Duplicate rows share a hash. Heavy hitters that would fill a significant fraction of a bucket are counted
    map-side, then regenerated and salted with a ``copy`` index so that every bucket fits in memory.
    """
    digests = [_row_hash(records, seed, name).alias(name) for name in _DIGEST_COLUMNS]
    keyed = records.select(
        *digests, struct("*").alias("record"), record_size(text_column).alias("bytes")
    )
    digest_stats = keyed.groupBy(*_DIGEST_COLUMNS).agg(
        count("*").alias("copies"), F.sum("bytes").alias("bytes")
    )
    digest_stats = materialize(digest_stats, "census")
    is_heavy_hitter = (col("copies") > 1) & (
        col("bytes") > bucket_bytes * _HEAVY_HITTER_BUCKET_FRACTION
    )
    n_rows, n_bytes, n_heavy_hitters = (
        digest_stats.agg(F.sum("copies"), F.sum("bytes"), count_if(is_heavy_hitter))
        .fillna(0)
        .first()
    )

    rows = keyed.drop("bytes").withColumn("copy", lit(0).cast("long"))
    key_counts = digest_stats.where(~is_heavy_hitter).withColumn(
        "copy", lit(0).cast("long")
    )
    if n_heavy_hitters:
        heavy_hitters = materialize(
            digest_stats.where(is_heavy_hitter), "heavy-records"
        )
        deduplicated = skew_safe_join(
            rows, heavy_hitters, _DIGEST_COLUMNS
        ).dropDuplicates(_DIGEST_COLUMNS)
        salted = repeat_rows(deduplicated, "copies", "copy").select(*rows.columns)
        rows = skew_safe_join(
            rows, heavy_hitters, _DIGEST_COLUMNS, "left_anti"
        ).unionByName(salted)
        key_counts = key_counts.unionByName(
            repeat_rows(heavy_hitters, "copies", "copy").withColumn("copies", lit(1))
        )

    n_buckets = max(_MIN_BUCKETS, -(-n_bytes // bucket_bytes))
    bucket = pmod(xxhash64(*_DIGEST_COLUMNS, "copy"), lit(n_buckets)).alias("bucket")
    return (
        rows.select("*", bucket),
        key_counts.groupBy(bucket).agg(F.sum("copies").alias("n_rows")),
        n_rows,
    )


def fisher_yates(n: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(n)``."""
    order = list(range(n))
    for i, j in enumerate(rng.integers(np.arange(n), n).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _row_hash(records: DataFrame, seed: int, salt: str) -> Column:
    """Hash all columns. Spark's hash rejects maps and skips nulls, so serialize maps to JSON and add null flags."""
    values = [
        to_json(named(name)) if "map<" in dtype else named(name)
        for name, dtype in records.dtypes
    ]
    return xxhash64(
        lit(seed), lit(salt), *values, *(value.isNull() for value in values)
    )


def _shuffle_bucket(rows: pa.Table, bucket_stats: pa.Table, seed: int) -> pa.Table:
    """Shuffle one bucket, sorting by hash first because the input row order is nondeterministic."""
    [bucket] = bucket_stats.to_pylist()
    if bucket["n_rows"] != len(rows):
        raise ValueError(
            "the rows changed between the census and the shuffle; store them first"
        )
    hash_order = np.lexsort(
        [rows[name].to_numpy() for name in ("copy", *_DIGEST_COLUMNS)]
    )
    order = hash_order[
        fisher_yates(len(rows), np.random.default_rng([seed, bucket["bucket"]]))
    ]
    positions = np.arange(bucket["end"] - len(rows), bucket["end"])
    return pa.table({"record": rows["record"].take(order), "position": positions})
