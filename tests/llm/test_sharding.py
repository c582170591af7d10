"""Shards contain every row exactly once, in a reproducible random order."""

import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.sharding import fisher_yates, assign_buckets, write_shuffled_shards


def assert_balanced_and_contiguous(shards, n_shards: int) -> None:
    positions = collect_sorted_rows(shards.select("shard", "slot"))
    sizes = [
        sum(shard == shard_id for shard, _ in positions) for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert positions == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_job_returns_manifest_of_written_rows(
    spark, sample_dir, sample_documents, tmp_path
):
    manifest_df = jobs.shuffled_shards(spark, sample_dir, str(tmp_path))
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in sample_documents}
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert collect_sorted_rows(manifest_df.drop("shard", "slot")) == sort_rows(expected)
    assert_balanced_and_contiguous(manifest_df, 24)
    assert (
        abs(manifest_df.corr("doc_id", "shard")) < 0.12
        and abs(manifest_df.corr("doc_id", "slot")) < 0.12
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


@pytest.mark.parametrize("n_shards", [3, 50])
def test_preserves_all_columns_of_edge_case_rows(spark, tmp_path, n_shards):
    extra_cols = {"slot": lit("old"), "seen": lit(datetime(2024, 3, 10, 12))}
    documents = (
        table(spark, EDGE_CASE_ROWS)
        .withColumns(extra_cols)
        .withColumn("tags", create_map(lit("a"), "doc_id"))
    )
    shards = write_shuffled_shards(documents, str(tmp_path / "shards"), n_shards)
    actual, expected = (
        Counter(map(repr, df.drop("shard", "slot").collect()))
        for df in (shards, documents)
    )
    assert actual == expected
    assert_balanced_and_contiguous(shards, n_shards)


def test_order_depends_on_seed_not_partitioning(spark, tmp_path):
    documents = table(spark, [(i % 150, "x") for i in range(200)]).select(
        "doc_id", "text"
    )
    baseline_df = write_shuffled_shards(documents, str(tmp_path / "a"), 4, seed=1)
    assert_same_rows(
        write_shuffled_shards(documents.repartition(7), str(tmp_path / "b"), 4, seed=1),
        baseline_df,
    )
    assert collect_sorted_rows(
        write_shuffled_shards(documents, str(tmp_path / "c"), 4, seed=2)
    ) != collect_sorted_rows(baseline_df)


def test_duplicate_rows_do_not_skew_buckets(spark, tmp_path):
    documents = table(spark, [(max(i, 1_000), "text") for i in range(3_000)]).select(
        "doc_id", "text"
    )
    _, bucket_counts, _ = assign_buckets(documents, 0, "text", bucket_bytes=1_000)
    assert bucket_counts.agg(F.max("n_rows")).first()[0] < 100
    shards = write_shuffled_shards(
        documents, str(tmp_path / "shards"), 7, bucket_bytes=1_000
    )
    assert_same_rows(shards.select("doc_id", "text"), documents)
    assert_balanced_and_contiguous(shards, 7)


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6_000))
    assert len(permutation_counts) == 6 and all(
        880 < count < 1_120 for count in permutation_counts.values()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shuffled_shards(table(spark, []), str(tmp_path / "shards"), 3).collect()
        == []
    )
