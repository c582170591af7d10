"""Test stored tables, scratch space and database loads, with a focus on write failures."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    find_scan_consumers,
)
from tillhouse.session import run_concurrently, temporary_settings
from tillhouse.sources import keyed, storage
from tillhouse.sources.tables import Partitioning, StoredTable


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    return spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('lost task'), id + 100) AS id"
    )


@pytest.fixture(params=["whole", "partitioned"])
def table(spark, request, tmp_path):
    partitioning = (
        Partitioning("parity", col("id") % 2)
        if request.param == "partitioned"
        else None
    )
    return StoredTable(spark, tmp_path / "numbers", partitioning).replace(
        spark.range(3)
    )


def reopen_and_read(table: StoredTable):
    return StoredTable(table.spark, table.path, table.partitioning).read()


def test_failed_overwrite_preserves_existing_rows(table, failing_rows):
    with pytest.raises(Exception, match="lost task"):
        table.replace(failing_rows)
    assert collect_sorted_rows(reopen_and_read(table)) == [(0,), (1,), (2,)]


def test_table_can_be_overwritten_from_itself_with_new_schema(table):
    table.replace(table.read().selectExpr("id * 2 AS id", "'new' AS note"))
    assert collect_sorted_rows(reopen_and_read(table)) == [
        (0, "new"),
        (2, "new"),
        (4, "new"),
    ]


def test_empty_overwrite_persists_schema(table):
    table.replace(table.spark.range(0).selectExpr("id", "'new' AS note"))
    assert (reopen_and_read(table).columns, table.size()) == (["id", "note"], (0, 2))


def test_write_json_file_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_json_file(spark, str(tmp_path), "note.json", {"n": 1})
    with pytest.raises(FileExistsError):
        storage.write_json_file(spark, str(tmp_path), "note.json", {"n": 2})
    assert storage.read_json_file(spark, str(tmp_path), "note.json") == {"n": 1}
    assert storage.list_names(spark, str(tmp_path)) == ["note.json"]


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    path = storage.scratch_path(spark, "probe")
    checkpoint_dir = (
        spark.conf.get(storage.CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(path).is_relative_to(checkpoint_dir)


def test_short_lived_scratch_removes_only_files_created_in_scope(spark):
    def write_scratch_file(_index: int = 0) -> str:
        return storage.materialize(spark.range(1), "probe").inputFiles()[0]

    existing_file = write_scratch_file()
    with storage.short_lived_scratch(spark):
        scoped_files = run_concurrently(spark, write_scratch_file, range(2))
    files = [existing_file, *scoped_files, write_scratch_file()]
    assert [storage.exists(spark, file) for file in files] == [True, False, False, True]


@pytest.mark.parametrize(
    ("n_keys", "limit"),
    [(0, 10**6), (3, 10**6), (3_000, 10**6), (3_000, 150_000), (2, 1)],
)
def test_keyed_table_returns_matches_from_prior_batches_for_any_key_count(
    spark, tmp_path, monkeypatch, n_keys, limit
):
    monkeypatch.setattr(keyed, "BROADCAST_KEY_BYTES", limit)
    df = spark.range(9_000).selectExpr("nullif(id % 4000, 7) AS key", "id")
    table = keyed.KeyedTable(spark, tmp_path / "table", "key", df.schema)
    for batch_id in (0, 0, 1):
        table.add(df, batch_id)
    lookup_keys = spark.range(2 * n_keys).selectExpr("nullif(id div 2, 9) AS key")
    with temporary_settings(spark, NO_BROADCASTS):
        assert_same_rows(
            table.matching(lookup_keys, before_batch=1),
            df.join(lookup_keys, "key", "left_semi"),
        )


def test_lookup_keys_over_size_limit_are_not_broadcast(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(keyed, "BROADCAST_KEY_BYTES", 150_000)
    df = spark.range(9_000).selectExpr("string(id) AS key", "id")
    table = keyed.KeyedTable(spark, tmp_path / "table", "key", df.schema)
    lookup_keys = df.where("id % 3 = 0")
    table.add(df, 0)
    with temporary_settings(spark, NO_BROADCASTS):
        matches = table.matching(lookup_keys)
        plans = [*written_plans, get_physical_plan(matches)]
        assert_same_rows(matches, lookup_keys)
    assert not any(re.search("BroadcastExchange.*string", plan) for plan in plans)
    assert find_scan_consumers(plans, "key_batch") == ["BroadcastHashJoin"]
