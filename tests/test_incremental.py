"""Tests that incremental loads are independent of batch order and minimize rewrites."""

from datetime import date, datetime
from pathlib import Path

import pytest
from tests.small_shop import make_dirty_tables
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    find_scan_consumers,
    write_tables,
)
from tillhouse.definitions import build_sql_query
from tillhouse.incremental import current, jobs, merge
from tillhouse.incremental.current import MergeOnReadTable
from tillhouse.incremental.facts import prune_staging, order_partitioning
from tillhouse.incremental.merge import (
    insert_new,
    merge_latest,
    split_into_monthly_batches,
    add_null_version_columns,
)
from tillhouse.models.staging import Staging
from tillhouse.session import temporary_settings
from tillhouse.sources.inputs import read_input_table
from tillhouse.sources.storage import materialize
from tillhouse.sources.tables import StoredTable


def update(update_id: int, order_id: str, purchased_at: datetime) -> dict:
    changed_at = datetime(2018, 6, update_id)
    order_fields = {
        "order_id": order_id,
        "customer_id": "c1",
        "order_purchase_timestamp": purchased_at,
    }
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "sent_at": changed_at,
        "order_status": "shipped",
        **order_fields,
    }


def list_files_by_month(table_path: Path) -> dict[str, set[str]]:
    partitions = table_path.glob("purchase_month=*")
    return {
        partition.name.split("=")[1]: {
            file.name for file in partition.glob("*.parquet")
        }
        for partition in partitions
    }


@pytest.mark.parametrize(
    "broadcast_limit", [merge.BROADCAST_KEY_BYTES, 0], ids=["broadcast", "shuffle"]
)
def test_merge_handles_batches_in_reverse_order(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(merge, "BROADCAST_KEY_BYTES", broadcast_limit)
    table = StoredTable(spark, tmp_path / "orders", order_partitioning())
    table.replace(
        add_null_version_columns(read_input_table(spark, awkward_dir, "raw_orders"))
    )
    for batch_df in reversed(
        split_into_monthly_batches(
            read_input_table(spark, awkward_dir, "order_updates")
        )
    ):
        merge_latest(table, batch_df, "order_id")
    assert_same_rows(
        table.read().drop("changed_at"),
        run_sql(awkward_dir, build_sql_query("orders_upsert")),
    )


def test_merge_rewrites_only_old_and_new_partitions_of_moved_order(
    spark, flawed_dir, tmp_path
):
    table = StoredTable(spark, tmp_path, order_partitioning())
    table.replace(
        add_null_version_columns(read_input_table(spark, flawed_dir, "raw_orders"))
    )
    files_before = list_files_by_month(tmp_path)

    update_df = make_dataframe(
        spark, "order_updates", [update(2, "o2", datetime(2018, 5, 1))]
    )
    assert merge_latest(table, update_df, "order_id") == 1
    files_after = list_files_by_month(tmp_path)
    assert {
        month for month in files_after if files_after[month] != files_before.get(month)
    } == {"201803", "201805"}
    assert collect_sorted_rows(
        table.scan().where("order_id = 'o2'").select("purchase_month")
    ) == [(201805,)]

    stale_update_df = make_dataframe(
        spark, "order_updates", [update(1, "o2", datetime(2018, 1, 1))]
    )
    assert merge_latest(table, update_df.union(stale_update_df), "order_id") == 0
    assert list_files_by_month(tmp_path) == files_after


def test_single_key_merge_does_not_scan_or_rewrite_base_table(
    spark, flawed_dir, tmp_path, written_plans
):
    table = MergeOnReadTable(spark, tmp_path, "order_id")
    table.create(read_input_table(spark, flawed_dir, "raw_orders"))
    files_before = set(tmp_path.rglob("*.parquet"))
    written_plans.clear()
    table.merge(
        make_dataframe(spark, "order_updates", [update(2, "o2", datetime(2018, 5, 1))])
    )
    assert (
        files_before < set(tmp_path.rglob("*.parquet")) and table.changes.size()[0] == 1
    )
    assert written_plans and not any("FileScan" in plan for plan in written_plans)
    assert collect_sorted_rows(table.read().select("order_id", "update_id"))[:3] == [
        ("o1", None),
        ("o2", 2),
        ("o3", None),
    ]


def test_compaction_preserves_results_with_reversed_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    table = MergeOnReadTable(spark, tmp_path, "order_id", order_partitioning())
    table.create(read_input_table(spark, awkward_dir, "raw_orders"))
    batches = split_into_monthly_batches(
        read_input_table(spark, awkward_dir, "order_updates")
    )[::-1]
    for batch_index, batch_df in enumerate([*batches, batches[1]]):
        table.merge(batch_df)
        if batch_index == 1:
            table.compact()
            assert table.changes.size()[0] == 0
    assert_same_rows(
        table.read().drop("changed_at"),
        run_sql(awkward_dir, build_sql_query("orders_upsert")),
    )


def test_compaction_after_every_merge_preserves_fact_rows(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(current, "COMPACTION_BYTES", 0)
    monkeypatch.setattr(current, "COMPACTION_SHARE", 0)
    expected = run_sql(awkward_dir, build_sql_query("fact_orders_merge"))
    assert_same_rows(jobs.fact_orders_merge(spark, awkward_dir), expected)


def test_prune_staging_avoids_full_table_shuffle_for_large_batches(
    spark, flawed_dir, written_plans
):
    staging = Staging.from_folder(spark, flawed_dir)
    with temporary_settings(spark, NO_BROADCASTS):
        pruned = prune_staging(
            staging,
            make_dataframe(
                spark, "order_updates", [update(2, "o2", datetime(2018, 5, 1))]
            ),
        )
    for column in ("customer_city", "price", "payment_value", "product_category_name"):
        assert find_scan_consumers(written_plans, column) == ["BroadcastHashJoin"]
    assert_same_rows(pruned.order_items, staging.order_items.where("order_id = 'o2'"))


def test_large_change_log_does_not_shuffle_unchanged_base_rows(
    spark, flawed_dir, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(merge, "BROADCAST_KEY_BYTES", 0)
    table = MergeOnReadTable(spark, tmp_path, "order_id", order_partitioning())
    table.create(read_input_table(spark, flawed_dir, "raw_orders"))
    table.merge(
        make_dataframe(spark, "order_updates", [update(2, "o2", datetime(2018, 5, 1))])
    )
    with temporary_settings(spark, NO_BROADCASTS):
        read_plan = get_physical_plan(table.read())
        rows_before = collect_sorted_rows(table.read())
        written_plans.clear()
        table.compact()
    (compaction_plan,) = (
        plan for plan in written_plans if "LeftAnti" in plan and "order_status" in plan
    )
    for plan in (read_plan, compaction_plan):
        *base_scan_consumers, _ = find_scan_consumers([plan], "order_status")
        assert set(base_scan_consumers) == {"BroadcastHashJoin"}
    assert collect_sorted_rows(table.read()) == rows_before and len(rows_before) == 5


def test_auto_compaction_rewrites_only_partitions_reaching_change_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(current, "COMPACTION_BYTES", 0)
    january = datetime(2018, 1, 1)
    march = datetime(2018, 3, 1)
    purchase_dates = {f"o{i}": march if i < 4 else january for i in range(50)}
    orders = [
        {"order_id": order_id, "order_purchase_timestamp": day}
        for order_id, day in purchase_dates.items()
    ]
    table = MergeOnReadTable(spark, tmp_path, "order_id", order_partitioning())
    table.create(make_dataframe(spark, "raw_orders", orders))
    files_before = list_files_by_month(tmp_path / "base")

    update_ids = {"o1": 1, "o2": 2, "o3": 3, "o4": 4}
    batch_df = make_dataframe(
        spark,
        "order_updates",
        [
            update(update_id, order_id, purchase_dates[order_id])
            for order_id, update_id in update_ids.items()
        ],
    )
    table.merge(batch_df)
    files_after = list_files_by_month(tmp_path / "base")
    assert {
        month for month in files_after if files_after[month] != files_before[month]
    } == {"201803"}
    assert collect_sorted_rows(table.changes.read().select("order_id")) == [("o4",)]

    monkeypatch.undo()
    for step in (lambda: None, lambda: table.merge(batch_df), table.compact):
        step()
        assert collect_sorted_rows(table.read()[["order_id", "update_id"]]) == [
            (order_id, update_ids.get(order_id)) for order_id in sorted(purchase_dates)
        ]


def test_merge_deletes_existing_rows_when_update_produces_none(
    spark, flawed_dir, tmp_path
):
    table = MergeOnReadTable(spark, tmp_path, "order_id")
    table.create(read_input_table(spark, flawed_dir, "raw_orders"))
    table.merge(
        make_dataframe(spark, "order_updates", [update(2, "o2", datetime(2018, 5, 1))]),
        lambda df: df.limit(0),
    )
    for _ in range(2):
        assert collect_sorted_rows(table.read().select("order_id")) == [
            ("o1",),
            ("o3",),
            ("o4",),
            ("o5",),
        ]
        table.compact()


def test_insert_new_filters_overlapping_batches_before_shuffling_full_rows(
    spark, tmp_path, written_plans
):
    source_df = materialize(
        spark.range(500).selectExpr(
            "id", "nullif(id % 400, 7) AS key", "id AS payload"
        ),
        "offered",
    )
    table = StoredTable(spark, tmp_path)
    with temporary_settings(spark, NO_BROADCASTS):
        for batch_df in (source_df.where("id >= 450"), source_df, source_df):
            insert_new(table, batch_df, "key")
    assert set(find_scan_consumers(written_plans, "payload")) == {"BroadcastHashJoin"}
    expected_ids = sorted(
        key + 400 if 50 <= key < 100 else key for key in range(400) if key != 7
    )
    assert collect_sorted_rows(table.read()) == [
        (row_id, row_id % 400, row_id) for row_id in expected_ids
    ]


def test_month_reload_can_empty_partition_and_ignores_changes_to_other_months(
    spark, tmp_path
):
    updates = [
        update(1, "o2", datetime(2018, 1, 9)),
        update(2, "o1", datetime(2018, 1, 9)),
    ]
    data_dir = write_tables(tmp_path, **make_dirty_tables(), order_updates=updates)
    for _ in range(2):
        assert collect_sorted_rows(
            jobs.fact_month_reload(
                spark, data_dir, str(tmp_path / "marts"), [date(2018, 3, 1)]
            )
        ) == [
            (None, "lost", 1, 1, 20),
            (date(2018, 1, 1), "delivered", 3, 2, 180),
        ]


def test_restatement_moves_order_to_new_month_and_adds_late_arriving_order(
    spark, tmp_path
):
    updates = [
        update(1, "o2", datetime(2018, 1, 9)),
        update(2, "o9", datetime(2018, 5, 2)),
    ]
    data_dir = write_tables(tmp_path, **make_dirty_tables(), order_updates=updates)
    assert collect_sorted_rows(jobs.revenue_restatement(spark, data_dir)) == [
        (date(2018, 1, 1), 150, 220, 70, 1, 2),
        (date(2018, 3, 1), 70, 0, -70, 1, 0),
        (date(2018, 5, 1), 0, 40, 40, 0, 1),
    ]
