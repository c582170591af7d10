"""Test that streaming results match batch results despite out-of-order data and replayed micro-batches."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    NO_BROADCASTS,
    make_arrow_table,
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tillhouse.schemas import ORDER_STATUSES
from tillhouse.session import temporary_settings
from tillhouse.sources.storage import scratch_path
from tillhouse.streaming.inbox import create_stream
from tillhouse.streaming.runner import StreamRunner

TABLES = generate_edge_case_tables(seed=1)
UPDATES = list({row["update_id"]: row for row in TABLES["order_updates"]}.values())


def process_available_files(
    spark, base_dir: Path, name: str, data_dir: str | None = None
):
    """Recreate the stream to simulate a restart, process one inbox file per micro-batch and return the output."""
    stream = create_stream(
        spark,
        name,
        str(base_dir / "inbox"),
        str(base_dir / "table"),
        data_dir,
        files_per_batch=1,
    )
    stream.start(
        StreamRunner(str(base_dir / "checkpoint"), state_partitions=2)
    ).awaitTermination()
    return stream.read()


def write_inbox_file(
    base_dir: Path, table: str, batch_id: int, rows: list[dict]
) -> None:
    (base_dir / "inbox" / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        base_dir / "inbox" / table / f"{batch_id}.parquet",
    )


def simulate_crash_before_commit(base_dir: Path, batch_id: int) -> None:
    """Delete a micro-batch's commit log entry to simulate a crash after its output was written."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (base_dir / "checkpoint" / "commits" / name).unlink()


def run_stream_with_crash(
    spark,
    base_dir: Path,
    name: str,
    feeds: dict[str, list[dict]],
    data_dir: str | None = None,
):
    """Return the output of three micro-batches of shuffled rows, simulating a crash before the second commits."""
    shuffled = {
        table: random.Random(3).sample(rows, len(rows)) for table, rows in feeds.items()
    }

    def write_batch(batch_id: int) -> None:
        for table, rows in shuffled.items():
            write_inbox_file(base_dir, table, batch_id, rows[batch_id::3])

    write_batch(0)
    write_batch(1)
    process_available_files(spark, base_dir, name, data_dir)
    simulate_crash_before_commit(base_dir, 1)
    write_batch(2)
    return process_available_files(spark, base_dir, name, data_dir)


def test_order_status_keeps_latest_update_and_cleans_up_scratch_files(spark, tmp_path):
    expected = []
    for order_id in {row["order_id"] for row in UPDATES} - {None}:
        history = sorted(
            (row["changed_at"], row["update_id"], row)
            for row in UPDATES
            if row["order_id"] == order_id
        )
        changed_at, update_id, latest = history[-1]
        expected.append(
            (
                order_id,
                latest["order_status"],
                changed_at,
                update_id,
                len(history),
                history[0][0],
            )
        )

    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    statuses = run_stream_with_crash(
        spark, tmp_path, "order_status", {"order_updates": TABLES["order_updates"]}
    )
    assert collect_sorted_rows(statuses) == sort_rows(expected)
    assert set(scratch_dir.iterdir()) == paths_before


def test_quality_monitor_deduplicates_redelivered_updates(spark, tmp_path):
    expected = []
    for day, n_rows in Counter(
        row["changed_at"].date() for row in TABLES["order_updates"]
    ).items():
        day_updates = [row for row in UPDATES if row["changed_at"].date() == day]
        n_missing = sum(
            None in (row["order_id"], row["customer_id"], row["order_status"])
            for row in day_updates
        )
        n_invalid = sum(
            row["order_status"] not in (None, *ORDER_STATUSES) for row in day_updates
        )
        n_late = sum(
            row["sent_at"] - row["changed_at"] > timedelta(hours=24)
            for row in day_updates
        )
        expected.append(
            (
                day,
                n_rows,
                len(day_updates),
                n_missing,
                n_invalid,
                n_late,
                not n_missing and not n_invalid,
            )
        )
    daily_metrics = run_stream_with_crash(
        spark, tmp_path, "quality_monitor", {"order_updates": TABLES["order_updates"]}
    )
    assert collect_sorted_rows(daily_metrics) == sort_rows(expected)


def test_order_payments_join_matches_batch_result_with_hot_key(spark, tmp_path):
    skewed_payments = [
        {"order_id": "hot", "payment_sequential": n, "payment_value": 1.0}
        for n in range(1_000)
    ]
    feeds = {
        "raw_orders": [*TABLES["raw_orders"], {"order_id": "hot"}, {"order_id": "hot"}],
        "raw_order_payments": TABLES["raw_order_payments"] + skewed_payments,
    }
    data_dir = write_tables(tmp_path, **feeds)
    query = """SELECT order_id, order_status, order_purchase_timestamp AS purchased_at,
                      payment_sequential, payment_type, payment_value
               FROM raw_orders JOIN raw_order_payments USING (order_id) WHERE payment_value >= 0"""
    assert_same_rows(
        run_stream_with_crash(spark, tmp_path, "order_payments", feeds),
        run_sql(data_dir, query),
    )


def test_order_payments_join_handles_skew_on_both_sides_after_restart(spark, tmp_path):
    def ingest_and_count(batch_id: int, n_orders: int, n_payments: int) -> int:
        write_inbox_file(
            tmp_path, "raw_orders", batch_id, [{"order_id": "o1"}] * n_orders
        )
        write_inbox_file(
            tmp_path,
            "raw_order_payments",
            batch_id,
            [{"order_id": "o1", "payment_value": 1.0}] * n_payments,
        )
        return process_available_files(spark, tmp_path, "order_payments").count()

    assert [ingest_and_count(0, 1, 2), ingest_and_count(1, 30, 20_000)] == [
        2,
        31 * 20_002,
    ]
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("name", ["fact_orders", "monthly_trend"])
def test_micro_batch_filters_stored_tables_by_key_before_shuffle(
    spark, awkward_dir, tmp_path, written_plans, name
):
    for batch_id in range(2):
        write_inbox_file(
            tmp_path, "raw_order_items", batch_id, TABLES["raw_order_items"][:20]
        )
    with temporary_settings(spark, NO_BROADCASTS):
        process_available_files(spark, tmp_path, name, awkward_dir)
    plan_nodes = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if re.search("Scan|Join|Exchange", line)
    ]
    consumers = [parent for parent, node in pairwise(plan_nodes) if "key_batch" in node]
    assert len(consumers) >= 4 and all(
        "BroadcastHashJoin" in node and "LeftSemi" in node for node in consumers
    )


def test_csv_ingest_loads_each_file_once_using_its_own_header(spark, tmp_path):
    def write_csv(day: str, name: str, content: str) -> None:
        (tmp_path / "inbox" / "payment_files" / day).mkdir(parents=True)
        (tmp_path / "inbox" / "payment_files" / day / name).write_text(content)

    # The malformed record and the unparseable amount are synthetic test data.
    write_csv(
        "2024-01-01",
        "payments.csv",
        'order_id,payment_value\no1,5\no1,5\no2,"never closed\n',
    )
    process_available_files(spark, tmp_path, "csv_ingest")
    simulate_crash_before_commit(tmp_path, 0)
    write_csv(
        "2024-01-02", "late [1] 100%.csv", 'Payment Value,note,ORDER_ID\n"1,5",x,o3\n'
    )
    loaded = process_available_files(spark, tmp_path, "csv_ingest").select(
        "export_date", "order_id", "payment_value"
    )
    assert collect_sorted_rows(loaded) == [
        (date(2024, 1, 1), "o1", 5),
        (date(2024, 1, 1), "o1", 5),
        (date(2024, 1, 2), "o3", None),
    ]
