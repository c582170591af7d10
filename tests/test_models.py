"""Tests for the staging views and marts against hand-calculated results for the small shop dataset."""

from hashlib import md5

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    make_dataframe,
    sort_rows,
    collect_sorted_rows,
)
from tillhouse.errors import SchemaError
from tillhouse.models import jobs
from tillhouse.models.marts import build_fact
from tillhouse.models.staging import Staging, validate_raw_schemas
from tillhouse.sources.inputs import RawTables


def key(natural_key: str) -> str:
    return md5(natural_key.encode()).hexdigest()


def test_dim_customer_normalizes_fields_and_adds_surrogate_keys(spark, flawed_dir):
    assert collect_sorted_rows(jobs.dim_customer(spark, flawed_dir)) == sort_rows(
        [
            (key("c1"), "c1", "u1", "01310", "Monte-Alto", "KV"),
            (key("c2"), "c2", "u2", "20000", "Santa Clara D'Oeste", "ZU"),
            (key("c3"), "c3", "u3", "30000", "Belo Campo", "TQ"),
        ]
    )


def test_dim_date_covers_orders_without_items(spark, flawed_dir):
    dates_df = jobs.dim_date(spark, flawed_dir).select(
        "date_key", "month_name", "day_of_week", "day_name", "is_weekend"
    )
    assert collect_sorted_rows(dates_df) == [
        (20180106, "January", 6, "Saturday", True),
        (20180107, "January", 0, "Sunday", True),
        (20180301, "March", 4, "Thursday", False),
        (20180402, "April", 1, "Monday", False),
    ]


def test_fact_orders_drops_orphan_items_and_leaves_unmatched_lookups_null(
    spark, flawed_dir
):
    assert collect_sorted_rows(jobs.fact_orders(spark, flawed_dir)) == sort_rows(
        [
            (
                key("o1-1"),
                "o1",
                1,
                "delivered",
                key("c1"),
                key("p1"),
                20180107,
                100,
                10,
                70,
            ),
            (
                key("o1-2"),
                "o1",
                2,
                "delivered",
                key("c1"),
                key("p2"),
                20180107,
                50,
                5,
                70,
            ),
            (key("o2-2"), "o2", 2, "canceled", key("c2"), None, 20180301, 70, 0, 70),
            (key("o4-1"), "o4", 1, "delivered", None, key("p1"), 20180106, 30, 3, None),
            (key("o5-1"), "o5", 1, "lost", key("c1"), key("p1"), None, 20, 2, None),
        ]
    )


def test_fact_rebuild_removes_stale_partitions(
    spark, awkward_dir, flawed_dir, tmp_path
):
    jobs.fact_orders(spark, awkward_dir, str(tmp_path))
    assert jobs.fact_orders(spark, flawed_dir, str(tmp_path)).count() == 5


def test_item_keys_are_stable_when_order_item_id_is_double(spark, flawed_dir):
    staging = Staging.from_folder(spark, flawed_dir)
    items_df = staging.raw["order_items"].withColumn(
        "order_item_id", col("order_item_id").cast("double")
    )
    key_dfs = (
        build_fact(source).select("order_item_key")
        for source in (staging.replacing(order_items=items_df), staging)
    )
    assert_same_rows(*key_dfs)


def test_staging_drops_nan_and_null_payment_amounts(spark):
    payments_df = make_dataframe(
        spark,
        "raw_order_payments",
        [{"payment_value": value} for value in (0.0, float("nan"), None)],
    )
    assert collect_sorted_rows(
        Staging({"order_payments": payments_df}).order_payments.select("payment_value")
    ) == [(0.0,)]


def test_schema_validation_reports_all_errors_at_once(spark, flawed_dir):
    raw_tables = dict(
        RawTables(
            spark, flawed_dir, "orders", "customers", "order_items", "order_payments"
        )
    )
    raw_tables["orders"] = (
        raw_tables["orders"].drop("order_status").withColumn("extra", lit(1))
    )
    raw_tables["order_items"] = raw_tables["order_items"].withColumn(
        "price", lit("12,50")
    )
    with pytest.raises(SchemaError) as exc_info:
        validate_raw_schemas(raw_tables)
    assert (
        str(exc_info.value)
        == "orders.order_status is missing; table products is missing; order_items.price is string"
    )
