"""Apply changed and late-arriving orders to the fact table and restate reported revenue."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions.dates import date_key, month_key, month_start
from tillhouse.functions.money import from_cents, zero_if_null
from tillhouse.incremental.current import MergeOnReadTable
from tillhouse.incremental.merge import VERSION_COLUMNS, get_latest_per_key
from tillhouse.models.marts import build_fact
from tillhouse.models.sales import StagedSales, sales_totals
from tillhouse.models.staging import Staging
from tillhouse.operators.bloom import build_bloom_filter, filter_possible_matches
from tillhouse.operators.joins import choose_join_strategy, skew_safe_join
from tillhouse.operators.rows import union_all
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.storage import materialize, short_lived_scratch
from tillhouse.sources.tables import Partitioning, StoredTable

_PURCHASE_TIME_COLUMN = "order_purchase_timestamp"


def order_partitioning() -> Partitioning:
    """Partition raw orders by purchase month. Most changes affect recent orders, so a merge rewrites few partitions."""
    return Partitioning("purchase_month", month_key(date_key(_PURCHASE_TIME_COLUMN)))


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the raw orders with the latest update per id upserted, replacing all existing rows for that id."""
    latest_updates = get_latest_per_key(updates, "order_id")
    unchanged = skew_safe_join(
        orders, latest_updates.select("order_id"), "order_id", "left_anti"
    )
    return union_all([unchanged, latest_updates]).select(*RAW_SCHEMAS["orders"])


def prune_staging(staging: Staging, updates: DataFrame) -> Staging:
    """Bloom-filter the raw tables to a feed's orders and materialize them, so its batches avoid full table scans."""
    related_tables = _get_related_tables(updates, staging)
    materialized = run_concurrently(
        updates.sparkSession,
        lambda name: materialize(related_tables[name], name),
        related_tables,
    )
    pruned_tables = dict(zip(related_tables, materialized))
    products = _filter_by_keys(
        staging.raw["products"], pruned_tables["order_items"], "product_id"
    )
    return staging.replacing(
        **pruned_tables, products=materialize(products, "products")
    )


def merge_changed_orders(
    fact: MergeOnReadTable, staging: Staging, updates: DataFrame
) -> None:
    """Rebuild the fact rows for a batch of order updates, using ``prune_staging`` output for the batch or its feed."""

    def build_fact_rows(orders: DataFrame) -> DataFrame:
        related_tables = _get_related_tables(orders, staging)
        products = _filter_by_keys(
            staging.raw["products"], related_tables["order_items"], "product_id"
        )
        facts = build_fact(
            staging.replacing(orders=orders, products=products, **related_tables)
        )
        return skew_safe_join(facts, orders[["order_id", *VERSION_COLUMNS]], "order_id")

    fact.merge(updates, build_fact_rows)


def reload_months(
    fact: StoredTable, staging: Staging, updates: DataFrame, months: Collection[date]
) -> None:
    """Overwrite the month partitions for the given dates from the updated orders, even if one ends up empty.

    Other partitions are left untouched, even if their orders have changed.
    """
    partitions = [month.year * 100 + month.month for month in months]
    orders_to_reload = apply_order_updates(staging.raw["orders"], updates).where(
        order_partitioning().value.isin(partitions)
    )
    with short_lived_scratch(fact.spark):
        orders = materialize(orders_to_reload, "orders")
        rebuilt_facts = build_fact(
            staging.replacing(orders=orders, **_get_related_tables(orders, staging))
        )
        fact.replace_partitions(
            union_all([fact.read().limit(0), rebuilt_facts]), partitions
        )


def restated_revenue(staging: Staging, updates: DataFrame) -> DataFrame:
    """Return monthly dashboard revenue and order counts, both as reported and as restated after the updates.

    Sales are aggregated once. Revenue ignores the status, so it is reused to tag rows as reported, restated or both.
    """
    changed_ids = (
        updates.select("order_id").distinct().withColumn("side", lit("reported"))
    )
    original_orders = choose_join_strategy(staging.raw["orders"], "order_id")(
        staging.raw["orders"], changed_ids, "order_id", "left"
    )
    orders = union_all(
        [
            original_orders,
            get_latest_per_key(updates, "order_id").withColumn("side", lit("restated")),
        ]
    )
    sales = StagedSales(
        staging.replacing(
            orders=orders.withColumn("order_status", coalesce("side", lit("both")))
        )
    )
    totals = sales_totals(
        sales.lines("order_status"),
        month_start("full_date").alias("month"),
        "order_status",
    )

    def sum_measure(measure: str, side: str) -> Column:
        return zero_if_null(
            F.sum(when(col("order_status").isin(side, "both"), col(measure)))
        )

    reported = sum_measure("revenue_cents", "reported")
    restated = sum_measure("revenue_cents", "restated")
    monthly_totals = totals.groupBy("month").agg(
        from_cents(reported).alias("reported_revenue"),
        from_cents(restated).alias("restated_revenue"),
        from_cents(restated - reported).alias("revenue_change"),
        sum_measure("orders", "reported").alias("reported_orders"),
        sum_measure("orders", "restated").alias("restated_orders"),
    )
    return monthly_totals.orderBy("month")


def _get_related_tables(orders: DataFrame, staging: Staging) -> dict[str, DataFrame]:
    """Return the orders' raw customers, items and payments. The fact joins drop any Bloom filter false positives."""
    join_keys = {
        "customers": "customer_id",
        "order_items": "order_id",
        "order_payments": "order_id",
    }
    return {
        table: _filter_by_keys(staging.raw[table], orders, key)
        for table, key in join_keys.items()
    }


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Bloom-filter ``df`` by the keys in ``keys_df``. Keys are compared as strings, as in the staging views."""
    df, keys_df = (
        side.withColumn(key, col(key).cast("string")) for side in (df, keys_df)
    )
    return filter_possible_matches(
        df, build_bloom_filter(keys_df.dropna(subset=key), key), key
    )
