"""Incremental loads from an input directory, where ``order_updates`` and ``customer_updates`` are change feeds.

Each job writes its table under ``target`` (scratch space by default) and returns the stored data. The
first run does a full load from the raw tables; later runs on the same target update it incrementally.
Feeds have at-least-once delivery, so the jobs finish by replaying their last batch, which must be a no-op.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.dates import date_key, month_key_to_date
from tillhouse.functions.keys import key_bytes
from tillhouse.functions.money import money_sum
from tillhouse.incremental.current import MergeOnReadTable
from tillhouse.incremental.customers import (
    build_address_history,
    join_address_at_purchase,
    upsert_customers,
)
from tillhouse.incremental.facts import (
    merge_changed_orders,
    prune_staging,
    order_partitioning,
    reload_months,
    restated_revenue,
)
from tillhouse.incremental.merge import (
    VERSION_COLUMNS,
    insert_new,
    split_into_monthly_batches,
)
from tillhouse.models.marts import (
    FACT,
    PURCHASE_MONTH,
    build_fact,
    build_customer_dimension,
    fact_partitioning,
)
from tillhouse.models.sales import SALES_TABLES
from tillhouse.models.staging import Staging
from tillhouse.sources.inputs import read_input_table
from tillhouse.sources.storage import materialize, output_path
from tillhouse.sources.tables import StoredTable, overwrite_table

LOAD_CUTOFFS = (date(2023, 9, 1), date(2024, 3, 1), date(2024, 8, 1))
RELOADED_MONTHS = (date(2024, 7, 1), date(2024, 8, 1))


def orders_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw orders and upsert the order feed in monthly batches."""
    table = MergeOnReadTable(
        spark,
        output_path(spark, target, "current_orders"),
        "order_id",
        order_partitioning(),
    )
    if not table.exists():
        table.create(read_input_table(spark, data_dir, "raw_orders"))
    for batch in _read_feed_batches(spark, data_dir, "order_updates"):
        table.merge(batch)
    return table.read().drop("changed_at")


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the customer dimension and upsert the customer feed in monthly batches."""
    table = MergeOnReadTable(
        spark, output_path(spark, target, "current_customers"), "customer_id"
    )
    if not table.exists():
        table.create(
            build_customer_dimension(
                Staging.from_folder(spark, data_dir, "customers").customers
            )
        )
    for batch in _read_feed_batches(spark, data_dir, "customer_updates"):
        upsert_customers(table, batch)
    return table.read().drop("changed_at")


def dim_customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each customer's address history with validity periods (SCD Type 2)."""
    customers = Staging.from_folder(spark, data_dir, "customers").customers
    history = build_address_history(
        customers, read_input_table(spark, data_dir, "customer_updates")
    )
    return overwrite_table(history, target, "dim_customer_history")


def sales_address_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold item with the customer's address at purchase time and their current state."""
    staging = Staging.from_folder(spark, data_dir, "order_items", "orders", "customers")
    return join_address_at_purchase(
        staging, read_input_table(spark, data_dir, "past_customer_updates")
    )


def fact_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load the fact table incrementally, inserting only new item keys and tagging each row with its ``load_no``.

    Runs one load per cutoff over all facts purchased before it, then a final load over all facts.
    """
    facts = materialize(build_fact(Staging.from_folder(spark, data_dir)), "facts")
    batches = [
        facts.where(col("date_key") < date_key(lit(cutoff))) for cutoff in cutoffs
    ] + [facts]
    loads = [
        batch.withColumn("load_no", lit(load_no))
        for load_no, batch in enumerate(batches, 1)
    ]
    table = StoredTable.under(spark, target, "loaded_facts", fact_partitioning())
    for load in _repeat_last_batch(loads):
        insert_new(table, load, key_bytes("order_item_key"))
    return table.read()


def fact_orders_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the fact table, then rebuild only the changed orders' rows for each monthly batch of the order feed."""
    staging = Staging.from_folder(spark, data_dir)
    table = MergeOnReadTable(
        spark,
        output_path(spark, target, "current_facts"),
        "order_id",
        fact_partitioning(),
    )
    if not table.exists():
        table.create(build_fact(staging))
    pruned_staging = prune_staging(
        staging, read_input_table(spark, data_dir, "order_updates")
    )
    for batch in _read_feed_batches(spark, data_dir, "order_updates"):
        merge_changed_orders(table, pruned_staging, batch)
    return table.read().drop(*VERSION_COLUMNS)


def fact_month_reload(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    months: Collection[date] = RELOADED_MONTHS,
) -> DataFrame:
    """Load the fact table, reload the given months from the updated orders, and aggregate by month and status."""
    staging = Staging.from_folder(spark, data_dir)
    table = StoredTable.under(spark, target, FACT, fact_partitioning())
    if not table.exists():
        table.replace(build_fact(staging))
    reload_months(
        table, staging, read_input_table(spark, data_dir, "order_updates"), months
    )

    totals = (
        table.scan()
        .groupBy(PURCHASE_MONTH, "order_status")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("order_id").alias("orders"),
            money_sum("price").alias("revenue"),
        )
    )
    return totals.select(
        month_key_to_date(PURCHASE_MONTH).alias("month"), *totals.columns[1:]
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the order feed changes revenue and order counts for previously reported months."""
    staging = Staging.from_folder(spark, data_dir, *SALES_TABLES)
    return restated_revenue(staging, read_input_table(spark, data_dir, "order_updates"))


def _read_feed_batches(
    spark: SparkSession, data_dir: str, feed: str
) -> list[DataFrame]:
    return _repeat_last_batch(
        split_into_monthly_batches(read_input_table(spark, data_dir, feed))
    )


def _repeat_last_batch(batches: list[DataFrame]) -> list[DataFrame]:
    return batches + batches[-1:]
