"""Fact rows and dashboard aggregates built by joining a stream of order items to the other, static raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import month_start
from tillhouse.models import marts
from tillhouse.models.sales import AMOUNTS, TOTALS, StagedSales, with_amounts
from tillhouse.models.staging import Staging
from tillhouse.operators.rows import sum_by
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources import storage
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import StoredTable
from tillhouse.streaming.runner import BATCH_ID_COLUMN, StreamRunner, merge_batch

_SUMMARY_SCHEMA = "month date, state string, revenue_cents bigint, freight_cents bigint, orders bigint"


class FactStream:
    """Appends facts for incoming raw items to a month-partitioned table, reusing the batch job's transformation.

    The static tables are joined once and stored by join key, so each batch looks up only the rows it needs.
    """

    def __init__(self, items: DataFrame, staging: Staging, path: str):
        customers = marts.build_customer_dimension(staging.customers)
        headers = marts.build_order_headers(
            staging.orders, staging.order_payments, customers
        )
        products = marts.build_product_dimension(staging.products).select(
            "product_id", "product_key"
        )
        df_by_key = {"order_id": headers, "product_id": products}
        self._lookups = run_concurrently(
            items.sparkSession,
            lambda key: KeyedTable.of(df_by_key[key], key),
            df_by_key,
        )
        self._items = staging.replacing(order_items=items).order_items
        self._columns = marts.build_item_facts(
            self._items, headers, products.limit(0)
        ).schema
        self._spark, self._path = items.sparkSession, path

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the stream."""
        return runner.for_each_batch(self._items, self._append)

    def read(self) -> DataFrame:
        """Return the fact rows written so far."""
        if not storage.exists(self._spark, self._path):
            return create_small_df(self._spark, [], self._columns)
        return (
            self._spark.read.schema(self._columns)
            .parquet(self._path)
            .select(self._columns.names)
        )

    def _append(self, items: DataFrame, batch_id: int) -> None:
        """Write a batch's fact rows. A retried batch has the same rows, so it overwrites the same partitions."""
        headers, products = run_concurrently(
            self._spark, lambda table: table.matching(items), self._lookups
        )
        facts = marts.build_item_facts(items, headers, products)
        partition_cols = {
            marts.PURCHASE_MONTH: marts.fact_partitioning().value,
            BATCH_ID_COLUMN: lit(batch_id),
        }
        writer = (
            facts.withColumns(partition_cols)
            .hint("rebalance", marts.PURCHASE_MONTH)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, "overwrite", partitionBy=list(partition_cols)
        )


class MonthlyTrendStream:
    """Maintains revenue, freight and exact order counts by month and state as raw items arrive.

    An order's items may arrive any number of batches apart, so a ledger table tracks the orders already counted.
    A table is used instead of operator state because a stateful query would run its joins without adaptive query
    execution (AQE), which is needed to handle skewed join keys.
    """

    def __init__(self, items: DataFrame, staging: Staging, folder: str):
        spark = items.sparkSession
        self._items = items
        self._lines_of = StagedSales(staging).prepared_for_items("state")
        ledger_schema = items.selectExpr(
            "order_id", "CAST(NULL AS struct<month date, state string>) AS cell"
        ).schema
        self._ledger = KeyedTable(
            spark, storage.join_path(folder, "order_ledger"), "order_id", ledger_schema
        )
        self._summary = StoredTable.under(spark, folder, "monthly_trend")

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the stream."""
        return runner.for_each_batch(self._items, self.add_batch)

    def add_batch(self, items: DataFrame, batch_id: int) -> None:
        """Update the ledger and summary with a batch of raw items, counting each order once per month and state."""
        group_key = struct(month_start("full_date").alias("month"), "state").alias(
            "cell"
        )
        join_keys = ["order_id", "cell"]
        amounts = storage.materialize(
            sum_by(self._lines_of(items), ["order_id", group_key], AMOUNTS), "amounts"
        )
        counted_orders = self._ledger.matching(
            amounts, before_batch=batch_id
        ).withColumn("orders", lit(0))
        amounts = storage.materialize(
            amounts.join(counted_orders, join_keys, "left").fillna({"orders": 1}),
            "amounts",
        )
        self._ledger.add(amounts.where("orders = 1"), batch_id)
        increments = amounts.select("cell.*", *TOTALS)
        merge_batch(
            self._summary,
            increments,
            batch_id,
            lambda df: sum_by(df, ["month", "state"], TOTALS),
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last completed batch."""
        summary = self._summary.read_or_empty(_SUMMARY_SCHEMA)
        return with_amounts(summary).select(
            "month", "state", "revenue", "freight", "orders"
        )
