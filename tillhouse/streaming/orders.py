"""Streaming jobs for order updates and payments.

Updates may be duplicated or arrive out of order, and a payment may arrive any time before or after its
order. A watermark would drop such rows, so these streams retain their state indefinitely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_DAY, to_date, micros_between
from tillhouse.incremental.merge import VERSION_COLUMNS
from tillhouse.models.staging import Staging
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import union_all
from tillhouse.quality.rules import accepted_values
from tillhouse.schemas import ORDER_STATUSES
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.storage import join_path
from tillhouse.sources.tables import StoredTable
from tillhouse.streaming.runner import (
    BATCH_ID_COLUMN,
    StreamRunner,
    append_batch,
    batch_partitioning,
    merge_batch,
)

LATENESS_THRESHOLD_MICROS = MICROS_PER_DAY


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """In update mode, emit each batch's distinct rows with a running ``n_copies`` count and an ``is_new`` flag.

    Streaming ``dropDuplicates`` has no map-side combine, so a burst of duplicates would all go to one task. An
    aggregation avoids this skew. ``current_timestamp`` is the batch timestamp, which stays the same on retry.
    """
    grouped = df.withColumn("seen_at", current_timestamp()).groupBy(df.columns)
    return grouped.agg(
        count("*").alias("n_copies"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
    )


class OrderStatusStream:
    """Maintains each order's current status, distinct update count and first change time.

    Each batch appends one row per changed order without reading the table. These rows are aggregated on read.
    """

    def __init__(self, updates: DataFrame, path: str):
        valid_df = updates.where(col("order_id").isNotNull()).select(
            "order_id", "order_status", *VERSION_COLUMNS
        )
        new_df = deduplicate_with_counts(valid_df).where("is_new")
        self._changes = new_df.selectExpr(
            *valid_df.columns,
            "bigint(1) AS n_updates",
            "changed_at AS first_changed_at",
        )
        self._table = StoredTable(updates.sparkSession, path, batch_partitioning())

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the stream."""
        return runner.for_each_batch(self._changes, self._store, mode="update")

    def read(self) -> DataFrame:
        """Return the order statuses as of the last completed batch."""
        return self._per_order(self._table.read_or_empty(self._changes.schema))

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        append_batch(self._table, self._per_order(changes), batch_id)

    @staticmethod
    def _per_order(changes: DataFrame) -> DataFrame:
        orders = changes.groupBy("order_id").agg(
            F.max(struct(*VERSION_COLUMNS, "order_status")).alias("latest"),
            F.sum("n_updates").alias("n_updates"),
            F.min("first_changed_at").alias("first_changed_at"),
        )
        return orders.select("*", "latest.*").select(changes.columns)


class QualityMonitorStream:
    """Maintains daily counts of total, incomplete, invalid and late order updates."""

    _OF_UPDATES = ("n_updates", "n_missing", "n_invalid", "n_late")

    def __init__(self, updates: DataFrame, path: str):
        flagged_df = updates.select(
            "update_id",
            to_date("changed_at").alias("change_date"),
            lit(True).alias("n_updates"),
            (isnull("order_id") | isnull("customer_id") | isnull("order_status")).alias(
                "n_missing"
            ),
            expr(accepted_values("order_status", ORDER_STATUSES).suspect).alias(
                "n_invalid"
            ),
            (micros_between("changed_at", "sent_at") > LATENESS_THRESHOLD_MICROS).alias(
                "n_late"
            ),
        )
        # Date-only rows count everything received, including duplicates. Full rows count each distinct update once.
        self._counts = deduplicate_with_counts(
            union_all([flagged_df.select("change_date"), flagged_df])
        ).selectExpr(
            "change_date",
            "if(update_id IS NULL, n_copies, 0) AS n_rows",
            *(
                f"bigint((is_new AND {name}) IS TRUE) AS {name}"
                for name in self._OF_UPDATES
            ),
        )
        self._table = StoredTable(updates.sparkSession, path)

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the stream. The table has only one row per day, so each batch rewrites it in full."""
        return runner.for_each_batch(self._counts, self._store, mode="update")

    def read(self) -> DataFrame:
        """Return the daily counts as of the last completed batch."""
        daily_counts = self._table.read_or_empty(self._counts.schema).drop(
            BATCH_ID_COLUMN
        )
        return daily_counts.withColumn(
            "passed", (col("n_missing") == 0) & (col("n_invalid") == 0)
        )

    def _store(self, counts: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.max("n_rows").alias("n_rows"),
            *(F.sum(name).alias(name) for name in self._OF_UPDATES),
        ]
        merge_batch(
            self._table,
            counts,
            batch_id,
            lambda df: df.groupBy("change_date").agg(*agg_exprs),
        )


class PaymentMatchStream:
    """Joins raw orders to their valid payments and appends each pair, regardless of which side arrives first.

    Past events are stored in a table rather than in operator state. Each micro-batch can then use regular batch
    joins, where adaptive query execution (AQE) handles any order ID that becomes skewed at any point.
    """

    def __init__(self, orders: DataFrame, payments: DataFrame, folder: str):
        spark = orders.sparkSession
        staging = Staging({"orders": orders, "order_payments": payments})
        order = struct("order_status", "purchased_at").alias("order")
        payment = struct("payment_sequential", "payment_type", "payment_value").alias(
            "payment"
        )
        self._arrivals = union_all(
            [
                staging.orders.select("order_id", order),
                staging.order_payments.select("order_id", payment),
            ]
        )
        self._arrived = KeyedTable(
            spark, join_path(folder, "arrived"), "order_id", self._arrivals.schema
        )
        self._pairs = StoredTable.under(spark, folder, "pairs", batch_partitioning())

    def start(self, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the stream."""
        return runner.for_each_batch(self._arrivals, self._match)

    def read(self) -> DataFrame:
        """Return the order-payment pairs written so far."""
        return self._pairs.read_or_empty(
            self._paired(self._arrivals, self._arrivals).schema
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self._arrived.matching(batch_df, before_batch=batch_id)
        matched_df = self._paired(batch_df, batch_df.union(history_df)).union(
            self._paired(history_df, batch_df)
        )
        append_batch(self._pairs, matched_df.hint("rebalance"), batch_id)
        self._arrived.add(batch_df, batch_id)

    @staticmethod
    def _paired(order_events: DataFrame, payment_events: DataFrame) -> DataFrame:
        orders = order_events.drop("payment").dropna()
        payments = payment_events.drop("order").dropna()
        return skew_safe_join(orders, payments, "order_id").select(
            "order_id", "order.*", "payment.*"
        )
