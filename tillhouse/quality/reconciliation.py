"""Reconcile raw against dashboard revenue, and billed against paid amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from tillhouse.functions.money import cents, from_cents, zero_if_null
from tillhouse.models.staging import STAGING_VIEWS, Staging
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import find_duplicate_values, sum_by, union_all


def reconcile_revenue(staging: Staging) -> DataFrame:
    """Reconcile raw items with dashboard revenue, accounting for dropped rows and fan-out from duplicate keys.

    Returns one row per outcome, with its raw row count, raw revenue, fact row count and dashboard revenue.
    The joins use pre-aggregated counts, so the fanned-out rows are never materialized.
    """
    items = staging.raw["order_items"].select(
        "order_id",
        "product_id",
        cents("price").alias("price_cents"),
        expr(f"coalesce({STAGING_VIEWS['order_items'].condition}, false)").alias(
            "is_staged"
        ),
    )
    duplicate_products = find_duplicate_values(
        staging.products, "product_id", "product_rows"
    )
    item_fanout = when(col("is_staged"), coalesce("product_rows", lit(1)))
    order_totals = (
        skew_safe_join(items, duplicate_products, "product_id", "left")
        .groupBy("order_id", "is_staged")
        .agg(
            count("*").alias("item_rows"),
            F.sum("price_cents").alias("raw_cents"),
            F.sum(item_fanout).alias("copied_rows"),
            F.sum(item_fanout * col("price_cents")).alias("copied_cents"),
        )
    )
    joined_df = order_totals.join(_join_fanout_per_order(staging), "order_id", "left")

    outcome = (
        when(~col("is_staged"), "bad_amount")
        .when(col("fact_copies").isNull(), "no_order")
        .when(~col("has_date"), "no_date")
        .when(col("sales_copies").isNull(), "no_customer")
        .otherwise("counted")
    )
    return joined_df.groupBy(outcome.alias("outcome")).agg(
        F.sum("item_rows").alias("item_rows"),
        from_cents(zero_if_null(F.sum("raw_cents"))).alias("raw_revenue"),
        zero_if_null(F.sum(col("copied_rows") * col("fact_copies"))).alias("fact_rows"),
        from_cents(
            zero_if_null(F.sum(col("copied_cents") * col("sales_copies")))
        ).alias("dashboard_revenue"),
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the billed (price plus freight) and paid amounts per order, using one shuffle and no join."""
    billed_df = items.select(
        "order_id", (cents("price") + cents("freight_value")).alias("billed")
    )
    paid_df = payments.select("order_id", cents("payment_value").alias("paid"))
    combined_df = union_all([billed_df, paid_df]).where(col("order_id").isNotNull())
    order_totals = sum_by(combined_df, ["order_id"], ["billed", "paid"])

    difference = col("paid") - col("billed")
    outcome = (
        when(col("paid").isNull(), "unpaid")
        .when(col("billed").isNull(), "no_items")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("balanced")
    )
    return order_totals.select(
        "order_id",
        from_cents("billed").alias("billed"),
        from_cents("paid").alias("paid"),
        from_cents(difference).alias("difference"),
        outcome.alias("outcome"),
    )


def _join_fanout_per_order(staging: Staging) -> DataFrame:
    """Count the fact and sales rows that one item of each order produces. ``sales_copies`` is null if there are no sales."""
    customer_counts = staging.customers.groupBy("customer_id").agg(
        count("*").alias("customer_rows")
    )
    orders = skew_safe_join(staging.orders, customer_counts, "customer_id", "left")
    has_date = col("purchased_at").isNotNull()
    match_count = col("customer_rows")
    return orders.groupBy("order_id").agg(
        F.sum(coalesce(match_count, lit(1))).alias("fact_copies"),
        bool_or(has_date).alias("has_date"),
        F.sum(when(has_date, match_count * match_count)).alias("sales_copies"),
    )
