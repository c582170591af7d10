"""Analytics jobs that build reports from the raw tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    buyers,
    estimates,
    fulfilment,
    payments,
    products,
    trends,
)
from tillhouse.models.marts import build_fact
from tillhouse.models.sales import StagedSales
from tillhouse.models.staging import Staging
from tillhouse.sources.inputs import read_input_table
from tillhouse.sources.storage import materialize
from tillhouse.sources.tables import overwrite_table


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with rolling 7-day, month-to-date and prior-year values."""
    return trends.compute_daily_revenue(StagedSales.from_folder(spark, data_dir))


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer retention and revenue by first-purchase month."""
    return buyers.compute_cohort_retention(StagedSales.from_folder(spark, data_dir))


def buyer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5 relative to all buyers."""
    return buyers.compute_rfm_scores(StagedSales.from_folder(spark, data_dir))


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer IDs by person, using account merges in the customers table and its update feed."""
    customers = Staging.from_folder(spark, data_dir, "customers").customers
    return buyers.resolve_identities(
        customers, read_input_table(spark, data_dir, "customer_updates")
    )


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with cumulative revenue share for Pareto analysis."""
    return products.compute_revenue_share(StagedSales.from_folder(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in multiple orders, with their lift."""
    return products.find_co_purchased_pairs(
        Staging.from_folder(spark, data_dir, "order_items").order_items
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category sets that appear in at least five orders and have at least 0.5% support."""
    staging = Staging.from_folder(spark, data_dir, "order_items", "products")
    return products.find_frequent_category_sets(staging.order_items, staging.products)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts, orders and installments by purchase month and payment type."""
    staging = Staging.from_folder(spark, data_dir, "order_payments", "orders")
    return payments.compute_payment_mix(staging.order_payments, staging.orders)


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment total across its fact rows."""
    facts = build_fact(Staging.from_folder(spark, data_dir))
    amounts = facts.select(
        "order_id", "order_item_id", "price", "freight_value", "payment_value"
    )
    return payments.allocate_payments(materialize(amounts, "facts"))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and late deliveries by purchase month and customer state."""
    staging = Staging.from_folder(spark, data_dir, "orders", "customers")
    return fulfilment.compute_delivery_performance(staging.orders, staging.customers)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales, cancellations and missed shipping deadlines for each seller."""
    staging = Staging.from_folder(spark, data_dir, "order_items", "orders")
    return fulfilment.build_seller_scorecard(staging.order_items, staging.orders)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return fulfilment.compute_open_order_backlog(
        Staging.from_folder(spark, data_dir, "orders").orders
    )


def approx_orders_and_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write sketches per month and state under ``target`` and use them to estimate distinct orders and buyers."""
    sketches = estimates.reach_sketches(StagedSales.from_folder(spark, data_dir))
    return estimates.estimate_reach(overwrite_table(sketches, target, "reach_sketches"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per state."""
    return estimates.order_value_quantiles(StagedSales.from_folder(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and sellers with at least 0.1% of all units sold, with approximate counts."""
    return estimates.best_sellers(
        Staging.from_folder(spark, data_dir, "order_items").order_items
    )
