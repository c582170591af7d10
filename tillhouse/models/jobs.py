"""Jobs that each build one model from the raw tables in an input directory.

Marts are written as tables under ``target`` (or to temporary storage if it is omitted) and then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import marts
from tillhouse.models.staging import Staging
from tillhouse.sources.tables import overwrite_table


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with shorter names for the five timestamp columns."""
    return Staging.from_folder(spark, data_dir, "orders").orders


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a trimmed zip prefix, a capitalized city and an uppercase state."""
    return Staging.from_folder(spark, data_dir, "customers").customers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a default for null categories and corrected column names."""
    return Staging.from_folder(spark, data_dir, "products").products


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with non-negative price and freight."""
    return Staging.from_folder(spark, data_dir, "order_items").order_items


def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a non-negative value."""
    return Staging.from_folder(spark, data_dir, "order_payments").order_payments


def dim_customer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension: normalized addresses with a deterministic surrogate key."""
    return overwrite_table(
        marts.build_customer_dimension(stg_customers(spark, data_dir)),
        target,
        "dim_customer",
    )


def dim_product(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the product dimension: category and physical attributes with a deterministic surrogate key."""
    return overwrite_table(
        marts.build_product_dimension(stg_products(spark, data_dir)),
        target,
        "dim_product",
    )


def dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the date dimension: one row per distinct purchase date."""
    return overwrite_table(
        marts.build_date_dimension(stg_orders(spark, data_dir)), target, "dim_date"
    )


def fact_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the fact table: one row per order item, partitioned by purchase month."""
    facts = marts.build_fact(Staging.from_folder(spark, data_dir))
    return overwrite_table(facts, target, marts.FACT, marts.fact_partitioning())
