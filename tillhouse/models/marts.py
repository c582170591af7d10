"""Star schema with customer, product and date dimensions and a fact table at order item grain.

IDs are not deduplicated: duplicates fan out the fact rows and are reported by the uniqueness checks. Customer IDs
are issued per order, so the dimensions grow with the fact table and no broadcast hints are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tillhouse.functions.dates import calendar_attributes, date_key, to_date, month_key
from tillhouse.functions.keys import (
    composite_key,
    key_bytes,
    key_to_hex,
    surrogate_key,
    format_whole_number,
)
from tillhouse.functions.money import money_sum
from tillhouse.models.staging import Staging
from tillhouse.operators.joins import (
    choose_join_strategy,
    lookup_surrogate_key,
    skew_safe_join,
)
from tillhouse.operators.rows import union_all
from tillhouse.schemas import NUMBER
from tillhouse.sources.tables import Partitioning

DIMENSIONS = ("dim_customer", "dim_product", "dim_date")
FACT = "fact_orders"
PURCHASE_MONTH = "purchase_month"
PURCHASE_DAY = "purchase_day"

_NULL_DAY_PARTITION = 0


def fact_partitioning() -> Partitioning:
    """Return the spec for partitioning the fact table by purchase month."""
    return Partitioning(PURCHASE_MONTH, month_key("date_key"))


def daily_fact_partitioning() -> Partitioning:
    """Return the spec for partitioning by purchase day, for fact tables large enough to justify it."""
    return Partitioning(PURCHASE_DAY, coalesce("date_key", lit(_NULL_DAY_PARTITION)))


def stored_fact_columns(facts: DataFrame) -> list[str]:
    """Return SQL expressions that select a stored fact table's columns, excluding partition columns.

    With daily partitions, ``date_key`` is derived from the partition column. Any join to a filtered date dimension
    then gets dynamic partition pruning, without the query referencing the partition column.
    """
    is_daily = PURCHASE_DAY in facts.columns
    return [
        (
            f"if({PURCHASE_DAY} = {_NULL_DAY_PARTITION}, NULL, {PURCHASE_DAY}) AS date_key"
            if is_daily and name == "date_key"
            else name
        )
        for name in facts.columns
        if name not in (PURCHASE_MONTH, PURCHASE_DAY)
    ]


def build_customer_dimension(customers: DataFrame) -> DataFrame:
    """Add a surrogate key to the staged customers."""
    return customers.select(surrogate_key("customer_id").alias("customer_key"), "*")


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Select the category and physical attributes of staged products and add a surrogate key."""
    product_attributes = products.drop(
        "product_name_length", "product_description_length"
    )
    return product_attributes.select(
        surrogate_key("product_id").alias("product_key"), "*"
    )


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per distinct purchase date."""
    dates = (
        orders.select(to_date("purchased_at").alias("full_date")).dropna().distinct()
    )
    keyed_dates = dates.select(date_key("full_date").alias("date_key"), "full_date")
    return keyed_dates.withColumns(calendar_attributes("full_date"))


def build_dimensions(staging: Staging) -> dict[str, DataFrame]:
    """Build the three dimensions, keyed by table name."""
    return {
        "dim_customer": build_customer_dimension(staging.customers),
        "dim_product": build_product_dimension(staging.products),
        "dim_date": build_date_dimension(staging.orders),
    }


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Sum payments per order so that split payments do not fan out the join to order items."""
    return payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("payment_value")
    )


def build_order_headers(
    orders: DataFrame, payments: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Build the order-level fact columns, so lookups run once per order instead of once per item.

    The date dimension is derived from the same orders, so its key is computed without a join. The customer
    dimension is as large as the orders table, so only its IDs are shuffled and the key is recomputed for matches.
    """
    dated_orders = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        date_key("purchased_at").alias("date_key"),
    )
    known_customers = dim_customer.withColumn("is_known", lit(True))
    joined = lookup_surrogate_key(
        dated_orders.dropna(subset="order_id"),
        known_customers,
        "customer_id",
        "is_known",
    )
    customer_key = when(col("is_known"), surrogate_key("customer_id"))
    keyed_orders = joined.withColumn("customer_key", customer_key).drop(
        "customer_id", "is_known"
    )
    return choose_join_strategy(orders, "order_id")(
        keyed_orders, payments_per_order(payments), "order_id", "left"
    )


def build_item_facts(
    items: DataFrame, headers: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Build fact rows for staged items with a matching order. ``payment_value`` is the order-level total."""
    is_fractional = dict(items.dtypes)["order_item_id"] == NUMBER
    line_number = (
        format_whole_number("order_item_id") if is_fractional else col("order_item_id")
    )
    keyed_items = lookup_surrogate_key(items, dim_product, "product_id", "product_key")
    keyed_items = keyed_items.withColumn("product_key", key_bytes("product_key"))
    return skew_safe_join(
        keyed_items,
        headers.withColumn("customer_key", key_bytes("customer_key")),
        "order_id",
    ).select(
        composite_key("order_id", line_number).alias("order_item_key"),
        "order_id",
        "order_item_id",
        "order_status",
        key_to_hex("customer_key").alias("customer_key"),
        key_to_hex("product_key").alias("product_key"),
        "date_key",
        "price",
        "freight_value",
        "payment_value",
    )


def build_fact(staging: Staging) -> DataFrame:
    """Build the fact table from the staging views."""
    headers = build_order_headers(
        staging.orders,
        staging.order_payments,
        build_customer_dimension(staging.customers),
    )
    return build_item_facts(
        staging.order_items, headers, build_product_dimension(staging.products)
    )


def fact_payments(staging: Staging) -> DataFrame:
    """Return the fact table's distinct ``order_id`` and ``payment_value`` pairs in one shuffle, without building it."""
    unioned = union_all(
        [
            staging.order_items.select("order_id", lit(True).alias("has_items")),
            staging.orders.select("order_id", lit(True).alias("is_known")),
            staging.order_payments.select("order_id", "payment_value"),
        ]
    )
    orders = (
        unioned.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            (bool_or("has_items") & bool_or("is_known")).alias("has_facts"),
            money_sum("payment_value").alias("payment_value"),
        )
    )
    return orders.where("has_facts").drop("has_facts")


@dataclass(frozen=True)
class Marts:
    """A consistent set of the four marts. ``monthly_facts`` is the fact table with its partition column."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    monthly_facts: DataFrame

    @classmethod
    def from_staging(cls, staging: Staging) -> "Marts":
        """Define the marts as queries over the staging views, without materializing them."""
        facts = build_fact(staging).withColumn(
            PURCHASE_MONTH, fact_partitioning().value
        )
        return cls(**build_dimensions(staging), monthly_facts=facts)

    @classmethod
    def from_stored(cls, facts: DataFrame, **dimensions: DataFrame) -> "Marts":
        """Create the marts from the three dimensions and a stored fact table partitioned by month or day."""
        if PURCHASE_DAY in facts.columns:
            facts = facts.selectExpr(*stored_fact_columns(facts)).withColumn(
                PURCHASE_MONTH, fact_partitioning().value
            )
        return cls(**dimensions, monthly_facts=facts)

    @property
    def fact_orders(self) -> DataFrame:
        return self.monthly_facts.drop(PURCHASE_MONTH)

    def models(self) -> dict[str, DataFrame]:
        """Return all four marts, keyed by published name."""
        return {name: getattr(self, name) for name in (*DIMENSIONS, FACT)}
