"""Daily load metrics: order volume, revenue, prices and defects, per state and for the whole shop."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    isnull,
    lit,
    log,
    when,
)

from tillhouse.functions.dates import to_date
from tillhouse.functions.money import cents, from_cents, zero_if_null
from tillhouse.functions.text import trim_upper_sql
from tillhouse.models.staging import Staging
from tillhouse.operators.calendars import fill_missing_days
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import union_all
from tillhouse.schemas import RAW_SCHEMAS

LOADED_TABLES = ("orders", "customers", "order_items", "order_payments")
SERIES_KEYS = ("scope", "state")

# A row with a null here cannot be assigned a date. It appears as a missing order, customer, item or payment instead.
_DATE_LOOKUP_COLUMNS = {
    "orders": "order_purchase_timestamp",
    "customers": "customer_id",
    "order_items": "order_id",
    "order_payments": "order_id",
}
# Nulls are valid in these columns until the order has been delivered.
_STAGE_TIMESTAMP_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
_NULL_FLAGS = {
    table: {
        f"null_{column}": column
        for column in RAW_SCHEMAS[table]
        if column != _DATE_LOOKUP_COLUMNS[table]
    }
    for table in LOADED_TABLES
}
_MISSING_RELATION_FLAGS = {
    "no_customer": "has_customer",
    "no_items": "has_order_items",
    "no_payment": "has_order_payments",
}

# Each flag counts the orders with a null in a given column of any related row, or with no match in a related table.
DEFECT_FLAGS = (
    *(flag for flags in _NULL_FLAGS.values() for flag in flags),
    *_MISSING_RELATION_FLAGS,
)


def daily_load_metrics(staging: Staging, as_of: date | None = None) -> DataFrame:
    """Return one row per series and purchase date, from the first order date to ``as_of`` (default: the last one).

    ``scope`` is ``state`` or ``shop``. Orders with an unknown state count only at shop level. Rows with a duplicate
    order ID each count toward ``orders``, but have a combined weight of 1 in ``distinct_orders`` and the defect counts.
    """
    customers = (
        staging.raw["customers"]
        .groupBy("customer_id")
        .agg(
            F.min(F.expr(trim_upper_sql("customer_state"))).alias("state"),
            lit(True).alias("has_customer"),
            *(
                bool_or(flag).alias(name)
                for name, flag in _null_flags("customers").items()
            ),
        )
    )
    purchase_date = to_date(_DATE_LOOKUP_COLUMNS["orders"])
    orders = staging.raw["orders"].where(
        purchase_date <= as_of if as_of else purchase_date.isNotNull()
    )
    orders = orders.select(*RAW_SCHEMAS["orders"]).withColumns(
        {"full_date": purchase_date, **_null_flags("orders")}
    )
    orders = skew_safe_join(orders, customers, "customer_id", "left")
    orders = skew_safe_join(
        orders, _aggregate_order_metrics(staging), "order_id", "left"
    )

    weight = 1 / coalesce("id_rows", lit(1))
    order_value = from_cents("value_cents")
    metric_exprs = {
        "distinct_orders": weight,
        "squared_values": order_value**2 / weight,
        "priced_orders": when(col("log_price").isNotNull(), weight),
        "log_prices": col("log_price") * weight,
        **{
            name: when(col(name), weight)
            for name in DEFECT_FLAGS
            if name not in _MISSING_RELATION_FLAGS
        },
        **{
            name: when(isnull(match_flag), weight)
            for name, match_flag in _MISSING_RELATION_FLAGS.items()
        },
    }
    daily_df = orders.groupingSets(
        [["full_date", "state"], ["full_date"]], "full_date", "state"
    ).agg(
        when(grouping("state") == 0, "state").otherwise("shop").alias("scope"),
        count("*").alias("orders"),
        from_cents(zero_if_null(F.sum("value_cents"))).alias("revenue"),
        *(zero_if_null(F.sum(expr)).alias(name) for name, expr in metric_exprs.items()),
    )
    return fill_missing_days(
        daily_df.where("scope = 'shop' OR state IS NOT NULL"),
        "full_date",
        SERIES_KEYS,
        until=as_of,
    )


def _aggregate_order_metrics(staging: Staging) -> DataFrame:
    """Aggregate the row count, total value, mean log price, and item and payment null flags per order ID."""

    def select_with_flags(table: str, *measures: Column) -> DataFrame:
        flags = {f"has_{table}": lit(True), **_null_flags(table)}
        return staging.raw[table].select(
            "order_id", *measures, *(flag.alias(name) for name, flag in flags.items())
        )

    valid_price = when(
        (col("price") >= 0) & (col("freight_value") >= 0), col("price")
    ).alias("price")
    order_ids = staging.raw["orders"].select("order_id", lit(1).alias("id_rows"))
    combined_df = union_all(
        [
            order_ids,
            select_with_flags("order_items", valid_price),
            select_with_flags("order_payments"),
        ]
    )
    return combined_df.groupBy("order_id").agg(
        F.sum("id_rows").alias("id_rows"),
        F.sum(cents("price")).alias("value_cents"),
        avg(log("price")).alias("log_price"),
        *(
            bool_or(name).alias(name)
            for name, data_type in combined_df.dtypes
            if data_type == "boolean"
        ),
    )


def _null_flags(table: str) -> dict[str, Column]:
    is_delivered = col("order_status") == "delivered"
    return {
        name: (
            isnull(column) & is_delivered
            if column in _STAGE_TIMESTAMP_COLUMNS
            else isnull(column)
        )
        for name, column in _NULL_FLAGS[table].items()
    }
