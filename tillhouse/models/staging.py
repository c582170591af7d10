"""Staging layer: rename and normalize raw columns and drop rows with invalid amounts. Nothing is deduplicated.

Each view is defined once as SQL expressions and can be used as either a DataFrame or a catalog view.
IDs and labels are cast to string because schema inference picks other types for empty or numeric columns.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tillhouse.errors import SchemaError
from tillhouse.functions.text import capitalize_words_sql, trim_upper_sql
from tillhouse.schemas import MONEY_COLUMNS, RAW_SCHEMAS, UNKNOWN_CATEGORY
from tillhouse.sources.inputs import RawTables


@dataclass(frozen=True)
class StagingView:
    """A view over one raw table, defined by output column expressions and a row filter."""

    columns: Mapping[str, str]
    condition: str = "true"

    def apply(self, raw: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Filter and project ``raw``, appending ``passthrough_columns`` unchanged."""
        return raw.where(self.condition).selectExpr(
            *self._projection(), *passthrough_columns
        )

    def sql(self, raw_table: str) -> str:
        """Return the view's SQL query against a catalog table."""
        return f"SELECT {', '.join(self._projection())} FROM {raw_table} WHERE {self.condition}"

    def _projection(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]


def _valid_amounts_condition(*columns: str) -> str:
    """Build a SQL predicate for non-negative amounts. NaN needs its own check, as Spark orders it above all numbers."""
    return " AND ".join(f"{column} >= 0 AND NOT isnan({column})" for column in columns)


STAGING_VIEWS = {
    "orders": StagingView(
        {
            "order_id": "string(order_id)",
            "customer_id": "string(customer_id)",
            "order_status": "string(order_status)",
            "purchased_at": "order_purchase_timestamp",
            "approved_at": "order_approved_at",
            "delivered_to_carrier_at": "order_delivered_carrier_date",
            "delivered_to_customer_at": "order_delivered_customer_date",
            "estimated_delivery_at": "order_estimated_delivery_date",
        }
    ),
    "customers": StagingView(
        {
            "customer_id": "string(customer_id)",
            "customer_unique_id": "string(customer_unique_id)",
            "zip_code_prefix": "trim(customer_zip_code_prefix)",
            "city": capitalize_words_sql("trim(customer_city)"),
            "state": trim_upper_sql("customer_state"),
        }
    ),
    "products": StagingView(
        {
            "product_id": "string(product_id)",
            "category_name": f"coalesce(string(product_category_name), '{UNKNOWN_CATEGORY}')",
            "product_name_length": "product_name_lenght",
            "product_description_length": "product_description_lenght",
            "photos_qty": "product_photos_qty",
            "weight_g": "product_weight_g",
            "length_cm": "product_length_cm",
            "height_cm": "product_height_cm",
            "width_cm": "product_width_cm",
        }
    ),
    "order_items": StagingView(
        {
            "order_id": "string(order_id)",
            "order_item_id": "order_item_id",
            "product_id": "string(product_id)",
            "seller_id": "string(seller_id)",
            "ship_limit_at": "shipping_limit_date",
            "price": "double(price)",
            "freight_value": "double(freight_value)",
        },
        _valid_amounts_condition("price", "freight_value"),
    ),
    "order_payments": StagingView(
        {
            "order_id": "string(order_id)",
            "payment_sequential": "payment_sequential",
            "payment_type": "string(payment_type)",
            "payment_installments": "payment_installments",
            "payment_value": "double(payment_value)",
        },
        _valid_amounts_condition("payment_value"),
    ),
}

# Accepted data types for the columns used in model calculations.
_REQUIRED_TYPES = {
    **dict.fromkeys(MONEY_COLUMNS, NumericType),
    "order_purchase_timestamp": (TimestampNTZType, TimestampType, DateType),
}


def staging_name(raw_name: str) -> str:
    """Return the staging view name for a raw table."""
    return f"stg_{raw_name}"


def validate_raw_schemas(raw: Mapping[str, DataFrame]) -> None:
    """Raise a ``SchemaError`` listing any missing raw tables, missing columns and incompatible types."""
    errors = []
    for table, columns in RAW_SCHEMAS.items():
        if table not in raw:
            errors.append(f"table {table} is missing")
            continue
        column_types = {field.name: field.dataType for field in raw[table].schema}
        for column in columns:
            if column not in column_types:
                errors.append(f"{table}.{column} is missing")
            elif not isinstance(
                column_types[column], _REQUIRED_TYPES.get(column, object)
            ):
                errors.append(
                    f"{table}.{column} is {column_types[column].simpleString()}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


class Staging:
    """Staging views over a set of raw tables. Only the tables whose views are accessed need to be present."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, *tables: str) -> "Staging":
        """Create views over the given raw ``tables`` in an input directory, or over all five by default."""
        return cls(RawTables(spark, data_dir, *tables))

    def replacing(self, **raw: DataFrame) -> "Staging":
        """Return a new ``Staging`` with the given raw tables overridden."""
        return Staging(ChainMap(raw, self.raw))

    def models(self) -> dict[str, DataFrame]:
        """Return the views for all available raw tables, keyed by published name."""
        return {
            staging_name(table): self._view(table)
            for table in STAGING_VIEWS
            if table in self.raw
        }

    @property
    def orders(self) -> DataFrame:
        return self._view("orders")

    @property
    def customers(self) -> DataFrame:
        return self._view("customers")

    @property
    def products(self) -> DataFrame:
        return self._view("products")

    @property
    def order_items(self) -> DataFrame:
        return self._view("order_items")

    @property
    def order_payments(self) -> DataFrame:
        return self._view("order_payments")

    def _view(self, table: str) -> DataFrame:
        return STAGING_VIEWS[table].apply(self.raw[table])
