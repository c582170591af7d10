"""Sales model: fact rows with a purchase date and a known customer, enriched with dimension attributes.

A customer ID that occurs n times produces n fact rows per item, and joining back to the dimension fans that out
to n * n. Reports must count all of these rows but need not materialize them: a sales line holds the summed
measures of any number of star join rows. Duplicate IDs therefore scale the measures instead of adding rows.

Lines can come from the staging views, built marts or a stored summary; all sources give the same totals.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_distinct, lit

from tillhouse.functions import ColumnOrName
from tillhouse.functions.dates import date_key, to_date, month_key
from tillhouse.functions.money import cents, from_cents, zero_if_null, safe_divide
from tillhouse.models.marts import PURCHASE_MONTH, Marts
from tillhouse.models.selection import NO_FILTER, SalesFilter
from tillhouse.models.staging import Staging
from tillhouse.operators.joins import repartition_unless_skewed, skew_safe_join
from tillhouse.operators.rows import find_duplicate_values, sum_by
from tillhouse.schemas import UNKNOWN_CATEGORY
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import KeyedTable

BUYER_KEY = "customer_unique_id"
SALES_TABLES = ("order_items", "orders", "customers", "products")

AMOUNTS = ("revenue_cents", "freight_cents")
MEASURES = ("units", *AMOUNTS, "merged_orders")
BASE_MEASURES = tuple(f"base_{name}" for name in MEASURES)
TOTALS = (*AMOUNTS, "orders")

_ITEM_ATTRIBUTES = ("order_item_id", "product_id", "price", "freight_value", "category")
_CUSTOMER_ATTRIBUTES = ("state", BUYER_KEY)
_ORDER_ATTRIBUTES = ("order_status", *_CUSTOMER_ATTRIBUTES)

# These attributes have low cardinality within an order, regardless of table size.
_LOW_CARDINALITY_PER_ORDER = {"order_status", "state", "category"}


class Sales(ABC):
    """Base class for sources of sales lines. ``attributes`` lists the columns available for grouping."""

    attributes = frozenset({"order_id", *_ITEM_ATTRIBUTES, *_ORDER_ATTRIBUTES})

    def lines(self, *attributes: str, selection: SalesFilter = NO_FILTER) -> DataFrame:
        """Return filtered sales lines with ``order_id``, ``full_date``, the requested attributes and ``MEASURES``.

        Unless ``order_id`` is requested, it may be null on a line that aggregates ``merged_orders`` whole orders.
        Requesting the category joins the product dimension again, which fans out the sales of duplicate
        products. The result then also includes ``BASE_MEASURES``, whose totals exclude that extra fan-out.
        """
        unknown = set(attributes) - self.attributes
        if unknown:
            raise ValueError(
                f"{type(self).__name__} has no attribute {', '.join(sorted(unknown))}"
            )
        attribute_columns = [name for name in attributes if name != "order_id"]
        measures = MEASURES + BASE_MEASURES if "category" in attributes else MEASURES
        return self._lines(attribute_columns, selection).select(
            "order_id", "full_date", *attribute_columns, *measures
        )

    @abstractmethod
    def _lines(self, attributes: Sequence[str], selection: SalesFilter) -> DataFrame:
        """Return the filtered sales lines with at least the columns required by ``lines``."""


class StagedSales(Sales):
    """Sales computed from the staging views, without building the fact table.

    Items and orders are each pre-aggregated by order before the join. Hot orders are thus reduced map-side, and
    the output is partitioned by order, so counting distinct orders needs no further shuffle.
    """

    def __init__(self, staging: Staging):
        self.staging = staging

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "StagedSales":
        """Create a sales source from the raw tables in an input directory."""
        return cls(Staging.from_folder(spark, data_dir, *SALES_TABLES))

    def prepared_for_items(self, *attributes: str) -> Callable[[DataFrame], DataFrame]:
        """Return a reusable function that converts a batch of raw order items to sales lines.

        The other tables are joined once and stored by key, so each batch looks up only the rows it needs.
        """
        lookup_tables = [
            KeyedTable.of(self._products(attributes), "product_id"),
            KeyedTable.of(self._orders(attributes, NO_FILTER), "order_id"),
        ]

        def build_lines(raw_items: DataFrame) -> DataFrame:
            items = self.staging.replacing(order_items=raw_items).order_items
            products, orders = run_concurrently(
                items.sparkSession, lambda table: table.matching(items), lookup_tables
            )
            return self._joined(items, products, orders, attributes)

        return build_lines

    def _lines(self, attributes: Sequence[str], selection: SalesFilter) -> DataFrame:
        orders = self._orders(attributes, selection)
        return self._joined(
            self.staging.order_items, self._products(attributes), orders, attributes
        )

    @staticmethod
    def _joined(
        items: DataFrame,
        products: DataFrame,
        orders: DataFrame,
        attributes: Sequence[str],
    ) -> DataFrame:
        items = skew_safe_join(items, products, "product_id", "left")
        if "category" in attributes:
            items = items.withColumn("category", _category_or_unknown())
            category_rows = _count_or_one("category_rows")
            measures = _measures(
                category_rows * _count_or_one("product_rows")
            ) | _measures(category_rows, BASE_MEASURES)
        else:
            measures = _measures(_count_or_one("product_rows"))

        item_attributes = _filter_attributes(attributes, _ITEM_ATTRIBUTES)
        items = items.withColumns(measures)
        if _LOW_CARDINALITY_PER_ORDER.issuperset(item_attributes):
            items = sum_by(items, ["order_id", *item_attributes], measures)
        if _LOW_CARDINALITY_PER_ORDER.issuperset(attributes):
            lines = items.join(orders, "order_id")
        else:
            lines = skew_safe_join(items, orders, "order_id")
        return lines.withColumns(
            {name: col(name) * col("order_copies") for name in measures}
        )

    def _orders(self, attributes: Sequence[str], selection: SalesFilter) -> DataFrame:
        dated_orders = self.staging.orders.select(
            "order_id",
            "customer_id",
            "order_status",
            to_date("purchased_at").alias("full_date"),
        ).where(col("full_date").isNotNull() & selection.date_filter())
        customer_attributes = _filter_attributes(
            [*attributes, "state"] if selection.states else attributes,
            _CUSTOMER_ATTRIBUTES,
        )
        orders = skew_safe_join(
            dated_orders,
            self._customers(customer_attributes).where(selection.state_filter()),
            "customer_id",
        )
        if _LOW_CARDINALITY_PER_ORDER.issuperset(attributes):
            return sum_by(
                orders,
                [
                    "order_id",
                    "full_date",
                    *_filter_attributes(attributes, _ORDER_ATTRIBUTES),
                ],
                ["order_copies"],
            )
        return orders

    def _customers(self, attributes: Sequence[str]) -> DataFrame:
        """Return one row per customer ID and attribute combination, with the fan-out factor of both customer joins."""
        customers = self.staging.customers.where(col("customer_id").isNotNull())
        if attributes and BUYER_KEY not in attributes:
            customers = repartition_unless_skewed(customers, "customer_id")
        variants = customers.groupBy("customer_id", *attributes).agg(
            count("*").alias("variant_rows")
        )
        if BUYER_KEY in attributes:
            # A customer ID can have any number of buyers, so avoid putting all its variants in one window partition.
            duplicate_ids = find_duplicate_values(customers, "customer_id", "id_rows")
            variants = skew_safe_join(variants, duplicate_ids, "customer_id", "left")
            id_rows = _count_or_one("id_rows")
        else:
            id_rows = col("variant_rows")
            if attributes:
                id_rows = F.sum(id_rows).over(Window.partitionBy("customer_id"))
        return variants.select(
            "customer_id",
            *attributes,
            (col("variant_rows") * id_rows).alias("order_copies"),
        )

    def _products(self, attributes: Sequence[str]) -> DataFrame:
        """Return product row counts. Unless the category is requested, only the few duplicate IDs are needed."""
        if "category" in attributes:
            return _product_category_counts(self.staging.products, "product_id")
        return find_duplicate_values(
            self.staging.products, "product_id", "product_rows"
        )


class MartSales(Sales):
    """Sales read from built marts. A date filter prunes the monthly partitions of a stored fact table."""

    attributes = Sales.attributes - {"product_id"}

    def __init__(self, marts: Marts):
        self.marts = marts

    def _lines(self, attributes: Sequence[str], selection: SalesFilter) -> DataFrame:
        # The date dimension has at most one row per calendar day, so it is always small enough to broadcast.
        dates = broadcast(self.marts.dim_date.select("date_key", "full_date"))
        customers = self.marts.dim_customer.where(selection.state_filter())
        variants = customers.groupBy(
            "customer_key", *_filter_attributes(attributes, _CUSTOMER_ATTRIBUTES)
        ).count()
        fanout = col("count")
        lines = skew_safe_join(
            self._facts(selection).join(dates, "date_key"), variants, "customer_key"
        )
        if "category" not in attributes:
            return lines.withColumns(_measures(fanout))
        lines = skew_safe_join(
            lines,
            _product_category_counts(self.marts.dim_product, "product_key"),
            "product_key",
            "left",
        )
        is_first_listing = coalesce("is_first_listing", lit(True))
        return lines.withColumns(
            {
                "category": _category_or_unknown(),
                **_measures(fanout * _count_or_one("category_rows")),
                **_measures(fanout * is_first_listing.cast("int"), BASE_MEASURES),
            }
        )

    def _facts(self, selection: SalesFilter) -> DataFrame:
        facts = self.marts.monthly_facts
        if not selection.has_dates:
            return facts
        start_key = date_key(lit(selection.start))
        end_key = date_key(lit(selection.end))
        partition_filter = col(PURCHASE_MONTH).between(
            month_key(start_key), month_key(end_key)
        )
        return facts.where(
            partition_filter & col("date_key").between(start_key, end_key)
        )


def sales_totals(lines: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute ``revenue`` (price only), ``freight``, exact distinct ``orders`` and ``avg_order_value`` per group.

    All order statuses are included. ``revenue_cents`` is kept for exact comparisons.
    """
    totals = lines.groupBy(*keys).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in AMOUNTS),
        (count_distinct("order_id") + zero_if_null(F.sum("merged_orders"))).alias(
            "orders"
        ),
    )
    return with_amounts(totals)


def with_amounts(totals: DataFrame) -> DataFrame:
    """Add ``revenue``, ``freight`` and ``avg_order_value`` columns derived from the totals in cents."""
    revenue = from_cents("revenue_cents")
    return totals.withColumns(
        {
            "revenue": revenue,
            "freight": from_cents("freight_cents"),
            "avg_order_value": safe_divide(revenue, "orders"),
        }
    )


def _measures(fanout: Column, names: Sequence[str] = MEASURES) -> dict[str, Column]:
    """Return an item's measure expressions, scaled by its fan-out factor."""
    return dict(
        zip(
            names,
            (fanout, fanout * cents("price"), fanout * cents("freight_value"), lit(0)),
            strict=True,
        )
    )


def _product_category_counts(products: DataFrame, key: str) -> DataFrame:
    """Return one row per product and category, with row counts for that pair and for the product overall."""
    valid_products = repartition_unless_skewed(
        products.where(col(key).isNotNull()), key
    )
    category_counts = valid_products.groupBy(key, "category_name").agg(
        count("*").alias("category_rows")
    )
    product_window = Window.partitionBy(key)
    return category_counts.withColumns(
        {
            "product_rows": F.sum("category_rows").over(product_window),
            "is_first_listing": col("category_name")
            == F.min("category_name").over(product_window),
        }
    )


def _filter_attributes(attributes: Sequence[str], allowed: Sequence[str]) -> list[str]:
    return [name for name in allowed if name in attributes]


def _category_or_unknown() -> Column:
    return coalesce("category_name", lit(UNKNOWN_CATEGORY))


def _count_or_one(count_column: str) -> Column:
    """Default a null count to 1, since a left join emits an unmatched row once."""
    return coalesce(count_column, lit(1))
