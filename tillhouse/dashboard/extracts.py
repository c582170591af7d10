"""Extracts for reporting tools: a denormalized sales table and a pre-aggregated cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, grouping, lit, when

from tillhouse.dashboard.panels import ensure_group_row
from tillhouse.functions.dates import is_weekend, month_start
from tillhouse.models.sales import AMOUNTS, BUYER_KEY, Sales
from tillhouse.models.selection import NO_FILTER, SalesFilter
from tillhouse.models.summary import merge_orders
from tillhouse.operators.rows import repeat_rows

CUBE_DIMENSIONS = ("month", "state", "category")


def sales_detail(sales: Sales, selection: SalesFilter = NO_FILTER) -> DataFrame:
    """Return one row per sale with its date, buyer, state and category."""
    item_cols = ("order_id", "order_item_id", "order_status")
    detail_cols = (BUYER_KEY, "state", "category", "price", "freight_value")
    units = repeat_rows(
        sales.lines(*item_cols, *detail_cols, selection=selection), "units", "unit"
    )
    return units.select(
        *item_cols,
        "full_date",
        is_weekend("full_date").alias("is_weekend"),
        *detail_cols,
    )


def sales_cube(sales: Sales, selection: SalesFilter = NO_FILTER) -> DataFrame:
    """Aggregate revenue, freight and exact order counts for every grouping set of month, state and category.

    Distinct order counts are non-additive, so a reporting tool cannot derive the subtotals itself.
    The ``by_*`` flags distinguish subtotals from groups with a null key. The grand total is always included.
    """
    lines = sales.lines("order_id", "state", "category", selection=selection)
    pre_aggregated = merge_orders(
        lines.withColumn("month", month_start("full_date")), "month"
    )
    flags = {
        f"by_{dimension}": grouping(dimension) == 0 for dimension in CUBE_DIMENSIONS
    }
    merged_orders = when(flags["by_category"], F.sum("merged_orders")).otherwise(
        F.sum("base_merged_orders")
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        *(flag.alias(name) for name, flag in flags.items()),
        *(F.sum(name).alias(name) for name in AMOUNTS),
        (count_distinct("order_id") + merged_orders).alias("orders"),
    )
    with_grand_total = ensure_group_row(
        cube,
        **dict.fromkeys(flags, lit(False)),
        **dict.fromkeys(CUBE_DIMENSIONS, lit(None)),
    )
    return with_grand_total.select(
        *flags, *CUBE_DIMENSIONS, "revenue", "freight", "orders"
    )
