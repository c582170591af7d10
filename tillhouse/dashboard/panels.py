"""Sales dashboard panels. Revenue is the sum of item prices, regardless of order status."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_format,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import (
    format_count,
    format_money,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tillhouse.functions.text import format_category_label
from tillhouse.models.sales import (
    BASE_MEASURES,
    MEASURES,
    TOTALS,
    Sales,
    sales_totals,
    with_amounts,
)
from tillhouse.models.selection import NO_FILTER, SalesFilter
from tillhouse.operators.ranking import with_row_number, top_n_rows
from tillhouse.operators.rows import sum_by, union_all
from tillhouse.session import create_small_df

TOP_CATEGORIES = 10
NO_CATEGORY = "—"


def get_filter_options(dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the distinct customer states in sort order, each with the overall purchase date range."""
    date_bounds = dim_date.agg(
        struct(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
    states = with_row_number(
        dim_customer.select("state").distinct(), asc_nulls_last("state")
    )
    return states.withColumn("bounds", date_bounds.scalar()).select(
        "state", "position", "bounds.*"
    )


def kpis(sales: Sales, selections: Mapping[str, SalesFilter]) -> DataFrame:
    """Compute revenue, order count, freight and average order value for each named selection in one pass."""
    totals = sales_totals(_explode_by_selection(sales, selections), "selection")
    return _fill_missing_selections(totals, selections).select(
        "selection",
        col("revenue").alias("total_revenue"),
        col("orders").alias("total_orders"),
        col("freight").alias("total_freight"),
        "avg_order_value",
    )


def build_kpi_cards(sales: Sales, selections: Mapping[str, SalesFilter]) -> DataFrame:
    """Build the four KPI cards for each named selection, formatted for display."""
    lines = _explode_by_selection(sales, selections, "category")
    panel_totals = _aggregate_panel_totals(
        lines, {"total": lit("all"), "category": col("category")}, "selection"
    )
    is_total = col("panel") == "total"
    category_sort_key = struct((-col("revenue_cents")).alias("rank"), "item")
    metrics = panel_totals.groupBy("selection").agg(
        *(F.max(when(is_total, col(name))).alias(name) for name in TOTALS),
        F.min(when(~is_total, category_sort_key))["item"].alias("category"),
    )
    return _fill_missing_selections(metrics, selections).select(
        "selection",
        format_money("revenue_cents").alias("revenue_text"),
        format_count("orders").alias("orders_text"),
        format_money("revenue_cents", per="orders").alias("average_text"),
        coalesce(format_category_label("category"), lit(NO_CATEGORY)).alias(
            "top_category"
        ),
    )


def monthly_trend(sales: Sales, selection: SalesFilter = NO_FILTER) -> DataFrame:
    """Return revenue and order count for each month with sales, in chronological order."""
    totals = sales_totals(
        sales.lines(selection=selection), month_start("full_date").alias("month")
    )
    return totals.select("month", "revenue", "orders").orderBy("month")


def top_categories(
    sales: Sales, selection: SalesFilter = NO_FILTER, n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``n`` categories by revenue. An order is counted in each of its categories.

    Labels are formatted after ranking, so ``a_b`` and ``a b`` remain separate rows.
    """
    totals = sales_totals(sales.lines("category", selection=selection), "category")
    top_n = top_n_rows(totals, n, desc("revenue_cents"), "category")
    return top_n.select(
        "position",
        format_category_label("category").alias("category"),
        "revenue",
        "orders",
    )


def state_revenue(sales: Sales, selection: SalesFilter = NO_FILTER) -> DataFrame:
    """Return revenue and order count for each customer state with sales, ranked by descending revenue."""
    totals = sales_totals(sales.lines("state", selection=selection), "state")
    ranked = with_row_number(totals, desc("revenue_cents"), asc_nulls_last("state"))
    return ranked.select("state", "position", "revenue", "orders")


def get_top_categories_per_state(
    sales: Sales, selection: SalesFilter = NO_FILTER, n: int = TOP_CATEGORIES
) -> DataFrame:
    """Return each state's top ``n`` categories by revenue, with their share of its total across all categories."""
    totals = sales_totals(
        sales.lines("state", "category", selection=selection), "state", "category"
    )
    state_window = Window.partitionBy("state")
    return totals.select(
        "state",
        row_number()
        .over(state_window.orderBy(desc("revenue_cents"), "category"))
        .alias("position"),
        "category",
        "revenue",
        "orders",
        safe_divide("revenue_cents", F.sum("revenue_cents").over(state_window)).alias(
            "share"
        ),
    ).where(col("position") <= n)


def build_all_panels(
    sales: Sales, selection: SalesFilter = NO_FILTER, n: int = TOP_CATEGORIES
) -> DataFrame:
    """Build the total, month, state and top category panels in a single pass over the sales."""
    panel_dimensions = {
        "total": lit("all"),
        "month": date_format("full_date", "yyyy-MM"),
        "state": col("state"),
        "category": col("category"),
    }
    totals = _aggregate_panel_totals(
        sales.lines("state", "category", selection=selection), panel_dimensions
    )
    totals = ensure_group_row(
        totals, panel=lit("total"), item=panel_dimensions["total"]
    )

    revenue_sort_key = when(col("panel") != "month", col("revenue_cents"))
    panel_window = Window.partitionBy("panel").orderBy(
        revenue_sort_key.desc(), asc_nulls_last("item")
    )
    return (
        totals.withColumn("position", row_number().over(panel_window))
        .where((col("panel") != "category") | (col("position") <= n))
        .select(
            "panel",
            "item",
            "position",
            "revenue",
            "freight",
            "orders",
            "avg_order_value",
        )
    )


def summarize_order_payments(facts: DataFrame) -> DataFrame:
    """Return the order count, paid order count and payment total after deduplicating fact rows by order."""
    orders = facts.groupBy("order_id").agg(F.max("payment_value").alias("paid"))
    return orders.agg(
        count("*").alias("orders"),
        count("paid").alias("paid_orders"),
        zero_if_null(money_sum("paid")).alias("total_payments"),
    )


def ensure_group_row(totals: DataFrame, **group_keys: Column) -> DataFrame:
    """Ensure the totals include a row for the given group, zero-filled if it has no sales."""
    zero_row = totals.sparkSession.range(0, 1, numPartitions=1).select(
        *(value.alias(name) for name, value in group_keys.items()),
        *(lit(0).alias(name) for name in TOTALS),
    )
    return with_amounts(sum_by(union_all([totals, zero_row]), group_keys, TOTALS))


def _aggregate_panel_totals(
    lines: DataFrame, panel_dimensions: Mapping[str, Column], *group_cols: str
) -> DataFrame:
    """Aggregate totals by panel and item. Only the category panel includes fan-out from the category join."""
    structs = (
        struct(lit(panel).alias("panel"), item.alias("item"))
        for panel, item in panel_dimensions.items()
    )
    measures = {
        name: when(col("panel") == "category", col(name)).otherwise(col(base_name))
        for name, base_name in zip(MEASURES, BASE_MEASURES, strict=True)
    }
    exploded = lines.select("*", inline(array(*structs))).withColumns(measures)
    return sales_totals(exploded, *group_cols, "panel", "item")


def _explode_by_selection(
    sales: Sales, selections: Mapping[str, SalesFilter], *attributes: str
) -> DataFrame:
    """Explode each sales line into one row per matching selection."""
    if len(selections) == 1:
        ((name, selection),) = selections.items()
        return sales.lines(*attributes, selection=selection).withColumn(
            "selection", lit(name)
        )
    names = [
        when(sales_filter.date_filter() & sales_filter.state_filter(), name)
        for name, sales_filter in selections.items()
    ]
    lines = sales.lines("state", *attributes).withColumn(
        "selection", explode(array(*names))
    )
    return lines.where(col("selection").isNotNull())


def _fill_missing_selections(
    totals: DataFrame, selections: Mapping[str, SalesFilter]
) -> DataFrame:
    selection_names = create_small_df(
        totals.sparkSession, [(name,) for name in selections], "selection string"
    )
    return with_amounts(
        selection_names.join(totals, "selection", "left").fillna(0, list(TOTALS))
    )
