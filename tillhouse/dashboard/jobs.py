"""Dashboard jobs that query the raw tables in an input folder.

To run the same queries against a refreshed warehouse, pass ``warehouse.sales()`` to the functions in
``panels`` and ``extracts``, or ``warehouse.dashboard_sales()`` to those in ``panels``.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard import extracts, panels
from tillhouse.dashboard.adhoc import run_query
from tillhouse.models.marts import (
    build_customer_dimension,
    build_date_dimension,
    fact_payments,
)
from tillhouse.models.sales import StagedSales
from tillhouse.models.selection import NO_FILTER, SalesFilter
from tillhouse.models.staging import Staging
from tillhouse.models.summary import SUMMARY, SummarySales, summarize_sales
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import RawTables
from tillhouse.sources.tables import overwrite_table

# The dashboard's saved filters: all sales, the three focus states and the month when the shop was closed.
FOCUS_SELECTION = SalesFilter(date(2023, 3, 15), date(2024, 2, 29), ("KV", "TQ", "LW"))
SAVED_SELECTIONS = {
    "all": NO_FILTER,
    "focus": FOCUS_SELECTION,
    "closed": SalesFilter(date(2022, 10, 1), date(2022, 10, 31)),
}

DAILY_STATE_SALES_SQL = """
    SELECT full_date, state, double(sum(CAST(price AS DECIMAL(18, 2)))) AS revenue,
           count(DISTINCT order_id) AS orders
    FROM fact_orders JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
    WHERE full_date BETWEEN :start AND :end AND array_contains(:states, state)
    GROUP BY full_date, state
"""

# The last state is a deliberate SQL injection payload. As a bound parameter, it simply matches no customer.
HOLIDAY_SEASON_PARAMETERS = {
    "start": date(2023, 11, 1),
    "end": date(2023, 12, 31),
    "states": ["ZU", "BX", "KV') OR ('1'='1"],
}


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states and purchase date range available in the dashboard filters."""
    staging = Staging.from_folder(spark, data_dir, "customers", "orders")
    return panels.get_filter_options(
        build_customer_dimension(staging.customers),
        build_date_dimension(staging.orders),
    )


def sales_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, SalesFilter] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute revenue, order count, freight and average order value for each named selection."""
    return panels.kpis(StagedSales.from_folder(spark, data_dir), selections)


def kpi_cards(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, SalesFilter] = SAVED_SELECTIONS,
) -> DataFrame:
    """Format each named selection's revenue, order count, average order value and top category for display."""
    return panels.build_kpi_cards(StagedSales.from_folder(spark, data_dir), selections)


def monthly_trend(
    spark: SparkSession, data_dir: str, selection: SalesFilter = NO_FILTER
) -> DataFrame:
    """Revenue and orders per month."""
    return panels.monthly_trend(StagedSales.from_folder(spark, data_dir), selection)


def top_categories(
    spark: SparkSession,
    data_dir: str,
    selection: SalesFilter = NO_FILTER,
    n: int = panels.TOP_CATEGORIES,
) -> DataFrame:
    """Return the top categories by revenue, using their display labels."""
    return panels.top_categories(StagedSales.from_folder(spark, data_dir), selection, n)


def state_revenue(
    spark: SparkSession, data_dir: str, selection: SalesFilter = NO_FILTER
) -> DataFrame:
    """Revenue and orders per customer state, highest revenue first."""
    return panels.state_revenue(StagedSales.from_folder(spark, data_dir), selection)


def top_categories_per_state(
    spark: SparkSession,
    data_dir: str,
    selection: SalesFilter = NO_FILTER,
    n: int = panels.TOP_CATEGORIES,
) -> DataFrame:
    """Return each state's top categories by revenue, with their share of the state total."""
    return panels.get_top_categories_per_state(
        StagedSales.from_folder(spark, data_dir), selection, n
    )


def sales_dashboard(
    spark: SparkSession, data_dir: str, selection: SalesFilter = FOCUS_SELECTION
) -> DataFrame:
    """Compute all dashboard panels for one date range and list of states."""
    return panels.build_all_panels(StagedSales.from_folder(spark, data_dir), selection)


def summary_dashboard(
    spark: SparkSession,
    data_dir: str,
    selection: SalesFilter = FOCUS_SELECTION,
    target: str | None = None,
) -> DataFrame:
    """Write a compact daily summary of all sales under ``target`` and compute every panel from that table."""
    summary = overwrite_table(
        summarize_sales(StagedSales.from_folder(spark, data_dir)), target, SUMMARY
    )
    return panels.build_all_panels(SummarySales(summary), selection)


def order_level_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact table's payments, deduplicated by order because they repeat on each item."""
    return panels.summarize_order_payments(
        fact_payments(Staging.from_folder(spark, data_dir))
    )


def parameterized_query(
    spark: SparkSession,
    data_dir: str,
    text: str = DAILY_STATE_SALES_SQL,
    parameters: Mapping[str, Any] = HOLIDAY_SEASON_PARAMETERS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run parameterized SQL against the stored marts; defaults to daily sales for selected states.

    If ``warehouse`` is omitted or has no published marts, build them from the input folder, partitioned by day.
    """
    warehouse = warehouse or Warehouse.in_scratch_space(spark, daily_facts=True)
    build = warehouse.published_build() or warehouse.build(RawTables(spark, data_dir))
    return run_query(warehouse.marts(build), text, parameters)


def sales_detail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the denormalized extract of all sales under ``target`` and return it."""
    return overwrite_table(
        extracts.sales_detail(StagedSales.from_folder(spark, data_dir)),
        target,
        "sales_detail",
    )


def sales_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the sales cube by month, state and category, with all subtotals, under ``target`` and return it."""
    return overwrite_table(
        extracts.sales_cube(StagedSales.from_folder(spark, data_dir)),
        target,
        "sales_cube",
    )
