"""Refresh a warehouse from a series of daily export folders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillhouse.functions.money import money_sum, zero_if_null
from tillhouse.plans.refresh import (
    MODEL_CHECKS,
    RAW_VALIDATION,
    RefreshOptions,
    refresh,
)
from tillhouse.plans.warehouse import Build, Warehouse
from tillhouse.session import create_small_df
from tillhouse.sources.csv_files import daily_folders

_DATED_FACT_SCHEMA = (
    "export_date date, order_item_key string, order_id string, order_item_id bigint, order_status string,"
    " customer_key string, product_key string, date_key int, price double, freight_value double,"
    " payment_value double"
)


def refresh_each_day(
    export_root: str, warehouse: Warehouse, options: RefreshOptions = RefreshOptions()
) -> DataFrame:
    """Run one refresh per daily folder under ``export_root``, oldest first. A failed day does not stop later ones.

    Returns one row per day with the failed step, if any, the number of failed checks and suites, and the
    row count and revenue of the published fact table after that run.
    """
    totals_by_build: dict[Build | None, tuple] = {None: (None, None)}
    daily_results = []
    for export_date, folder in daily_folders(warehouse.spark, export_root).items():
        report = refresh(folder, warehouse, options, label=export_date.isoformat())
        published_build = warehouse.published_build()
        if published_build not in totals_by_build:
            facts = warehouse.marts(published_build).fact_orders
            totals_by_build[published_build] = facts.agg(
                count("*"), zero_if_null(money_sum("price"))
            ).first()
        failure_counts = map(report.count_failed, (MODEL_CHECKS, RAW_VALIDATION))
        daily_results.append(
            (
                export_date,
                report.failed_step,
                *totals_by_build[published_build],
                *failure_counts,
            )
        )
    return create_small_df(
        warehouse.spark,
        daily_results,
        "export_date date, failed_step string, fact_rows bigint, fact_revenue double,"
        " failed_checks int, failed_suites int",
    )


def read_published_facts(warehouse: Warehouse) -> DataFrame:
    """Return the fact table last published by ``refresh_each_day``, with the ``export_date`` it was built from."""
    empty_df = create_small_df(warehouse.spark, [], _DATED_FACT_SCHEMA)
    build = warehouse.published_build()
    if build is None:
        return empty_df
    facts = warehouse.marts(build).fact_orders.withColumn(
        "export_date", lit(date.fromisoformat(build.label))
    )
    return facts.select(
        *(col(field.name).try_cast(field.dataType) for field in empty_df.schema)
    )


def read_daily_failures(warehouse: Warehouse) -> DataFrame:
    """Return the failing values logged by ``refresh_each_day`` runs, each with its ``export_date``."""
    failures = warehouse.failures.read()
    return failures.withColumn("run", col("run").try_cast("date")).withColumnRenamed(
        "run", "export_date"
    )
