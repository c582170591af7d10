"""Audit the state of the warehouse after a refresh."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.functions.money import money_sum, zero_if_null
from tillhouse.models.marts import DIMENSIONS, FACT, Marts
from tillhouse.models.staging import staging_name
from tillhouse.operators.rows import row_counts, union_all
from tillhouse.plans.refresh import (
    BUILD,
    INGEST,
    MODEL_CHECKS,
    RAW_VALIDATION,
    RefreshReport,
)
from tillhouse.plans.warehouse import MART_LAYER, STAGING_LAYER, Warehouse
from tillhouse.quality.raw_suites import RAW_SUITES
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import create_small_df

LAYERS = {
    **dict.fromkeys(RAW_SCHEMAS, "raw"),
    **dict.fromkeys(map(staging_name, RAW_SCHEMAS), STAGING_LAYER),
    **dict.fromkeys((*DIMENSIONS, FACT), MART_LAYER),
}


def audit(warehouse: Warehouse, report: RefreshReport) -> DataFrame:
    """Return one row for each of the 14 relations, with its layer, published row count and failures in this run.

    ``n_rows`` is null for unpublished relations, and ``failures`` is null for those the run did not check.
    """
    failure_counts: Counter[str] = Counter()
    for result in report.outcomes.get(MODEL_CHECKS, ()):
        failure_counts[result["model"]] += result["failures"]
    table_by_suite = {suite.name: suite.table for suite in RAW_SUITES}
    for result in report.outcomes.get(RAW_VALIDATION, ()):
        failure_counts[table_by_suite[result["suite"]]] += result["failures"]
    loaded_row_counts = {
        load["table_name"]: load["n_rows"] for load in report.outcomes.get(INGEST, ())
    }
    relations = create_small_df(
        warehouse.spark,
        [
            (name, layer, loaded_row_counts.get(name), failure_counts.get(name))
            for name, layer in LAYERS.items()
        ],
        "relation string, layer string, n_rows bigint, failures bigint",
    )

    models = warehouse.staging_views() if BUILD in report.outcomes else {}
    if warehouse.published_build():
        models |= warehouse.marts().models()
    if not models:
        return relations
    return (
        union_all([relations, row_counts(models, "relation")])
        .groupBy("relation")
        .agg(*(F.max(name).alias(name) for name in ("layer", "n_rows", "failures")))
    )


def summarize_marts(marts: Marts) -> DataFrame:
    """Return each mart's row and distinct key counts, plus the fact table's revenue, for comparing builds."""
    return union_all(
        df.agg(
            lit(name).alias("mart"),
            count("*").alias("n_rows"),
            count_distinct(df.columns[0]).alias("n_keys"),
            (zero_if_null(money_sum("price")) if name == FACT else lit(None))
            .cast("double")
            .alias("revenue"),
        )
        for name, df in marts.models().items()
    )
