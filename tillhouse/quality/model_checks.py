"""The 44 checks that the staging views and marts must pass after every build."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from tillhouse.errors import QualityError
from tillhouse.operators.rows import sum_by, union_all
from tillhouse.quality.rules import (
    Rule,
    RulesByTable,
    accepted_values,
    not_null,
    find_failing_values,
    find_orphans,
    relationship,
    unique,
)
from tillhouse.schemas import ORDER_STATUSES, PAYMENT_TYPES
from tillhouse.session import create_small_df


def _not_null_rules(*columns: str) -> list[Rule]:
    return [not_null(column) for column in columns]


def _primary_key_rules(*columns: str) -> list[Rule]:
    return [make_rule(column) for column in columns for make_rule in (not_null, unique)]


# Constraints for each model. Keys must be non-null and unique.
MODEL_CHECKS: RulesByTable = {
    "stg_orders": [
        *_primary_key_rules("order_id"),
        *_not_null_rules("customer_id", "order_status"),
        accepted_values("order_status", ORDER_STATUSES),
    ],
    "stg_customers": [
        *_primary_key_rules("customer_id"),
        *_not_null_rules("customer_unique_id", "state"),
    ],
    "stg_products": [
        *_primary_key_rules("product_id"),
        *_not_null_rules("category_name"),
    ],
    "stg_order_items": _not_null_rules(
        "order_id", "order_item_id", "product_id", "price", "freight_value"
    ),
    "stg_order_payments": [
        *_not_null_rules("order_id", "payment_value", "payment_type"),
        accepted_values("payment_type", PAYMENT_TYPES),
    ],
    "dim_customer": [
        *_primary_key_rules("customer_key", "customer_id"),
        *_not_null_rules("state"),
    ],
    "dim_product": [
        *_primary_key_rules("product_key", "product_id"),
        *_not_null_rules("category_name"),
    ],
    "dim_date": _primary_key_rules("date_key", "full_date"),
    "fact_orders": [
        *_primary_key_rules("order_item_key"),
        *_not_null_rules(
            "order_id", "customer_key", "date_key", "price", "freight_value"
        ),
        relationship("customer_key", "dim_customer"),
        relationship("date_key", "dim_date"),
    ],
}

# Foreign keys between the staging views. Violations do not block a refresh, but explain rows missing from the fact table.
STAGING_RELATIONSHIPS: RulesByTable = {
    "stg_orders": [relationship("customer_id", "stg_customers")],
    "stg_order_items": [
        relationship("order_id", "stg_orders"),
        relationship("product_id", "stg_products"),
    ],
    "stg_order_payments": [relationship("order_id", "stg_orders")],
}


def check_models(
    models: Mapping[str, DataFrame], checks: RulesByTable = MODEL_CHECKS
) -> DataFrame:
    """Return the result of every check, without stopping at the first failure.

    ``failures`` counts distinct values for uniqueness and accepted-values checks, and rows for all other checks.
    """
    return summarize_check_results(failed_values(models, checks), checks)


def failed_values(
    models: Mapping[str, DataFrame], checks: RulesByTable = MODEL_CHECKS
) -> DataFrame:
    """Return one row per model (``relation``), check and distinct failing value, with its row count (``n_rows``)."""
    column_mapping = {
        "table_name": "relation",
        "value": "failure_case",
        "n_records": "n_rows",
    }
    return find_failing_values(models, checks).withColumnsRenamed(column_mapping)


def summarize_check_results(
    failures: DataFrame, checks: RulesByTable = MODEL_CHECKS
) -> DataFrame:
    """Aggregate the output of ``failed_values`` into the per-check results that ``check_models`` returns."""
    zero_counts = [
        (model, rule.column, rule.name, 0)
        for model, rules in checks.items()
        for rule in rules
    ]
    schema = "model string, column_name string, check_name string, failures bigint"
    count_expr = when(col("check_name").isin("unique", "accepted_values"), 1).otherwise(
        col("n_rows")
    )
    failure_counts = failures.select(
        "relation", "column_name", "check_name", count_expr
    )
    combined_df = create_small_df(failures.sparkSession, zero_counts, schema).union(
        failure_counts
    )
    results = sum_by(combined_df, ["model", "column_name", "check_name"], ["failures"])
    return results.withColumn("passed", col("failures") == 0)


def require_checks_passed(results: Iterable[Row | Mapping]) -> None:
    """Raise a single ``QualityError`` listing all failed checks if the ``check_models`` results contain any."""
    failed_checks = [
        f"{result['model']}.{result['column_name']} {result['check_name']}"
        for result in results
        if not result["passed"]
    ]
    if failed_checks:
        raise QualityError("model checks", failed_checks)


def find_relationship_violations(
    models: Mapping[str, DataFrame], relationships: RulesByTable = STAGING_RELATIONSHIPS
) -> DataFrame:
    """Return one row per relationship and orphaned child row, with the unmatched foreign key in ``from_field``."""

    def find_rule_orphans(model: str, rule: Rule) -> DataFrame:
        parent_table, parent_key = rule.parent
        return find_orphans(
            models[model], rule.column, models[parent_table], parent_key
        ).select(
            lit(model).alias("model"),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias("from_field"),
        )

    return union_all(
        find_rule_orphans(model, rule)
        for model, rules in relationships.items()
        for rule in rules
    )
