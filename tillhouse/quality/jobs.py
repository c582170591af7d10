"""Data quality jobs for the raw tables in an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.marts import FACT, Marts, build_fact
from tillhouse.models.sales import SALES_TABLES
from tillhouse.models.staging import Staging
from tillhouse.quality import anomalies, expectations
from tillhouse.quality.load_metrics import LOADED_TABLES
from tillhouse.quality.model_checks import (
    MODEL_CHECKS,
    find_relationship_violations,
    check_models,
    require_checks_passed,
)
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.quarantine import quarantine_raw_rows
from tillhouse.quality.raw_suites import (
    VALIDATED_TABLES,
    failure_cases,
    require_suites_passed,
    validate_raw,
)
from tillhouse.quality.reconciliation import reconcile_payments, reconcile_revenue
from tillhouse.quality.rules import find_failing_rows, find_failing_values, only
from tillhouse.quality.timeline import find_timeline_violations
from tillhouse.sources.inputs import RawTables, read_input_table
from tillhouse.sources.storage import materialize, scratch_path

OUTLET_LAST_DUE_DAY = date(2023, 12, 17)


def model_check_suite(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the results of all 44 model checks. With ``strict``, any failure raises a ``QualityError``."""
    results = check_models(_build_all_models(spark, data_dir))
    if strict:
        results = materialize(results, "verdicts")
        require_checks_passed(results.collect())
    return results


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that fail a not-null check, once per null column, so failures can be traced."""
    fact_df = build_fact(Staging.from_folder(spark, data_dir))
    failing_df = find_failing_rows(fact_df, only(MODEL_CHECKS, "not_null")[FACT])
    return failing_df.select(
        "column_name", "order_id", "order_item_id", "order_status", "price"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that fail the uniqueness checks, with their row counts."""
    duplicates = find_failing_values(
        _build_all_models(spark, data_dir), only(MODEL_CHECKS, "unique")
    )
    return duplicates.selectExpr(
        "table_name AS model", "column_name", "value AS unique_field", "n_records"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid order statuses and payment types, with their row counts."""
    models = Staging.from_folder(spark, data_dir, "orders", "order_payments").models()
    invalid_df = find_failing_values(models, only(MODEL_CHECKS, "accepted_values"))
    return invalid_df.selectExpr(
        "table_name AS model", "column_name", "value AS value_field", "n_records"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that reference a nonexistent order, customer or product."""
    return find_relationship_violations(Staging.from_folder(spark, data_dir).models())


def check_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose stage timestamps are out of sequence or inconsistent with their status."""
    return find_timeline_violations(
        Staging.from_folder(spark, data_dir, "orders").orders
    )


def validate_raw_tables(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the results of the three raw suites. With ``strict``, raise one ``QualityError`` listing any failures."""
    results = validate_raw(RawTables(spark, data_dir, *VALIDATED_TABLES))
    if strict:
        results = materialize(results, "verdicts")
        require_suites_passed(results.collect())
    return results


def raw_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that violates a rule in the raw validation suites."""
    return failure_cases(RawTables(spark, data_dir, *VALIDATED_TABLES))


def expectation_suites(
    spark: SparkSession, data_dir: str, suite_folder: str | None = None
) -> DataFrame:
    """Return each rule's observed value and result for a directory of JSON suites (default: the bundled suites)."""
    rules = expectations.load_suites(suite_folder)
    return expectations.evaluate(
        RawTables(spark, data_dir, *{rule.table for rule in rules}), rules
    )


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write accepted and rejected raw rows to separate tables under ``target`` and return their counts."""
    raw_tables = RawTables(spark, data_dir, *VALIDATED_TABLES)
    return quarantine_raw_rows(raw_tables, target or scratch_path(spark, "screened"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, cardinality, skew and ranges for every column of the raw tables."""
    return profile_columns(
        {f"raw_{name}": df for name, df in RawTables(spark, data_dir).items()}
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the discrepancy between raw item prices and dashboard revenue by cause."""
    return reconcile_revenue(Staging.from_folder(spark, data_dir, *SALES_TABLES))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the billed and paid amounts for each order."""
    staging = Staging.from_folder(spark, data_dir, "order_items", "order_payments")
    return reconcile_payments(staging.order_items, staging.order_payments)


def load_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    alert_score: float = anomalies.ALERT_THRESHOLD,
    as_of: date | None = None,
) -> DataFrame:
    """Flag daily loads with anomalous volume, revenue, prices or null rates at state or shop level."""
    return anomalies.detect_load_anomalies(
        Staging.from_folder(spark, data_dir, *LOADED_TABLES), alert_score, as_of
    )


def outlet_load_alerts(
    spark: SparkSession,
    data_dir: str,
    alert_score: float = anomalies.ALERT_THRESHOLD,
    as_of: date = OUTLET_LAST_DUE_DAY,
) -> DataFrame:
    """Flag anomalous loads for the outlet storefront, whose tables are loaded one purchase date at a time."""
    staging = Staging(
        {
            table: read_input_table(spark, data_dir, f"outlet_{table}")
            for table in LOADED_TABLES
        }
    )
    return anomalies.detect_load_anomalies(staging, alert_score, as_of)


def _build_all_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    staging = Staging.from_folder(spark, data_dir)
    return staging.models() | Marts.from_staging(staging).models()
