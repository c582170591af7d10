"""Test data quality rules on a small dataset: violations, error reporting and schema mismatches."""

import json

import pytest

from tests.support import collect_sorted_rows
from tillhouse.errors import QualityError
from tillhouse.quality import expectations, jobs


def make_suite_json(*rules: tuple[str, dict]) -> str:
    configs = [
        {"expectation_type": expectation_type, "kwargs": kwargs}
        for expectation_type, kwargs in rules
    ]
    return json.dumps({"suite_name": "staging_order_items", "expectations": configs})


def test_quality_error_lists_all_failed_model_checks(spark, flawed_dir):
    with pytest.raises(QualityError) as exc_info:
        jobs.model_check_suite(spark, flawed_dir, strict=True)
    assert exc_info.value.failed == [
        "fact_orders.customer_key not_null",
        "fact_orders.date_key not_null",
        "stg_orders.order_status accepted_values",
    ]


def test_quality_error_lists_all_failed_suites(spark, flawed_dir):
    with pytest.raises(QualityError) as exc_info:
        jobs.validate_raw_tables(spark, flawed_dir, strict=True)
    assert exc_info.value.failed == [
        "staging_order_items",
        "staging_order_payments",
        "staging_orders",
    ]


def test_raw_validation_reports_rows_dropped_by_staging(spark, flawed_dir):
    assert collect_sorted_rows(jobs.raw_failure_cases(spark, flawed_dir)) == [
        ("staging_order_items", "at_least_zero", "price", "-1.00"),
        ("staging_order_items", "not_null", "price", None),
        ("staging_order_payments", "at_least_zero", "payment_value", "-5.00"),
        ("staging_order_payments", "in_set", "payment_type", "wallet"),
        ("staging_orders", "in_set", "order_status", "lost"),
    ]


def test_loads_custom_suites_from_directory(spark, flawed_dir, tmp_path):
    suite_json = make_suite_json(
        (expectations.ROW_COUNT, {"min_value": 1, "max_value": 7}),
        (expectations.MINIMUM, {"column": "freight_value", "min_value": 0}),
        (expectations.IN_SET, {"column": "order_item_id", "value_set": [1, 2]}),
        (expectations.UNIQUE, {"column": "order_id"}),
        (expectations.NOT_NULL, {"column": "no_such_column"}),
    )
    (tmp_path / "items.json").write_text(suite_json)
    results = jobs.expectation_suites(spark, flawed_dir, str(tmp_path))
    assert collect_sorted_rows(
        results.select("column_name", "observed", "success")
    ) == [
        (None, 8, False),
        ("freight_value", 0, True),
        ("no_such_column", None, False),
        ("order_id", 5, False),
        ("order_item_id", 1, False),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        ("expect_a_miracle", {}),
        (expectations.IN_SET, {"column": "price"}),
        (expectations.NOT_NULL, {"column": "price", "min_value": 0}),
    ],
)
def test_rejects_invalid_expectation_config(rule):
    with pytest.raises(ValueError, match="staging_order_items"):
        expectations.parse_suites([make_suite_json(rule)])
