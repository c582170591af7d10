"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support import query, collect_sorted_rows, write_tables
from tillhouse.analytics import jobs

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT ['month_state', 'month', 'state', 'total'][grouping(month, state) + 1] AS level, month, state,
           count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id)
    FROM sales GROUP BY CUBE (month, state)
"""
ORDER_VALUES_SQL = (
    "SELECT state, sum(price)::DOUBLE FROM sales GROUP BY state, order_id"
)

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["shop_dir", "awkward_dir", "large_dir"], indirect=True
)


@parametrize_data_dirs
def test_finds_best_sellers(spark, data_dir):
    assert_best_sellers(spark, data_dir)


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rng = random.Random(1)
    product_ids = (
        [f"rare{n}" for n in range(90_000)]
        + [f"hit{n}" for n in range(300) for _ in range(n)]
        + [None, ""] * 500
    )
    rng.shuffle(product_ids)
    items = [
        {
            "product_id": product_id,
            "seller_id": "only",
            "price": 1.0,
            "freight_value": 0.0,
        }
        for product_id in product_ids
    ]
    assert_best_sellers(spark, write_tables(tmp_path, raw_order_items=items))


def assert_best_sellers(spark, data_dir: str) -> None:
    best_sellers = collect_sorted_rows(jobs.approx_best_sellers(spark, data_dir))
    for entity_type in ("product", "seller"):
        ids = query(
            data_dir,
            f"SELECT {entity_type}_id FROM stg_order_items WHERE {entity_type}_id NOT NULL",
            "stg_order_items",
        )
        exact_counts = Counter(ids.column(0).to_pylist())
        total = exact_counts.total()
        estimates = {
            entity_id: estimate
            for row_type, entity_id, estimate, _ in best_sellers
            if row_type == entity_type
        }
        assert {
            reported_total
            for row_type, *_, reported_total in best_sellers
            if row_type == entity_type
        } <= {total}
        assert {
            entity_id
            for entity_id, count in exact_counts.items()
            if count >= total / 1_000
        } <= estimates.keys()
        for entity_id, estimate in estimates.items():
            assert exact_counts[entity_id] >= total / 2_000
            assert abs(estimate - exact_counts[entity_id]) <= total / 5_000
