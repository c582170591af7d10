"""Tests for the ML models: prediction coverage, holdout performance and data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.simulated_shop import generate_shop_tables
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_tables
from tillhouse.learning import jobs
from tillhouse.learning.recommendations import GLOBAL_POPULARITY_WEIGHT

CUTOFF = datetime(2024, 5, 1)

ORDER_EXAMPLES_SQL = """
    SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM raw_orders
    WHERE order_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND is_late IS NOT NULL
        AND order_purchase_timestamp >= '2024-05-01'
"""
ITEM_EXAMPLES_SQL = """
    SELECT order_id, order_item_id, product_id, freight_value FROM raw_order_items
    WHERE price >= 0 AND freight_value >= 0 AND shipping_limit_date {} '2024-05-01'
"""
PRODUCT_EXAMPLES_SQL = """
    SELECT product_id, ifnull(product_category_name, 'unknown') != 'unknown' AND product_id[-1] IN ('0', '1', '2')
           AS held_out, ifnull(product_category_name, 'unknown') AS category_name
    FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1 AND {} (held_out OR category_name = 'unknown')
"""
PURCHASES_SQL = """
    SELECT DISTINCT customer_unique_id, product_id
    FROM raw_order_items JOIN raw_orders USING (order_id) JOIN raw_customers USING (customer_id)
    WHERE price >= 0 AND freight_value >= 0 AND product_id IS NOT NULL AND customer_unique_id IS NOT NULL
        AND order_purchase_timestamp {} '2024-05-01'
"""

parametrize_training_dirs = pytest.mark.parametrize(
    "data_dir", ["shop_dir", "large_dir"], indirect=True
)
awkward = pytest.mark.parametrize("data_dir", ["awkward_dir"], indirect=True)


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one, with ties counted as half."""
    negative_scores = np.sort(scores[~labels])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return (num_below + num_at_or_below).mean() / 2 / len(negative_scores)


def write_modified_shop(output_dir, table_name: str, get_overrides) -> str:
    tables = generate_shop_tables()
    return write_tables(
        output_dir,
        **tables
        | {table_name: [row | get_overrides(row) for row in tables[table_name]]},
    )


def is_on_or_after_cutoff(timestamp: datetime | None) -> bool:
    return timestamp is not None and timestamp >= CUTOFF


class TestLateDeliveries:
    @parametrize_training_dirs
    def test_meets_minimum_roc_auc(self, spark, data_dir):
        predictions = jobs.late_delivery_model(spark, data_dir).toArrow()
        assert_same_rows(
            predictions.drop(["late_probability"]),
            run_sql(data_dir, ORDER_EXAMPLES_SQL),
        )
        assert (
            area_under_roc(
                predictions["is_late"].to_numpy(),
                predictions["late_probability"].to_numpy(),
            )
            >= 0.7
        )

    @awkward
    def test_predicts_valid_probability_for_each_edge_case_order(self, spark, data_dir):
        predictions = jobs.late_delivery_model(spark, data_dir).toArrow()
        assert_same_rows(
            predictions.drop(["late_probability"]),
            run_sql(data_dir, ORDER_EXAMPLES_SQL),
        )
        assert all(
            0 <= probability <= 1
            for probability in predictions["late_probability"].to_pylist()
        )

    def test_no_leakage_from_holdout_delivery_dates(self, spark, shop_dir, tmp_path):
        def delay_delivery(order):
            if (
                not is_on_or_after_cutoff(order["order_purchase_timestamp"])
                or not order["order_delivered_customer_date"]
            ):
                return {}
            delivered_at = order["order_delivered_customer_date"] + timedelta(days=30)
            return {
                "order_delivered_carrier_date": delivered_at,
                "order_delivered_customer_date": delivered_at,
            }

        baseline, perturbed = (
            {
                order_id: probability
                for order_id, _, probability in collect_sorted_rows(
                    jobs.late_delivery_model(spark, data_dir)
                )
            }
            for data_dir in (
                shop_dir,
                write_modified_shop(tmp_path, "raw_orders", delay_delivery),
            )
        )
        assert perturbed == pytest.approx(baseline, abs=1e-6)


class TestFreight:
    @parametrize_training_dirs
    def test_outperforms_median_baseline(self, spark, data_dir):
        predictions = jobs.freight_model(spark, data_dir).toArrow()
        assert_same_rows(
            predictions.drop(["predicted_freight"]),
            run_sql(data_dir, ITEM_EXAMPLES_SQL.format(">=")),
        )
        actuals = predictions["freight_value"].to_numpy()
        median = np.median(
            run_sql(data_dir, ITEM_EXAMPLES_SQL.format("<"))["freight_value"].to_numpy()
        )
        assert (
            abs(actuals - predictions["predicted_freight"].to_numpy()).mean()
            <= 0.6 * abs(actuals - median).mean()
        )

    @awkward
    def test_predicts_freight_once_per_edge_case_item(self, spark, data_dir):
        predictions = jobs.freight_model(spark, data_dir).toArrow()
        assert_same_rows(
            predictions.drop(["predicted_freight"]),
            run_sql(data_dir, ITEM_EXAMPLES_SQL.format(">=")),
        )
        assert all(
            freight >= 0 for freight in predictions["predicted_freight"].to_pylist()
        )

    def test_no_leakage_from_holdout_freight_values(self, spark, shop_dir, tmp_path):
        def inflate_freight(item):
            is_held_out = (
                is_on_or_after_cutoff(item["shipping_limit_date"])
                and item["freight_value"] is not None
            )
            return {"freight_value": 999.0} if is_held_out else {}

        baseline, perturbed = (
            sorted(
                jobs.freight_model(spark, data_dir)
                .toArrow()["predicted_freight"]
                .to_pylist()
            )
            for data_dir in (
                shop_dir,
                write_modified_shop(tmp_path, "raw_order_items", inflate_freight),
            )
        )
        assert perturbed == pytest.approx(baseline, abs=1e-6)


class TestCategories:
    @parametrize_training_dirs
    def test_outperforms_majority_class_baseline(self, spark, data_dir):
        predictions = jobs.category_imputation(spark, data_dir).toArrow()
        assert_same_rows(
            predictions.drop(["predicted_category"]),
            run_sql(data_dir, PRODUCT_EXAMPLES_SQL.format("")),
        )
        ((majority_class, _),) = Counter(
            self.training_categories(data_dir)
        ).most_common(1)
        holdout = [
            (actual, predicted)
            for _, is_held_out, actual, predicted in collect_sorted_rows(predictions)
            if is_held_out
        ]
        assert sum(actual == predicted for actual, predicted in holdout) >= 2 * sum(
            actual == majority_class for actual, _ in holdout
        )

    @awkward
    def test_predicts_known_category_for_each_edge_case_product(self, spark, data_dir):
        predictions = jobs.category_imputation(spark, data_dir).toArrow()
        assert_same_rows(
            predictions.drop(["predicted_category"]),
            run_sql(data_dir, PRODUCT_EXAMPLES_SQL.format("")),
        )
        assert set(predictions["predicted_category"].to_pylist()) <= set(
            self.training_categories(data_dir)
        )

    def test_no_leakage_from_holdout_categories(self, spark, shop_dir, tmp_path):
        def mislabel_category(product):
            is_held_out = product["product_category_name"] and (
                product["product_id"] or ""
            ).endswith(tuple("012"))
            return {"product_category_name": "mislabelled"} if is_held_out else {}

        baseline_df, perturbed_df = (
            jobs.category_imputation(spark, data_dir).drop("category_name")
            for data_dir in (
                shop_dir,
                write_modified_shop(tmp_path, "raw_products", mislabel_category),
            )
        )
        assert_same_rows(perturbed_df, baseline_df)

    @staticmethod
    def training_categories(data_dir: str) -> list[str]:
        return run_sql(data_dir, PRODUCT_EXAMPLES_SQL.format("NOT"))[
            "category_name"
        ].to_pylist()


@pytest.fixture
def wholesale_dir(tmp_path):
    """Write the simulated shop tables plus three customers who bought most, nearly all, and all products."""
    tables = generate_shop_tables()
    for customer_id, skipped_products in (
        ("most", range(0, 900, 17)),
        ("nearly", (3, 500, 899)),
        ("all", ()),
    ):
        order = {
            "order_id": customer_id,
            "customer_id": customer_id,
            "order_purchase_timestamp": datetime(2024, 1, 1),
        }
        item = {"order_id": customer_id, "price": 1.0, "freight_value": 0.0}
        tables["raw_customers"].append(
            {"customer_id": customer_id, "customer_unique_id": customer_id}
        )
        tables["raw_orders"].append(order)
        tables["raw_order_items"] += [
            item | {"product_id": f"p{n}"}
            for n in range(900)
            if n not in skipped_products
        ]
    return write_tables(tmp_path, **tables)


class TestRecommendations:
    @pytest.mark.parametrize(
        "data_dir", ["shop_dir", "awkward_dir", "wholesale_dir"], indirect=True
    )
    def test_matches_brute_force_scoring(self, spark, data_dir):
        train_purchases = self.products_by_buyer(data_dir, "<")
        categories_sql = "SELECT product_id, min(ifnull(product_category_name, 'unknown')) FROM raw_products GROUP BY ALL"
        category_by_product = defaultdict(
            lambda: "unknown", collect_sorted_rows(run_sql(data_dir, categories_sql))
        )
        buyer_counts = Counter(
            product for products in train_purchases.values() for product in products
        )
        category_totals = Counter(
            category_by_product[product] for product in buyer_counts.elements()
        )
        global_total = buyer_counts.total()

        def recommend_top_products(purchased: set[str]) -> list[str]:
            category_affinity = Counter(
                category_by_product[product] for product in purchased
            )

            def score(product: str) -> float:
                category_share = (
                    buyer_counts[product]
                    / category_totals[category_by_product[product]]
                )
                return category_affinity[
                    category_by_product[product]
                ] * category_share + GLOBAL_POPULARITY_WEIGHT * (
                    buyer_counts[product] / global_total
                )

            return sorted(
                buyer_counts.keys() - purchased,
                key=lambda product: (-score(product), product),
            )[:10]

        expected = {
            buyer: top_products
            for buyer, purchased in train_purchases.items()
            if (top_products := recommend_top_products(purchased))
        }
        assert self.recommended(spark, data_dir) == expected

    @parametrize_training_dirs
    def test_hit_rate_meets_popularity_baseline(self, spark, data_dir):
        train_purchases, holdout_purchases = (
            self.products_by_buyer(data_dir, cutoff_operator)
            for cutoff_operator in ("<", ">=")
        )
        buyer_counts = Counter(
            product for products in train_purchases.values() for product in products
        )
        best_sellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        recommendations = self.recommended(spark, data_dir)

        def get_unpurchased_best_sellers(buyer: str) -> list[str]:
            return [
                product
                for product in best_sellers[: len(train_purchases[buyer]) + 10]
                if product not in train_purchases[buyer]
            ][:10]

        returning_buyers = train_purchases.keys() & holdout_purchases.keys()
        hits = sum(
            not holdout_purchases[buyer].isdisjoint(recommendations[buyer])
            for buyer in returning_buyers
        )
        assert hits >= sum(
            not holdout_purchases[buyer].isdisjoint(get_unpurchased_best_sellers(buyer))
            for buyer in returning_buyers
        )

    @staticmethod
    def products_by_buyer(data_dir: str, cutoff_operator: str) -> dict[str, set[str]]:
        products = defaultdict(set)
        for buyer, product in collect_sorted_rows(
            run_sql(data_dir, PURCHASES_SQL.format(cutoff_operator))
        ):
            products[buyer].add(product)
        return products

    @staticmethod
    def recommended(spark, data_dir: str) -> dict[str, list[str]]:
        recommendations = defaultdict(list)
        for buyer, rank, product in collect_sorted_rows(
            jobs.product_recommendations(spark, data_dir)
        ):
            recommendations[buyer].append(product)
            assert rank == len(recommendations[buyer])
        return recommendations


class TestForecast:
    ACTUALS = """
        WITH located AS (FROM sales WHERE state IS NOT NULL),
        span AS (SELECT min(full_date) AS first_day, max(full_date) - 27 AS test_day FROM located),
        past AS (
            SELECT state, sum(price)::DOUBLE / (test_day - first_day) AS usual, test_day
            FROM located, span WHERE full_date < test_day GROUP BY state, test_day, first_day
        ),
        days AS (SELECT state, usual, test_day + n::INT AS full_date FROM past, range(28) r(n))
        SELECT state, full_date, ifnull(sum(price), 0)::DOUBLE AS revenue, usual
        FROM days LEFT JOIN located USING (state, full_date) GROUP BY state, full_date, usual
    """

    def test_no_leakage_from_holdout_period(self, spark, shop_dir, tmp_path):
        def inflate_price(item):
            is_recent = item["shipping_limit_date"] and item[
                "shipping_limit_date"
            ] > datetime(2024, 8, 20)
            return {"price": 9_999.0} if is_recent else {}

        baseline_df, perturbed_df = (
            jobs.revenue_forecast(spark, data_dir).drop("revenue")
            for data_dir in (
                shop_dir,
                write_modified_shop(tmp_path, "raw_order_items", inflate_price),
            )
        )
        assert_same_rows(perturbed_df, baseline_df)
