"""Dashboard tests: hand-calculated results, consistency across sales sources, and scans in query plans."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows
from tillhouse.dashboard import jobs
from tillhouse.models.selection import NO_FILTER, SalesFilter

SELECTIONS = {
    "everything": NO_FILTER,
    "one day": SalesFilter(date(2024, 2, 29), date(2024, 2, 29)),
    "states": SalesFilter(states=("KV", "ZU")),
    "both": SalesFilter(date(2023, 3, 14), date(2024, 3, 1), ("KV", "TQ", "")),
    "nothing": SalesFilter(states=("none",)),
}


class TestSmallShop:
    SELECTIONS = {
        "all": NO_FILTER,
        "day": SalesFilter(date(2018, 1, 7), date(2018, 1, 7)),
        "unsold": SalesFilter(states=["TQ"]),
    }

    def test_kpis_include_canceled_orders_and_full_end_date(self, spark, flawed_dir):
        assert collect_sorted_rows(
            jobs.sales_kpis(spark, flawed_dir, self.SELECTIONS)
        ) == [
            ("all", 220, 2, 15, 110),
            ("day", 150, 1, 15, 150),
            ("unsold", 0, 0, 0, None),
        ]

    def test_kpi_cards(self, spark, flawed_dir):
        assert collect_sorted_rows(
            jobs.kpi_cards(spark, flawed_dir, self.SELECTIONS)
        ) == [
            ("all", "R$ 220", "2", "R$ 110", "Unknown"),
            ("day", "R$ 150", "1", "R$ 150", "Bed Bath Table"),
            ("unsold", "R$ 0", "0", None, "—"),
        ]

    def test_monthly_trend_is_sorted_and_omits_empty_months(self, spark, flawed_dir):
        months = jobs.monthly_trend(spark, flawed_dir).collect()
        assert months == [(date(2018, 1, 1), 150, 1), (date(2018, 3, 1), 70, 1)]

    def test_unmatched_and_uncategorised_products_are_grouped_as_unknown(
        self, spark, flawed_dir
    ):
        assert collect_sorted_rows(jobs.top_categories(spark, flawed_dir, n=1)) == [
            (1, "Unknown", 120, 2)
        ]

    def test_equal_payment_totals_count_once_per_order(self, spark, flawed_dir):
        assert collect_sorted_rows(jobs.order_level_payments(spark, flawed_dir)) == [
            (4, 2, 140)
        ]

    def test_parameterized_query_prevents_sql_injection(self, spark, flawed_dir):
        # The second state simulates a SQL injection attempt.
        params = {"states": ["ZU", "x') OR ('1'='1"]}
        sql = "SELECT state FROM dim_customer WHERE array_contains(:states, state)"
        assert collect_sorted_rows(
            jobs.parameterized_query(spark, flawed_dir, sql, params)
        ) == [("ZU",)]


def test_sales_filter_rejects_incomplete_date_range_and_states_as_string():
    with pytest.raises(ValueError, match="start and its end"):
        SalesFilter(start=date(2024, 1, 1))
    with pytest.raises(TypeError):
        SalesFilter(states="KV")
