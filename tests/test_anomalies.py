"""Load anomaly alerts detect faults injected into stable shop data, with few false positives."""

from datetime import date, timedelta

import pytest

from tests.simulated_shop import generate_shop_tables
from tests.support import write_tables
from tillhouse.quality.jobs import load_anomaly_alerts, outlet_load_alerts

OUTAGE, DOUBLE_LOAD, STATE_OUTAGE, LOST_PAYMENTS, NULL_STATUSES = (
    date(2024, 3, day) for day in (5, 7, 12, 14, 19)
)
NULL_PRODUCTS, NULL_TYPES, NULL_BUYERS, IN_CENTS, CUT_SHORT = (
    date(2024, 4, day) for day in (2, 4, 9, 11, 16)
)
EARLY_NULL_SELLERS = date(2023, 9, 1)
LAST_DAY = date(2024, 8, 31)


def collect_alerts(
    spark, data_dir, tables: dict[str, list[dict]], as_of: date | None = None
) -> set[tuple]:
    alerts_df = load_anomaly_alerts(
        spark, write_tables(data_dir, **tables), as_of=as_of
    )
    return {
        (row.full_date, row.state, row.metric, row.alert) for row in alerts_df.collect()
    }


def purchase_date(order: dict) -> date | None:
    return (
        order["order_purchase_timestamp"] and order["order_purchase_timestamp"].date()
    )


@pytest.fixture(scope="module")
def alerts(spark, tmp_path_factory):
    """Inject synthetic faults into the shop data and return the resulting alerts."""
    tables = generate_shop_tables(orders_per_weekday=60)
    states = {
        customer["customer_id"]: customer["customer_state"]
        for customer in tables["raw_customers"]
    }

    dates = {
        order[key]: purchase_date(order)
        for order in tables["raw_orders"]
        for key in ("order_id", "customer_id")
    }

    def inject_fault(
        table: str, day: date, column: str, value_fn=lambda row: None
    ) -> None:
        key = "customer_id" if table == "raw_customers" else "order_id"
        tables[table] = [
            row | {column: value_fn(row)} if dates.get(row[key]) == day else row
            for row in tables[table]
        ]

    def nullify_id_in_one_state(customer: dict) -> str | None:
        return (
            None
            if customer["customer_state"] == "ZU"
            else customer["customer_unique_id"]
        )

    def get_copy_count(order: dict) -> int:
        day = purchase_date(order)
        state = states.get(order["customer_id"])
        is_after_cutoff = (
            day == CUT_SHORT and order["order_purchase_timestamp"].hour >= 6
        )
        is_dropped = (
            day in (OUTAGE, LAST_DAY)
            or (day, state) == (STATE_OUTAGE, "KV")
            or is_after_cutoff
        )
        return 0 if is_dropped else 2 if day == DOUBLE_LOAD else 1

    inject_fault("raw_orders", NULL_STATUSES, "order_status")
    inject_fault("raw_order_items", NULL_PRODUCTS, "product_id")
    inject_fault("raw_order_items", EARLY_NULL_SELLERS, "seller_id")
    inject_fault(
        "raw_order_items",
        IN_CENTS,
        "price",
        lambda row: row["price"] and round(row["price"] * 100),
    )
    inject_fault("raw_order_payments", NULL_TYPES, "payment_type")
    inject_fault("raw_order_payments", LOST_PAYMENTS, "order_id")
    inject_fault(
        "raw_customers", NULL_BUYERS, "customer_unique_id", nullify_id_in_one_state
    )
    orders = [
        order for order in tables["raw_orders"] for _ in range(get_copy_count(order))
    ]
    return collect_alerts(
        spark,
        tmp_path_factory.mktemp("faults"),
        tables | {"raw_orders": orders},
        as_of=LAST_DAY,
    )


FAULTS = [
    (OUTAGE, None, "orders", "missing"),
    (OUTAGE, None, "revenue", "missing"),
    (LAST_DAY, None, "orders", "missing"),
    (CUT_SHORT, None, "orders", "too_low"),
    (DOUBLE_LOAD, None, "orders", "too_high"),
    (STATE_OUTAGE, "KV", "orders", "missing"),
    (LOST_PAYMENTS, None, "no_payment_rate", "too_high"),
    (IN_CENTS, None, "typical_price", "too_high"),
    (NULL_STATUSES, None, "null_order_status_rate", "too_high"),
    (NULL_PRODUCTS, None, "null_product_id_rate", "too_high"),
    (NULL_TYPES, None, "null_payment_type_rate", "too_high"),
    (NULL_BUYERS, "ZU", "null_customer_unique_id_rate", "too_high"),
    (EARLY_NULL_SELLERS, None, "null_seller_id_rate", "too_high"),
]


@pytest.mark.parametrize("expected", FAULTS)
def test_detects_injected_fault(alerts, expected):
    assert expected in alerts


def test_normal_days_raise_no_alerts(alerts):
    assert {day for day, *_ in alerts} == {day for day, *_ in FAULTS}


def test_state_outage_does_not_flag_other_states(alerts):
    assert {state for day, state, *_ in alerts if day == STATE_OUTAGE} <= {"KV", None}


def test_detects_multi_day_outage_at_low_order_volume(spark, tmp_path):
    tables = generate_shop_tables(orders_per_weekday=4)
    outage_days = [OUTAGE + timedelta(days=n) for n in range(20)]
    orders = [
        order
        for order in tables["raw_orders"]
        if purchase_date(order) not in outage_days
    ]
    alert_days = {
        day
        for day, *_ in collect_alerts(spark, tmp_path, tables | {"raw_orders": orders})
    }
    assert set(outage_days[7:]) <= alert_days <= set(outage_days)


def test_sale_day_spike_raises_no_alerts(spark, tmp_path):
    tables = generate_shop_tables(orders_per_weekday=100)
    sale_day = date(2023, 11, 24)
    orders = [
        order
        for n, order in enumerate(tables["raw_orders"])
        if n % 4 == 0 or purchase_date(order) == sale_day
    ]
    assert collect_alerts(spark, tmp_path, tables | {"raw_orders": orders}) == set()


def test_short_history_raises_no_alerts(spark, tmp_path):
    assert (
        collect_alerts(spark, tmp_path, generate_shop_tables(), as_of=date(2023, 9, 5))
        == set()
    )


def test_outlet_alerts_flag_only_a_few_days(spark, large_dir):
    alerts = outlet_load_alerts(spark, large_dir).collect()
    assert {"orders", "typical_price", "no_items_rate", "no_payment_rate"} <= {
        row.metric for row in alerts
    }
    assert len({row.full_date for row in alerts}) <= 15
