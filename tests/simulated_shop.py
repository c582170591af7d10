"""Synthetic shop data with known patterns, so tests can check that a model learns them.

Delivery delays vary by seller and state, freight depends on weight and distance, product measurements vary by
category, each customer has a preferred category, and order volume drops on weekends.
A few rows in every table are duplicated or have a value set to null.
"""

import random
from datetime import datetime, timedelta

from tillhouse.schemas import RAW_SCHEMAS

FIRST_DAY = datetime(2023, 9, 1)
DAYS = 366

# State -> (relative share of customers, mean transit days).
STATES = {"KV": (5, 3), "ZU": (2, 6), "TQ": (2, 9), "LW": (1, 12)}
CATEGORIES = ("pens", "books", "shoes", "lamps", "chairs", "sofas")

_MEASURES = list(RAW_SCHEMAS["products"])[2:]


def generate_shop_tables(
    seed: int = 1, orders_per_weekday: int = 24
) -> dict[str, list[dict]]:
    """Generate rows for the five raw tables, keyed by table name."""
    rng = random.Random(seed)
    products = [_generate_product(rng, index) for index in range(900)]
    category_pools = [
        products[offset :: len(CATEGORIES)] for offset in range(len(CATEGORIES))
    ]
    popularity = [1 / (rank + 3) for rank in range(len(category_pools[0]))]
    buyer_states = rng.choices(
        list(STATES), [share for share, _ in STATES.values()], k=2_500
    )

    tables = {
        "orders": [],
        "customers": [],
        "order_items": [],
        "order_payments": [],
        "products": products,
    }
    for day in (FIRST_DAY + timedelta(days=n) for n in range(DAYS)):
        mean_orders = (
            orders_per_weekday // 2 if day.weekday() >= 5 else orders_per_weekday
        )
        for _ in range(round(rng.gauss(mean_orders, mean_orders**0.5))):
            buyer_id = rng.randrange(len(buyer_states))
            pool = (
                category_pools[buyer_id % len(category_pools)]
                if rng.random() < 0.8
                else rng.choice(category_pools)
            )
            basket = rng.choices(pool, popularity, k=rng.choice([1, 1, 2]))
            _add_order(
                rng,
                tables,
                day + timedelta(hours=rng.uniform(0, 24)),
                buyer_id,
                buyer_states[buyer_id],
                basket,
            )
    return {
        f"raw_{name}": _inject_dirty_data(rng, rows) for name, rows in tables.items()
    }


def _generate_product(rng: random.Random, index: int) -> dict:
    category_index = index % len(CATEGORIES)
    measures = {
        name: float(round((category_index + 1) * 8 * rng.lognormvariate(0, 0.25)))
        for name in _MEASURES
    }
    measures["product_weight_g"] *= 150
    category = None if rng.random() < 0.03 else CATEGORIES[category_index]
    return {"product_id": f"p{index}", "product_category_name": category, **measures}


def _add_order(
    rng: random.Random,
    tables: dict,
    purchased_at: datetime,
    buyer_id: int,
    state: str,
    basket: list[dict],
) -> None:
    order_index = len(tables["orders"])
    seller_id = rng.randrange(12)
    transit_days = STATES[state][1]
    order_id = f"o{order_index}"
    customer_id = f"c{order_index}"
    shipped_at = purchased_at + timedelta(
        days=rng.uniform(0.5, 1.5) * (1 + seller_id % 6)
    )
    tables["customers"].append(
        {
            "customer_id": customer_id,
            "customer_unique_id": f"u{buyer_id}",
            "customer_state": state,
        }
    )
    tables["orders"].append(
        {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_status": "delivered",
            "order_purchase_timestamp": purchased_at,
            "order_delivered_carrier_date": shipped_at,
            "order_delivered_customer_date": shipped_at
            + timedelta(days=rng.uniform(0.5, 1.5) * transit_days),
            "order_estimated_delivery_date": purchased_at
            + timedelta(days=rng.randint(10, 18)),
        }
    )
    items = [
        {
            "order_id": order_id,
            "order_item_id": item_id,
            "product_id": product["product_id"],
            "seller_id": f"s{seller_id}",
            "shipping_limit_date": purchased_at + timedelta(days=4),
            "price": round(rng.uniform(20, 80), 2),
            "freight_value": round(
                (4 + product["product_weight_g"] / 500)
                * transit_days
                / 3
                * rng.uniform(0.9, 1.1),
                2,
            ),
        }
        for item_id, product in enumerate(basket, 1)
    ]
    tables["order_items"] += items
    order_total = round(sum(item["price"] + item["freight_value"] for item in items), 2)
    tables["order_payments"].append(
        {"order_id": order_id, "payment_type": "boleto", "payment_value": order_total}
    )


def _inject_dirty_data(rng: random.Random, rows: list[dict]) -> list[dict]:
    dirty_rows = [
        row | {rng.choice(list(row)): None} if rng.random() < 0.01 else row
        for row in rows
    ]
    return dirty_rows + rng.sample(dirty_rows, len(dirty_rows) // 200)
