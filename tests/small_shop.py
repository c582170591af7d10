"""Two shop datasets small enough to verify by hand: clean CSV files and dirty raw tables.

All values are synthetic.
"""

from datetime import datetime
from pathlib import Path

from tillhouse.schemas import RAW_SCHEMAS

CLEAN_RECORDS = {
    "orders": [
        "o1,c1,delivered,2024-01-07 23:59:59,2024-01-08,2024-01-09,2024-01-12,2024-01-20",
        "o2,c2,canceled,2024-03-01 00:00:00,,,,2024-03-15",
    ],
    "customers": ['c1,u1,01310,"vila d\'água, sul",kv', "c2,u2,20000,porto,ZU"],
    "products": ["p1,bed_bath,10,200,1,500,10,10,10", "p2,,,,,,,,"],
    "order_items": [
        "o1,1,p1,s1,2024-01-10,100.5,10",
        "o1,2,p2,s1,2024-01-10,50,5",
        "o2,1,p1,s2,2024-03-04,70,0",
    ],
    "order_payments": [
        "o1,1,credit_card,3,160",
        "o1,2,voucher,1,5.5",
        "o2,1,boleto,1,70",
    ],
}
CLEAN_REVENUE = 220.5


def write_source_csvs(source_dir: Path, **extra_records: list[str] | None) -> str:
    """Write the five clean CSV files, appending any extra records per table. Pass None to omit a table's file."""
    source_dir.mkdir(parents=True)
    for table, records in CLEAN_RECORDS.items():
        if (extra_lines := extra_records.get(table, [])) is not None:
            lines = [",".join(RAW_SCHEMAS[table]), *records, *extra_lines, ""]
            (source_dir / f"{table}.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(source_dir)


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build raw tables with one example of each reason a row is excluded from the fact table or the dashboard."""

    def to_dicts(columns: str, *rows: tuple) -> list[dict]:
        return [dict(zip(columns.split(), row, strict=True)) for row in rows]

    return {
        "raw_customers": to_dicts(
            "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state",
            ("c1", "u1", " 01310", " monte-alto ", " kv"),
            ("c2", "u2", "20000", "santa clara d'oeste", "ZU"),
            ("c3", "u3", "30000", "belo campo", "TQ"),
        ),
        "raw_products": to_dicts(
            "product_id product_category_name", ("p1", "bed_bath_table"), ("p2", None)
        ),
        "raw_orders": to_dicts(
            "order_id customer_id order_status order_purchase_timestamp",
            ("o1", "c1", "delivered", datetime(2018, 1, 7, 23, 59, 59)),
            ("o2", "c2", "canceled", datetime(2018, 3, 1)),
            ("o3", "c3", "shipped", datetime(2018, 4, 2, 10)),
            ("o4", "c9", "delivered", datetime(2018, 1, 6, 12)),
            ("o5", "c1", "lost", None),
        ),
        "raw_order_items": to_dicts(
            "order_id order_item_id product_id price freight_value",
            ("o1", 1, "p1", 100, 10),
            ("o1", 2, "p2", 50, 5),
            ("o1", 3, "p1", None, 1),
            ("o2", 1, "p1", -1, 0),
            ("o2", 2, "p9", 70, 0),
            ("o4", 1, "p1", 30, 3),
            ("o5", 1, "p1", 20, 2),
            ("o9", 1, "p1", 40, 4),
        ),
        "raw_order_payments": to_dicts(
            "order_id payment_sequential payment_type payment_value",
            ("o1", 1, "credit_card", 60),
            ("o1", 2, "voucher", 10),
            ("o2", 1, "boleto", 70),
            ("o4", 1, "wallet", -5),
        ),
    }
