"""Small synthetic input tables with far more data quality issues than real data.

Ids have low cardinality, so join keys are duplicated on both sides of every join; 10% of values are null; amounts
tie; and strings and timestamps cover edge cases in CSV parsing, case conversion and time zone handling.
"""

import random
from datetime import date, datetime, timedelta

from tillhouse.schemas import (
    INTEGER,
    NUMBER,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    RAW_SCHEMAS,
    TIME,
)

CITIES = (
    "vila d'ÁGUA-sul 2A",
    " VILA D'ÁGUA-SUL 2a ",
    "   ",
    "",
    "NA",
    "\\N",
    "tab\there",
    'say "hi", ok',
    '"',
    '""',
    ",",
    "two\nlines",
    "\nstarts and ends\n",
    "dos\r\nbreak",
    "lone\rreturn",
    'a\n"b",c\nd',
    "back\\slash\\",
    "#1 town",
    "澄岚 porto",
    "привет мир",
    "😀 face",
    "long " * 2_000,
)
# In New York, the second timestamp falls in a DST gap and the third in a DST overlap.
TIMES = (
    datetime(2022, 10, 31, 23, 59, 59, 999_999),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 3, 14, 23, 59, 59),
    datetime(2023, 3, 15),
    datetime(2023, 12, 31, 12, 0, 0, 1),
    datetime(2024, 2, 29, 23, 59, 59),
    datetime(2024, 3, 1),
    datetime(2024, 7, 1),
    datetime(2024, 8, 31, 18),
)
AMOUNTS = (0.0, 0.01, 0.5, 1.5, 10.0, 10.0, 19.99, 1234.5, -5.0)

VALUE_POOLS = {
    "order_id": [f"o{n}" for n in range(70)] + ["", "null"],
    "customer_id": [f"c{n}" for n in range(50)] + [" c1"],
    "customer_unique_id": [f"u{n}" for n in range(120)] + ["c1"],
    "product_id": [f"p{n}" for n in range(30)],
    "seller_id": [f"s{n}" for n in range(5)],
    "order_status": [*ORDER_STATUSES, *["delivered"] * 8, "Delivered", "lost "],
    "payment_type": [*PAYMENT_TYPES, "wallet"],
    "customer_zip_code_prefix": ["01310", " 01310 ", "20000"],
    "customer_city": CITIES,
    "customer_state": [
        "KV",
        "kv",
        " TQ ",
        "LW",
        "ZU",
        "bx",
        "KV\t",
        "  ",
        "KV') OR ('1'='1",
    ],
    "product_category_name": [
        "a_b",
        "a b",
        "A_B",
        "3d_filament",
        "café's",
        "unknown",
        "",
        *"cdefghijk",
    ],
    INTEGER: [1, 2, 3, 2**53 + 1, 2**53],
    NUMBER: AMOUNTS,
    TIME: TIMES,
}
PARSING_EDGE_CASES = (
    "12,50",
    "1d",
    "R$ 5",
    " 7 ",
    "+3",
    "1.25e1",
    "5.",
    ".5",
    "9223372036854775808",
    "2024-02-30",
    "2024-02-29",
    "2024-01-01 24:00:00",
    "2024-01-01T10:00:00",
    "2024-01-01 10:00:00.1234567",
    "TRUE",
    "7\n",
    "n/a",
    "\\N",
)
MALFORMED_RECORDS = (
    'x,"never closed',
    'x,mid"quote,y',
    'x,"early"end,y',
    'x, "spaced",y',
    "," * 12,
    "short",
    " ",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    row_counts = {
        "orders": 110,
        "customers": 80,
        "products": 40,
        "order_items": 300,
        "order_payments": 100,
    }
    tables = {
        f"raw_{name}": _add_duplicates(
            rng, [_generate_row(rng, name) for _ in range(n)]
        )
        for name, n in row_counts.items()
    }
    change_feeds = {
        "order_updates": _generate_updates(rng, "orders", 60),
        "customer_updates": _generate_updates(rng, "customers", 70),
    }
    records = _generate_export_records(rng)
    # Historical address changes coincide exactly with purchase timestamps.
    past_updates = [
        row | {"changed_at": TIMES[row["update_id"] % len(TIMES)]}
        for row in _generate_updates(rng, "customers", 150)
    ]
    return (
        tables
        | change_feeds
        | {"export_records": records, "past_customer_updates": past_updates}
    )


def format_csv_line(fields, always_quote: bool = False) -> str:
    """Serialize the fields as one record in the shop's CSV format."""

    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = always_quote or any(character in text for character in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, fields))


def _generate_row(rng: random.Random, table: str) -> dict:
    return {
        name: (
            None
            if rng.random() < 0.1
            else rng.choice(VALUE_POOLS.get(name) or VALUE_POOLS[data_type])
        )
        for name, data_type in RAW_SCHEMAS[table].items()
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10)


def _generate_updates(rng: random.Random, table: str, n_updates: int) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1, 1_000), n_updates):
        changed_at = datetime(
            2024, rng.choice([8, 9]), 30, rng.choice([1, 23]), rng.choice([0, 30])
        )
        delay = timedelta(
            days=rng.choice([0, 1, 1, 40]), microseconds=rng.choice([0, 1])
        )
        updates.append(
            {
                "update_id": update_id,
                "changed_at": changed_at,
                "sent_at": changed_at + delay,
            }
        )
    return _add_duplicates(
        rng, [update | _generate_row(rng, table) for update in updates]
    )


def _generate_export_records(rng: random.Random) -> list[dict]:
    """Generate four days of exports with schema drift (reordered, dropped and added columns) and malformed records."""
    snapshots = {
        table: [_generate_row(rng, table) for _ in range(30)] for table in RAW_SCHEMAS
    }
    files = [
        (date(2024, 1, 2), "Orders", "Note,note,,Flag", ["a,1,2,true", "b,2,,FALSE"])
    ]
    for day in range(4):
        for table, rows in snapshots.items():
            if day and rng.random() < 0.25:
                continue
            columns = list(RAW_SCHEMAS[table])
            if day > 1:
                columns = rng.sample([*columns, "extra"], len(columns))
            header = format_csv_line(
                [
                    f" {name.replace('_', ' ').title()}\t" if day else name
                    for name in columns
                ],
                day == 2,
            )
            records = [
                format_csv_line(
                    [
                        (
                            rng.choice(PARSING_EDGE_CASES)
                            if day > 1 and rng.random() < 0.1
                            else row.get(name)
                        )
                        for name in columns
                    ],
                    always_quote=rng.random() < 0.2,
                )
                for row in rng.choices(rows, k=40)
            ]
            if day == 3:
                records[5:5] = [*MALFORMED_RECORDS, header]
            files.append((date(2024, 1, 1 + day), table, header, records))
    lines = [
        (day, table, header, text)
        for day, table, header, records in files
        for text in records
    ]
    columns = ("record_id", "export_date", "table_name", "header_line", "record_text")
    return [
        dict(zip(columns, (record_id, *line)))
        for record_id, line in enumerate(lines, 1)
    ]
