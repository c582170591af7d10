"""Helpers for building small document tables. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.session import create_small_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "id row key document record bucket copy position fingerprint recipe hash chunk score rejected label part "
    "length start piece offset cell distance rank draw token_ids decoded_bytes problem keep_id a.b"
).split()

_SYLLABLES = {
    "north": ["ka", "ki", "tuk", "nor", "sk", "rå", "ost"],
    "south": ["la", "mi", "ño", "bel", "ve", "cia", "du"],
    "east": ["ра", "зо", "ми", "ск", "ту", "да", "не"],
}


def generate_text(seed: int, n_words: int = 80, language: str = "north") -> str:
    """Generate sentences of random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    )
    return text.rstrip(" ,.\n") + "."


LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "...",
    "a",
    "A b",
    "a B",
    "é\u00a0É x",
    "\x00",
    "😀 漢字 \ufeff",
    "x" * 70_000,
]
# Covers null ids, duplicate rows, one id with two different texts, and a text longer than one slice.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, "no id"), (None, "no id"), (None, "a"), (-5, None)],
    *[(100, "twice"), (100, "twice"), (100, "same id"), (101, LONG_TEXT)],
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame, adding a dummy column for each conflicting name not in the schema."""
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )
