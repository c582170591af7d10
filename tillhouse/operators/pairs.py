"""Exact counts of item pairs that co-occur in at least two baskets, for any basket size or item frequency.

Each (basket, item) row is processed from whichever side is cheaper, as in Chiba and Nishizeki,
"Arboricity and Subgraph Listing Algorithms" (1985). If the basket is small, or the item is in more baskets
than the basket has items, the item is paired with the basket's less frequent items. Other rows are never
expanded: a pair needs two baskets, so large baskets are intersected to find candidates, then probed to count them.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.rows import find_duplicate_values, union_all
from tillhouse.sources.storage import materialize

SMALL_BASKET_THRESHOLD = 500


def find_recurring_pairs(
    basket_items: DataFrame, small_basket_threshold: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return the recurring pairs ``item_a`` < ``item_b`` from distinct, non-null (``basket``, ``item``) rows.

    ``shared`` counts the baskets containing both items; ``baskets_a`` and ``baskets_b`` count each item's baskets.
    ``basket_items`` is scanned three times. ``small_basket_threshold`` affects only performance, not the result.
    """
    multi_item_rows = skew_safe_join(
        basket_items, find_duplicate_values(basket_items, "basket", "size"), "basket"
    )
    recurring_items = skew_safe_join(
        multi_item_rows, find_duplicate_values(basket_items, "item", "baskets"), "item"
    )
    # Entry structs compare by basket count first, so the less frequent item sorts first.
    entries = recurring_items.select(
        "basket", "size", struct("baskets", "item").alias("entry")
    )
    is_expanded = col("size") <= greatest("entry.baskets", lit(small_basket_threshold))
    observation = Observation()
    entries = materialize(
        entries.observe(observation, count_if(~is_expanded).alias("probed")), "baskets"
    )

    cooccurrences = skew_safe_join(
        _rename_entry_column(entries, "a"),
        _rename_entry_column(entries.where(is_expanded), "b"),
        "basket",
    )
    pair_counts = (
        cooccurrences.where("a < b").groupBy("a", "b").agg(count("*").alias("shared"))
    )
    if observation.get["probed"]:
        pair_counts = _add_large_basket_counts(
            pair_counts, entries.where(~is_expanded).drop("size")
        )
    return pair_counts.where(col("shared") > 1).selectExpr(
        "least(a.item, b.item) AS item_a",
        "greatest(a.item, b.item) AS item_b",
        "shared",
        "if(a.item < b.item, a.baskets, b.baskets) AS baskets_a",
        "if(a.item < b.item, b.baskets, a.baskets) AS baskets_b",
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Add the co-occurrence counts from ``large_baskets``, the rows that were not expanded."""
    overlaps = skew_safe_join(
        large_baskets, large_baskets.withColumnRenamed("basket", "other"), "entry"
    ).where("basket < other")
    overlap_pairs = skew_safe_join(
        _rename_entry_column(overlaps, "a"),
        _rename_entry_column(overlaps, "b"),
        ["basket", "other"],
    )
    zero_count_pairs = overlap_pairs.where("a < b").select(
        "a", "b", lit(0).alias("shared")
    )
    candidates = materialize(_sum_pair_counts(pair_counts, zero_count_pairs), "pairs")

    rarer_item_matches = skew_safe_join(
        candidates, _rename_entry_column(large_baskets, "a"), "a"
    )
    pair_matches = skew_safe_join(
        rarer_item_matches, _rename_entry_column(large_baskets, "b"), ["basket", "b"]
    )
    return _sum_pair_counts(
        candidates, pair_matches.select("a", "b", lit(1).alias("shared"))
    )


def _rename_entry_column(df: DataFrame, new_name: str) -> DataFrame:
    return df.drop("size").withColumnRenamed("entry", new_name)


def _sum_pair_counts(*count_dfs: DataFrame) -> DataFrame:
    return union_all(count_dfs).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
