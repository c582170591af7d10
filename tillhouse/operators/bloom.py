"""Exact semi and anti joins that shuffle little more than the matching rows, regardless of the number of keys.

A Bloom filter of the keys identifies most non-matching rows before the shuffle. Unlike the key set, its size is
bounded, so it can always be broadcast. A saturated filter sends more false positives to the exact join but does
not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tillhouse.functions import quoted
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.storage import is_broadcastable

# Maximum number of rows in a filter. Each row is a 64-bit word, and each key sets three bits in one word.
FILTER_WORDS = 2**20

_WORD, _BITS = "_filter_word", "_filter_bits"


def build_bloom_filter(keys: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter from a column's values. It must be probed with a column of the same type."""
    word_index, bitmask = _word_and_bitmask(key)
    return keys.groupBy(word_index.alias(_WORD)).agg(bit_or(bitmask).alias(_BITS))


def filter_possible_matches(
    rows: DataFrame, bloom_filter: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose key passes the Bloom filter, including false positives, without shuffling them."""
    return _join_bloom_filter(rows, bloom_filter, key, "left_semi")


def filter_definite_misses(
    rows: DataFrame, bloom_filter: DataFrame, key: str
) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the exact complement of ``filter_possible_matches``."""
    return _join_bloom_filter(rows, bloom_filter, key, "left_anti")


def with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi join ``rows`` to ``keys``, which should be distinct."""
    if is_broadcastable(keys):
        return _joined(rows, broadcast(keys), key, "left_semi")
    return _joined(
        filter_possible_matches(rows, build_bloom_filter(keys, key), key),
        keys,
        key,
        "left_semi",
    )


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Anti join ``rows`` to ``keys``, which should be distinct. Null keys are kept; ``rows`` may be scanned twice."""
    if is_broadcastable(keys):
        return _joined(rows, broadcast(keys), key, "left_anti")
    bloom_filter = build_bloom_filter(keys, key)
    return filter_definite_misses(rows, bloom_filter, key).union(
        _joined(
            filter_possible_matches(rows, bloom_filter, key), keys, key, "left_anti"
        )
    )


def _joined(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    return skew_safe_join(rows, keys, key, how).select(*map(quoted, rows.columns))


def _join_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: str, how: str
) -> DataFrame:
    word_index, bitmask = _word_and_bitmask(key)
    return rows.join(
        broadcast(bloom_filter),
        (col(_WORD) == word_index) & (col(_BITS).bitwiseAND(bitmask) == bitmask),
        how,
    )


def _word_and_bitmask(key: str) -> tuple[Column, Column]:
    """Derive a key's word index and bitmask from different bit ranges of a single hash."""
    hash_sql = f"xxhash64({quoted(key)})"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return expr(f"int(pmod({hash_sql}, {FILTER_WORDS}))"), expr(bitmask_sql)
