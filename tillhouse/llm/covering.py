"""Find pairs of 64-bit fingerprints within a Hamming distance by joining on the anchors of a covering code.

Implements the anchor-points join of Afrati et al., "Fuzzy Joins Using MapReduce" (2012). Every word is within
the covering radius of one anchor, its *home anchor*. Any word within distance d of it is within radius plus d of
that anchor, so replicating each fingerprint to all anchors in that range gives every matching pair a join key.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftright,
    when,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.storage import materialize

COVERING_RADIUS = 1
MAX_DISTANCE = 3

_SHORTEST_CODE, _LONGEST_CODE = 31, 63
_FINGERPRINTS_PER_TASK = 50_000
_UNCOVERED_PARTS = 6


@dataclass(frozen=True)
class HammingCode:
    """A code of covering radius 1 on the lowest ``length`` bits of a fingerprint.

    Uses the longest Hamming code that fits and leaves the remaining bits unconstrained. Anchors are computed,
    never enumerated. Ignoring bits can only reduce the distance between fingerprints, so ``length`` does not
    affect recall: a longer code produces more replicas, a shorter one more comparisons.
    """

    length: int

    @classmethod
    def for_size(cls, n_fingerprints: int) -> "HammingCode":
        """Return the shortest code of at least 31 bits that has more anchors than there are fingerprints."""
        length = n_fingerprints.bit_length() + cls(_SHORTEST_CODE).checks
        return cls(min(max(length, _SHORTEST_CODE), _LONGEST_CODE))

    @property
    def checks(self) -> int:
        """The number of parity checks. One word in ``2 ** checks`` is an anchor."""
        return (self.length + 1).bit_length() - 1

    def word(self, fingerprint: Column) -> Column:
        """Extract the bits that the code covers."""
        return fingerprint.bitwiseAND((1 << self.length) - 1)

    def syndrome(self, word: Column) -> Column:
        """Return the one-based position of the bit that differs from the word's home anchor, or 0 for an anchor."""

        def syndrome_bit(check: int) -> Column:
            parity_mask = sum(
                1 << (position - 1)
                for position in range(1, 1 << self.checks)
                if position >> check & 1
            )
            return shiftleft(bit_count(word.bitwiseAND(parity_mask)) % 2, check)

        return reduce(add, map(syndrome_bit, range(self.checks)))

    def homes(self, fingerprints: DataFrame) -> DataFrame:
        """Assign each ``fingerprint`` to its home ``anchor``, the one within the covering radius."""
        word = self.word(col("fingerprint"))
        correction = shiftright(
            call_function("shiftleft", lit(1).cast("long"), self.syndrome(word)), 1
        )
        return fingerprints.select(
            self.word(word.bitwiseXOR(correction)).alias("anchor"), "fingerprint"
        )

    def replicate(self, fingerprints: DataFrame, radius: int) -> DataFrame:
        """Replicate each ``fingerprint`` to every ``anchor`` within ``radius``.

        A bit-flip mask maps a word to an anchor if both have the same syndrome. The broadcast table of masks
        is independent of the data: at most 41,728 rows for radius 3 and 637,393 for radius 4.
        """
        bits = [1 << position for position in range(self.length)]
        flip_masks = [
            sum(subset)
            for count in range(radius + 1)
            for subset in combinations(bits, count)
        ]
        flips = fingerprints.sparkSession.createDataFrame(
            pa.table({"flips": flip_masks})
        )
        flips = flips.withColumn("syndrome", self.syndrome(col("flips")))
        word = self.word(col("fingerprint"))
        return (
            fingerprints.withColumn("syndrome", self.syndrome(word))
            .join(broadcast(flips), "syndrome")
            .select(word.bitwiseXOR(col("flips")).alias("anchor"), "fingerprint")
        )

    def uncovered_masks(self, distance: int) -> list[int]:
        """Return signed masks of the uncovered bits. Fingerprints within ``distance`` match under at least one.

        The bits are assigned to parts round-robin, and each mask omits ``distance`` of the parts.
        """
        part_positions = (
            range(self.length + offset, 64, _UNCOVERED_PARTS)
            for offset in range(_UNCOVERED_PARTS)
        )
        part_masks = [
            sum(1 << position for position in positions) for positions in part_positions
        ]
        masks = {
            sum(subset)
            for subset in combinations(part_masks, _UNCOVERED_PARTS - distance)
        }
        return sorted(mask - (mask >> 63 << 64) for mask in masks)


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    code: HammingCode | None = None,
    skew_threshold: int = 1_000,
) -> DataFrame:
    """Return each pair ``low < high`` of the distinct ``fingerprint`` values within ``max_distance`` bits, once.

    The few fingerprints assigned to an anchor are compared with the replicas sent to it; replicas are never compared
    with each other. Large near-duplicate clusters cause skew, so an anchor assigned over ``skew_threshold`` fingerprints
    is subpartitioned by the uncovered bits. This spreads it across tasks and avoids most comparisons without losing pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    n_fingerprints = fingerprints.count()
    code = code or HammingCode.for_size(n_fingerprints)
    # Fingerprints are so small that, without repartitioning, a task would get millions and replicate each hundreds of times.
    repartitioned = fingerprints.repartition(
        1 + n_fingerprints // _FINGERPRINTS_PER_TASK, "fingerprint"
    )
    assignments = code.homes(fingerprints)
    replicas = code.replicate(repartitioned, COVERING_RADIUS + max_distance)
    skewed_anchors = (
        assignments.groupBy("anchor").count().where(col("count") > skew_threshold)
    )
    skewed_anchors = materialize(skewed_anchors.select("anchor"), "crowded-anchors")
    if skewed_anchors.isEmpty():
        return _compare_candidates(
            assignments, replicas, ["anchor"], max_distance
        ).select("low", "high")

    unskewed_pairs = _compare_candidates(
        skew_safe_join(assignments, skewed_anchors, "anchor", "left_anti"),
        replicas,
        ["anchor"],
        max_distance,
    )
    skewed_sides = [
        skew_safe_join(side, skewed_anchors, "anchor", "left_semi")
        for side in (assignments, replicas)
    ]
    return unskewed_pairs.select("low", "high").union(
        _compare_candidates_by_mask(
            *skewed_sides, code.uncovered_masks(max_distance), max_distance
        )
    )


def _compare_candidates(
    assignments: DataFrame, replicas: DataFrame, join_keys: list[str], max_distance: int
) -> DataFrame:
    """Join assigned fingerprints (``low``) to replicas (``high``), keeping pairs ``low < high`` within ``max_distance``."""
    low_df = assignments.withColumnRenamed("fingerprint", "low")
    high_df = replicas.withColumnRenamed("fingerprint", "high")
    return high_df.join(low_df.hint("shuffle_hash"), join_keys).where(
        f"low < high AND bit_count(low ^ high) <= {max_distance}"
    )


def _compare_candidates_by_mask(
    assignments: DataFrame, replicas: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Compare fingerprints with the same anchor and masked bits, deduplicating pairs by their first matching mask."""
    masked_sides = [
        side.withColumn("mask", explode(array(*map(lit, masks)))).selectExpr(
            "*", "fingerprint & mask AS bits"
        )
        for side in (assignments, replicas)
    ]
    first_mask = coalesce(
        *(when(expr("low ^ high").bitwiseAND(mask) == 0, mask) for mask in masks)
    )
    pairs = _compare_candidates(*masked_sides, ["anchor", "mask", "bits"], max_distance)
    return pairs.where(col("mask") == first_mask).select("low", "high")
