"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts that share most of their shingles have fingerprints within a small Hamming distance.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import make_arrow_udf
from tillhouse.llm.columns import named, text_or_empty
from tillhouse.llm.covering import find_near_duplicate_pairs
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import skew_safe_join, with_group_totals
from tillhouse.sources.storage import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 60_000


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in
    the connected component. Only distinct fingerprints are compared, so exact duplicates add no comparisons.

    Null, empty and blank texts have fingerprint zero and are linked as usual. Long texts are not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input produces an empty result.
    """
    simhash_udf = make_arrow_udf(
        documents.sparkSession, partial(_fingerprints, shingle_words), "long"
    )
    fingerprint = simhash_udf(text_or_empty(text_column).cast("binary")).alias(
        "fingerprint"
    )
    hashed = materialize(
        documents.select(named(id_column).alias("id"), fingerprint), "fingerprints"
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
        "distinct-fingerprints",
    )

    roots = find_component_roots(
        find_near_duplicate_pairs(distinct.select("fingerprint"), max_distance),
        "low",
        "high",
    )
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    components = with_group_totals(
        members, "root", F.min("first_id").alias("component_id")
    )
    return skew_safe_join(hashed, components, "fingerprint").select(
        col("id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(_fingerprint(text, shingle_words) for text in texts.to_pylist())
    return pa.array(np.frombuffer(packed, np.int64))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the bitwise majority of the shingle hashes. Lowercasing and splitting bytes are ASCII-only."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
