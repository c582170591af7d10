"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries. Each distinct chunk gets an id that is checked for hash
collisions, and a document's *recipe* is the ordered list of its chunk ids. Two texts are equal if and only if
their recipes are. Text is shuffled once, as size-bounded chunks that have already been deduplicated map-side;
all later steps shuffle only recipes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.columns import named, text_or_empty
from tillhouse.operators.joins import skew_safe_join, with_group_totals
from tillhouse.operators.rows import find_duplicate_values
from tillhouse.sources.storage import materialize

# A segment ends at a newline or a period, or after 256 characters.
_SEGMENT_PATTERN = r"[^\n.]{1,256}+[\n.]?|[\n.]"
_MAX_CHUNK_FACTOR = 8


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    segments_per_chunk: int = 32,
    hash_bits: int = 64,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Among rows with identical text, the one with the largest id is kept. Null text is treated as empty, and null
    ids sort first. Duplicate rows all count towards ``group_size``, and exactly one row per group is ``kept``.
    Other columns are ignored, text length is unlimited, and empty input produces empty output. The result does
    not depend on ``segments_per_chunk`` or ``hash_bits``.
    """
    texts = documents.select(
        named(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    document_key = struct("id", sha2("text", 256).alias("sha256")).alias("document")
    chunks = content_defined_chunks(col("text"), segments_per_chunk)

    def hash_chunk(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - hash_bits)

    hashed_docs = texts.select(
        document_key, transform(chunks, hash_chunk).alias("hashes")
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("row", monotonically_increasing_id()), "recipes"
    )
    exploded_chunks = texts.select(
        document_key, posexplode(chunks).alias("position", "chunk")
    )
    recipes = _resolve_chunk_ids(
        hashed_docs, exploded_chunks.withColumn("hash", hash_chunk(col("chunk")))
    )

    canonical_row = F.max(struct("document.id", "row")).alias("last")
    return with_group_totals(
        recipes, "recipe", canonical_row, count("*").alias("group_size")
    ).select(
        col("document.id").alias(id_column),
        col("last.id").alias("keep_id"),
        "group_size",
        (col("row") == col("last.row")).alias("kept"),
        col("document.sha256").alias("text_sha256"),
    )


def content_defined_chunks(text: Column, segments_per_chunk: int) -> Column:
    """Split text into chunks that concatenate back to the original. An edit affects only nearby chunks.

    A chunk ends with a segment whose hash is a multiple of ``segments_per_chunk``, or when it reaches eight
    times that many segments.
    """
    max_segments = _MAX_CHUNK_FACTOR * segments_per_chunk

    def build_chunks(segments: Column) -> Column:
        def end_if_boundary(segment: Column, index: Column) -> Column:
            return when(
                (xxhash64(segment) % segments_per_chunk == 0)
                | (index + 1 == size(segments)),
                index + 1,
            )

        def concat_segments(start: Column, end: Column) -> Column:
            return array_join(
                transform(sequence(start, end - 1), lambda index: segments[index]), ""
            )

        def split_range(start: Column, end: Column) -> Column:
            offsets = sequence(start, end - 1, lit(max_segments))
            return transform(
                offsets,
                lambda offset: concat_segments(
                    offset, least(offset + max_segments, end)
                ),
            )

        def split_at_boundaries(ends: Column) -> Column:
            return transform(
                ends,
                lambda end, index: split_range(
                    coalesce(get(ends, index - 1), lit(0)), end
                ),
            )

        return flatten(
            _evaluate_once(
                array_compact(transform(segments, end_if_boundary)), split_at_boundaries
            )
        )

    return _evaluate_once(
        regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), build_chunks
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def _resolve_chunk_ids(hashed_docs: DataFrame, exploded_chunks: DataFrame) -> DataFrame:
    """Convert each array of hashes to a ``recipe``, an array of collision-free chunk ids.

    Chunks are deduplicated by text. A hash that maps to a single chunk serves as its id. Hash collisions are
    resolved by ranking the chunks that share a hash.
    """
    distinct_chunks = exploded_chunks.select("hash", "chunk").distinct()
    colliding_hashes = materialize(
        find_duplicate_values(distinct_chunks, "hash").select("hash"), "shared-hashes"
    )
    if colliding_hashes.isEmpty():
        return hashed_docs.withColumnRenamed("hashes", "recipe")

    colliding_chunks = skew_safe_join(
        exploded_chunks, colliding_hashes, "hash", "left_semi"
    )
    rank = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    chunk_ranks = (
        colliding_chunks.select("hash", "chunk").distinct().withColumn("rank", rank)
    )
    rank_by_position = map_from_entries(collect_set(struct("position", "rank"))).alias(
        "rank_at"
    )
    rank_maps = (
        skew_safe_join(colliding_chunks, chunk_ranks, ["hash", "chunk"])
        .groupBy("document")
        .agg(rank_by_position)
    )
    recipe = transform(
        "hashes", lambda value, position: struct(value, col("rank_at")[position])
    )
    return skew_safe_join(hashed_docs, rank_maps, "document", "left").select(
        "document", "row", recipe.alias("recipe")
    )
