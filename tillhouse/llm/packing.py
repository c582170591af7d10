"""Pack tokenised documents into fixed-length sequences with little padding.

Spark builds a histogram of piece lengths, a cutting-stock solver turns it into packing patterns, and each piece is
assigned a slot in a pattern by its rank within its size class. Only the histogram is collected to the driver.
"""

import zlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.llm.batches import make_arrow_udf, make_list_array, make_struct_array
from tillhouse.llm.columns import named, text_or_empty
from tillhouse.llm.cutting_stock import PackingPlan, plan_splits, plan_bins
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.ranking import with_running_totals
from tillhouse.session import create_small_df
from tillhouse.sources.storage import materialize

_PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long"
_MAX_SIZE_CLASSES = 512


@dataclass(frozen=True)
class _SizeClasses:
    """Equal-width length buckets for planning. Rounding up adds less than one bucket width of padding per piece."""

    sequence_length: int

    @property
    def width(self) -> int:
        return -(-self.sequence_length // _MAX_SIZE_CLASSES)

    @property
    def largest(self) -> int:
        return self.sequence_length // self.width

    def of_piece(self) -> Column:
        return least(ceil(col("length") / self.width), lit(self.largest))

    def plan(self, pieces: DataFrame) -> PackingPlan:
        demand = np.zeros(self.largest, np.int64)
        for size, n_pieces in pieces.groupBy(self.of_piece()).count().collect():
            demand[size - 1] = n_pieces
        return plan_bins(demand)

    def head_lengths(self, splits: dict[int, int]) -> np.ndarray:
        """Return the token offset at which to split a piece of each length, or 0 if it is not split."""
        sizes = -(-np.arange(self.sequence_length + 1) // self.width)
        return self.width * np.array([splits.get(size, 0) for size in sizes.tolist()])


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_token_ids: bool = True,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its ``sequence_id`` and ``offset`` in the sequence.

    Each document is encoded as its tokens followed by ``end_id``. Documents longer than a sequence are split into
    full sequences and a remainder. Each piece has the document id, ``start``, ``length``, ``ids_crc32`` (computed
    over its token ids as little-endian 32-bit integers), ``doc_tokens`` and, if ``with_token_ids`` is set,
    ``token_ids``.

    If the best plan's padding fraction exceeds ``max_padding``, which can happen with heavily duplicated texts,
    pieces whose lengths pack poorly are split further. This requires a second tokenisation pass. Set ``max_padding``
    to 1 to never split a document that fits in one sequence.

    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed normally, ties in
    length are broken by id, and other columns are ignored. Empty input produces empty output.
    """
    fields = (
        f"{_PIECE_SCHEMA}, token_ids array<int>" if with_token_ids else _PIECE_SCHEMA
    )
    sizes = _SizeClasses(sequence_length)

    def split_and_plan(splits: dict[int, int]) -> tuple[DataFrame, PackingPlan]:
        split_batch = partial(
            _tokenize_and_split,
            vocabulary,
            sizes.head_lengths(splits),
            end_id,
            with_token_ids,
        )
        split_udf = make_arrow_udf(
            documents.sparkSession, split_batch, f"array<struct<{fields}>>"
        )
        pieces = documents.select(
            named(id_column).alias("id"), inline(split_udf(text_or_empty(text_column)))
        )
        pieces = materialize(
            pieces.withColumn("piece", monotonically_increasing_id()), "pieces"
        )
        return pieces, sizes.plan(pieces)

    pieces, plan = split_and_plan({})
    if extra_splits := plan_splits(plan, max_padding):
        pieces, plan = split_and_plan(extra_splits)

    packed = _assign_slots(
        pieces.drop("token_ids"),
        sizes,
        plan,
        order=["id", "start", "ids_crc32", "piece"],
    )
    if with_token_ids:
        packed = packed.join(pieces.select("piece", "token_ids"), "piece")
    return packed.drop("piece").withColumnRenamed("id", id_column)


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Recompute ``length`` and ``ids_crc32`` from each packed piece's ``token_ids``, then drop ``token_ids``."""
    checksum_udf = make_arrow_udf(pieces.sparkSession, _checksums_of_lists, "long")
    digests = {
        "length": F.size("token_ids").cast("long"),
        "ids_crc32": checksum_udf("token_ids"),
    }
    return pieces.withColumns(digests).drop("token_ids")


def assign_pieces_to_sequences(
    pieces: DataFrame, sequence_length: int, order: list[str]
) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to rows whose ``length`` is 1 to ``sequence_length``.

    The ``order`` columns must uniquely identify each row. Pieces are never split.
    """
    sizes = _SizeClasses(sequence_length)
    return _assign_slots(pieces, sizes, sizes.plan(pieces), order)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with padded ``token_ids`` and ``piece_lengths``.

    Sequences whose length is a power of two need no padding; all others are padded to ``sequence_length``.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "token_ids"))
    ).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    padding = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - col("n_tokens"))
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("parts.token_ids"), array_repeat(lit(pad_id), padding)).alias(
            "token_ids"
        ),
        col("parts.length").alias("piece_lengths"),
    )


def _assign_slots(
    pieces: DataFrame, sizes: _SizeClasses, plan: PackingPlan, order: list[str]
) -> DataFrame:
    ranked = with_running_totals(
        pieces.withColumn("_size", sizes.of_piece()),
        order,
        {"_rank": lit(1)},
        within=["_size"],
    )
    slots = broadcast(_build_slot_ranges(pieces.sparkSession, plan))
    assigned = ranked.join(slots, "_size").where(
        col("_rank").between(col("_first_rank"), col("_last_rank"))
    )
    assigned = assigned.withColumn(
        "sequence_id", expr("_first_sequence + (_rank - _first_rank) div _per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("_size"), "_rank")
    packed = assigned.withColumn(
        "offset", F.sum("length").over(sequence_window) - col("length")
    )
    return packed.drop("_rank", *slots.columns)


def _build_slot_ranges(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Return the range of piece ranks for each pattern and size class. The number of classes bounds the row count."""
    rows, first_sequence, last_rank = [], 0, {}
    for pattern, n_sequences in plan:
        for size_idx in np.flatnonzero(pattern).tolist():
            per_sequence = int(pattern[size_idx])
            prev_rank = last_rank.get(size_idx, 0)
            last_rank[size_idx] = prev_rank + per_sequence * n_sequences
            rows.append(
                (
                    size_idx + 1,
                    prev_rank + 1,
                    last_rank[size_idx],
                    first_sequence,
                    per_sequence,
                )
            )
        first_sequence += n_sequences
    schema = "_size long, _first_rank long, _last_rank long, _first_sequence long, _per_sequence long"
    return create_small_df(spark, rows, schema)


def _tokenize_and_split(
    vocabulary: Vocabulary,
    head_lengths: np.ndarray,
    end_id: int,
    with_token_ids: bool,
    texts: pa.Array,
) -> pa.Array:
    encoded = vocabulary.encode(texts)
    text_offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), text_offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_offsets = text_offsets + np.arange(len(text_offsets))
    offsets = _piece_bounds(doc_offsets, head_lengths)
    first_piece_idx = np.searchsorted(offsets, doc_offsets)

    doc_tokens = np.repeat(np.diff(doc_offsets), np.diff(first_piece_idx))
    starts = offsets[:-1] - np.repeat(doc_offsets[:-1], np.diff(first_piece_idx))
    lengths = np.diff(offsets)
    checksums = _checksums(ids, offsets)
    token_field = {"token_ids": make_list_array(ids, offsets)} if with_token_ids else {}
    pieces = make_struct_array(
        start=starts,
        length=lengths,
        ids_crc32=checksums,
        doc_tokens=doc_tokens,
        **token_field,
    )
    return make_list_array(pieces, first_piece_idx)


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        np.int64,
    )


def _checksums_of_lists(token_ids: pa.Array) -> pa.Array:
    offsets = token_ids.offsets.to_numpy()
    return pa.array(
        _checksums(
            token_ids.flatten().to_numpy().astype("<i4", copy=False),
            offsets - offsets[0],
        )
    )


def _piece_bounds(doc_offsets: np.ndarray, head_lengths: np.ndarray) -> np.ndarray:
    """Return piece offsets in the concatenated documents, splitting into full sequences and then at ``head_lengths``."""
    sequence_length = len(head_lengths) - 1
    starts = [
        offset
        for start, end in pairwise(doc_offsets.tolist())
        for offset in range(start, end, sequence_length)
    ]
    offsets = np.array([*starts, doc_offsets[-1]])
    while (split_offsets := head_lengths[np.diff(offsets)]).any():
        offsets = np.union1d(offsets, offsets[:-1] + split_offsets)
    return offsets
