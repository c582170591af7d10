"""Text quality classifier: a factorisation machine over hashed words, structure statistics and metadata.

Pairwise feature interactions let the model learn, for example, that a small vocabulary indicates low quality only
in long texts. It is fitted on a bounded sample of labelled rows and then scores the whole table without a shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    concat,
    floor,
    lit,
    log2,
    size,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillhouse.llm.batches import make_arrow_udf, make_list_array, make_struct_array
from tillhouse.llm.columns import named, text_or_empty
from tillhouse.llm.factorization import FactorizationMachine, SparseRows

# Byte classes whose frequencies are used as features: uppercase, digits, punctuation, "!" and "?", symbols, whitespace.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    string.whitespace,
)
_IN_CLASS = np.array(
    [[chr(byte) in members for byte in range(256)] for members in _BYTE_CLASSES],
    np.float64,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_N_STATISTICS = len(_BYTE_CLASSES) + 8

_MIN_STDDEV = 0.25
_STATISTIC_PENALTY, _HASHED_PENALTY = 1e-4, 1e-2
_FEATURES_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and its feature settings.

    ``means`` and ``spreads`` (standard deviations) are used to standardise the structure statistics.
    """

    machine: FactorizationMachine
    means: np.ndarray
    spreads: np.ndarray
    n_buckets: int
    metadata_columns: tuple[str, ...]

    def scores(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, given its bytes and metadata tokens."""
        rows = _to_sparse_rows(_extract_features(self.n_buckets, texts, metadata))
        return pa.array(
            self.machine.probabilities(_standardise(rows, self.means, self.spreads))
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    metadata_columns: Sequence[str] = (),
    rank: int = 4,
    n_buckets: int = 1 << 16,
    max_training_rows: int = 5_000,
    max_training_entries: int = 2_000_000,
) -> QualityModel:
    """Fit the quality model on the documents labelled 0 or 1 in ``labels``.

    To bound its size, the training sample is the first ``max_training_rows`` of them in hash order, or fewer if
    they have more than ``max_training_entries`` non-zero features in total. Null ids, other label values and ids
    with conflicting labels are excluded, and rows are deduplicated. With no labels, all scores are 0.5.
    """
    inputs = documents.select(
        named(id_column), *_input_columns(documents, text_column, metadata_columns)
    )
    inputs = inputs.toDF("id", "text", "metadata")
    doc_labels = labels.select(named(id_column), named(label_column).cast("int")).toDF(
        "id", "label"
    )
    doc_labels = (
        doc_labels.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    doc_labels = doc_labels.where(col("label").isin(0, 1)).join(
        inputs.select("id").distinct(), "id"
    )
    labelled = inputs.join(
        broadcast(doc_labels.orderBy(xxhash64("id")).limit(max_training_rows)), "id"
    )

    features_udf = make_arrow_udf(
        documents.sparkSession, partial(_extract_features, n_buckets), _FEATURES_SCHEMA
    )
    sample_key = xxhash64("id", "text").alias("draw")
    featurised = labelled.select(
        sample_key, "label", features_udf("text", "metadata").alias("row")
    )
    cumulative_entries = F.sum(size("row.features")).over(Window.orderBy("draw"))
    sample = (
        featurised.dropDuplicates(["draw"]).orderBy("draw").limit(max_training_rows)
    )
    sample = (
        sample.withColumn("entries", cumulative_entries)
        .where(col("entries") <= max_training_entries)
        .toArrow()
    )

    rows = _to_sparse_rows(sample["row"].combine_chunks())
    statistics = (
        rows.values[_statistic_indices(rows)]
        if len(sample)
        else np.zeros((1, _N_STATISTICS))
    )
    means = statistics.mean(axis=0)
    stddevs = np.maximum(statistics.std(axis=0), _MIN_STDDEV)
    penalties = np.repeat(
        [_STATISTIC_PENALTY, _HASHED_PENALTY], [_N_STATISTICS, n_buckets]
    )
    fm_model = FactorizationMachine.fit(
        _standardise(rows, means, stddevs), sample["label"].to_numpy(), penalties, rank
    )
    return QualityModel(fm_model, means, stddevs, n_buckets, tuple(metadata_columns))


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column, with values from 0 to 1. All rows are preserved.

    A score depends only on the full text and the model's metadata columns, so duplicate rows get the same score.
    Null text is scored as an empty string, and null metadata adds no feature.
    """
    score_udf = make_arrow_udf(documents.sparkSession, model.scores, "double")
    return documents.withColumn(
        "score",
        score_udf(*_input_columns(documents, text_column, model.metadata_columns)),
    )


def _input_columns(
    documents: DataFrame, text_column: str, metadata_columns: Sequence[str]
) -> tuple[Column, Column]:
    """Return the text as bytes and a ``name=value`` token per metadata column. Numeric values are log2-bucketed."""

    def build_token(name: str) -> Column:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        value = (
            floor(log2(F.abs(named(name).cast("double")) + 1))
            if is_numeric
            else named(name)
        )
        return concat(lit(f"{name}="), value.cast("string"))

    tokens = array_compact(array(*map(build_token, metadata_columns))).cast(
        "array<binary>"
    )
    return text_or_empty(text_column).cast("binary"), tokens


def _extract_features(n_buckets: int, texts: pa.Array, metadata: pa.Array) -> pa.Array:
    """Build a sparse vector per row: structure statistics, L2-normalised hashed words, then hashed metadata tokens."""
    indices, values, offsets = [], [], [0]
    for text, tokens in zip(texts.to_pylist(), metadata.to_pylist()):
        words = text.lower().split()
        word_counts = Counter(words)
        counts = np.fromiter(word_counts.values(), np.float32, len(word_counts))
        hashes = np.fromiter(map(crc32, [*word_counts, *tokens]), np.int64)
        indices += [np.arange(_N_STATISTICS), _N_STATISTICS + hashes % n_buckets]
        values += [
            _structure_statistics(text, words, counts),
            np.sqrt(counts / max(len(words), 1)),
            np.ones(len(tokens)),
        ]
        offsets.append(offsets[-1] + _N_STATISTICS + len(hashes))
    return make_struct_array(
        features=make_list_array(np.concatenate(indices).astype(np.int32), offsets),
        values=make_list_array(np.concatenate(values).astype(np.float32), offsets),
    )


def _structure_statistics(
    text: bytes, words: list[bytes], counts: np.ndarray
) -> np.ndarray:
    """Compute ratio and length features. Ratios are smoothed so that one character cannot dominate a short text."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes = len(text) + 20
    n_words = len(words) + 4
    n_lines = len(lines) + 1
    byte_class_ratios = (
        _IN_CLASS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n_bytes
    )
    word_and_line_ratios = [
        (len(words) - len(counts)) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]
    lengths = [
        math.tanh(n_bytes / n_words / 10),
        math.tanh(n_words / n_lines / 50),
        math.tanh(math.log(n_words) / 6),
    ]
    return np.concatenate(
        [np.sqrt(byte_class_ratios), np.sqrt(word_and_line_ratios), lengths]
    )


def _to_sparse_rows(feature_vectors: pa.StructArray) -> SparseRows:
    indices, values = feature_vectors.flatten()
    offsets = np.append(0, np.cumsum(indices.value_lengths().to_numpy()))
    return SparseRows(
        offsets, indices.flatten().to_numpy(), values.flatten().to_numpy()
    )


def _statistic_indices(rows: SparseRows) -> np.ndarray:
    return rows.bounds[:-1, None] + np.arange(_N_STATISTICS)


def _standardise(
    rows: SparseRows, means: np.ndarray, stddevs: np.ndarray
) -> SparseRows:
    values = rows.values.copy()
    statistic_idx = _statistic_indices(rows)
    values[statistic_idx] = (values[statistic_idx] - means) / stddevs
    return SparseRows(rows.bounds, rows.features, values)
