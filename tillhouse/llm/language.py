"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

A text is *rejected* if that cross-entropy exceeds the language's rejection threshold. Thresholds are calibrated
on held-out texts.
"""

import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.batches import make_arrow_udf, make_struct_array
from tillhouse.llm.columns import named, text_or_empty, unpack_struct
from tillhouse.llm.kneser_ney import (
    CharacterModel,
    ModelTable,
    count_ngrams,
    cross_entropies,
    estimate_unpruned_models,
)
from tillhouse.sources.storage import materialize

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their rejection thresholds (``limits``), in bits per character."""

    order: int
    models: dict[str, CharacterModel] | ModelTable
    limits: dict[str, float] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Compute the ``identify_languages`` output columns for non-null texts. Requires in-memory models."""
        entropies, lengths = cross_entropies(
            list(self.models.values()), texts.to_pylist(), self.order
        )
        return _predict_languages(list(self.models), self.limits, entropies, lengths)


def fit_language_models(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    order: int = 4,
    max_entries: int = 1_000_000,
    false_reject_rate: float = 0.001,
    base_margin_bits: float = 2.0,
) -> LanguageModels:
    """Fit models on the full text of every row with a non-null language. Rows are not deduplicated for training.

    The models are unpruned. They are broadcast if they have at most ``max_entries`` n-grams in total; larger models
    are materialised in scratch space and scored with joins, which is slower but gives the same results.

    For calibration, 10% of the distinct texts are scored by models trained on the other 90%. A language's rejection
    threshold is the ``1 - false_reject_rate`` quantile of cross-entropy over its distinct calibration texts. Tail
    estimates from small samples are unreliable, so the threshold is at least a margin above the median:
    ``base_margin_bits`` for one text, decreasing to zero for ``1 / false_reject_rate`` texts. The text with the
    highest cross-entropy may be mislabelled, so its value is capped at that margin above the second highest.
    A language with no calibration texts has no threshold.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    labelled = documents.select(
        named(lang_column).cast("string"), text_or_empty(text_column)
    ).toDF("lang", "text")
    split = when(xxhash64("text") % _CALIBRATION_FOLDS == 0, "calibration").otherwise(
        "rest"
    )
    labelled = labelled.where(col("lang").isNotNull()).withColumn("part", split)
    counts = materialize(count_ngrams(labelled, order), "gram-counts")

    calib_models = LanguageModels(
        order,
        estimate_unpruned_models(
            counts.where(col("part") == "rest"), order, max_entries
        ),
    )
    held_out = labelled.where(
        (col("part") == "calibration") & col("lang").isin(list(calib_models.models))
    )
    limits = _calibrate_rejection_thresholds(
        identify_languages(held_out, calib_models), false_reject_rate, base_margin_bits
    )
    return LanguageModels(
        order, estimate_unpruned_models(counts, order, max_entries), limits
    )


def identify_languages(
    documents: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``cross_entropy``, ``rejected`` and ``score`` columns.

    ``score``, from 0 to 1, is the predicted language's posterior over the trained languages, multiplied by a factor
    that is 0.5 at its rejection threshold. Rejected texts still get the best-matching language; ties are broken
    alphabetically. Null texts and texts without letters are ``und`` and rejected, with score 0. If no languages were
    trained, all other texts are also ``und``, but not rejected. Texts are not truncated, and all rows are preserved,
    including duplicates.
    """
    if isinstance(models.models, ModelTable):
        return _identify_by_joins(documents, models, text_column)
    predict_udf = make_arrow_udf(
        documents.sparkSession, models.predict, _PREDICTION_SCHEMA
    )
    return unpack_struct(
        documents, predict_udf(text_or_empty(text_column)), _PREDICTION_SCHEMA
    )


def _identify_by_joins(
    documents: DataFrame, models: LanguageModels, text_column: str
) -> DataFrame:
    model_table = models.models
    text = text_or_empty(text_column)
    join_key = unhex(sha2(text, 256)).alias("key")
    distinct_texts = documents.select(join_key, text.alias("text")).dropDuplicates(
        ["key"]
    )
    scores = materialize(
        model_table.cross_entropies(distinct_texts, models.order), "text-entropies"
    )
    scored = documents.select(struct("*").alias("document"), join_key).join(
        scores, "key", "left"
    )
    predict = partial(_predict_from_lists, model_table.languages, models.limits)
    entropies = coalesce(
        "entropies", array_repeat(lit(0.0), len(model_table.languages))
    )
    prediction = make_arrow_udf(documents.sparkSession, predict, _PREDICTION_SCHEMA)(
        entropies, coalesce("length", lit(0))
    )
    columns = {
        name.lower(): col("document")[name].alias(name) for name in documents.columns
    }
    columns |= {
        name: prediction[name].alias(name)
        for name in StructType.fromDDL(_PREDICTION_SCHEMA).names
    }
    return scored.select(*columns.values())


def _predict_from_lists(
    learned: list[str], limits: dict[str, float], entropies: pa.Array, lengths: pa.Array
) -> pa.Array:
    return _predict_languages(
        learned,
        limits,
        entropies.flatten().to_numpy().reshape(-1, len(learned)),
        lengths.to_numpy(),
    )


def _predict_languages(
    learned: list[str],
    limits: dict[str, float],
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> pa.Array:
    languages = [*learned, UNDETERMINED]
    is_scorable = (lengths > 0) & bool(learned)
    best_idx = np.full(len(lengths), len(learned))
    min_entropy = np.zeros(len(lengths))
    score = np.zeros(len(lengths))
    rejected = lengths == 0
    if is_scorable.any():
        entropies = entropies[is_scorable]
        best_idx[is_scorable], min_entropy[is_scorable] = entropies.argmin(
            axis=1
        ), entropies.min(axis=1)
        thresholds = np.array([limits.get(language, np.inf) for language in languages])
        margin = (thresholds[best_idx] - min_entropy)[is_scorable]
        posterior = 1 / np.exp2(
            (min_entropy[is_scorable, None] - entropies) * lengths[is_scorable, None]
        ).sum(axis=1)
        score[is_scorable], rejected[is_scorable] = (
            posterior * (1 + np.tanh(margin)) / 2,
            margin < 0,
        )
    return make_struct_array(
        lang_pred=pa.array(languages).take(best_idx),
        score=score,
        cross_entropy=pa.array(min_entropy, mask=~is_scorable),
        rejected=rejected,
    )


def _calibrate_rejection_thresholds(
    scored: DataFrame, false_reject_rate: float, base_margin_bits: float
) -> dict[str, float]:
    entropies = scored.groupBy("lang", xxhash64("text")).agg(
        F.min("cross_entropy").alias("bits")
    )
    entropies = materialize(entropies.select("lang", "bits").dropna(), "calibration")
    quantiles = percentile_approx(
        "bits", [0.5, 1 - false_reject_rate], round(20 / false_reject_rate)
    )
    ranked = entropies.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy(desc("bits")))
    )
    second_highest_by_lang = (
        ranked.where(col("rank") <= 2).groupBy("lang").agg(F.min("bits"))
    )
    lang_stats = (
        entropies.groupBy("lang")
        .agg(count("bits"), quantiles)
        .join(second_highest_by_lang, "lang")
    )
    thresholds = {}
    for lang, n_texts, (median, tail_quantile), second_highest in lang_stats.collect():
        margin = base_margin_bits * _unobserved_tail_fraction(
            n_texts, false_reject_rate
        )
        thresholds[lang] = max(
            median + margin, min(tail_quantile, second_highest + margin)
        )
    return thresholds


def _unobserved_tail_fraction(n_texts: int, false_reject_rate: float) -> float:
    """Estimate the fraction by which the sample maximum falls short of the target quantile.

    Assumes an exponential tail, where the maximum of n samples grows as log n.
    """
    return (
        0.0
        if n_texts * false_reject_rate >= 1
        else 1 - math.log(n_texts, 1 / false_reject_rate)
    )
