"""Test language identification: held-out accuracy, rejection of unknown languages, and Kneser-Ney correctness."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif, when, xxhash64

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support import collect_sorted_rows
from tillhouse.llm import jobs, ngrams
from tillhouse.llm.columns import in_fold
from tillhouse.llm.kneser_ney import (
    ALPHABET_SIZE,
    count_ngrams,
    cross_entropies,
    estimate_models,
    probabilities,
)
from tillhouse.llm.language import fit_language_models, identify_languages

SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (seed, generate_text(seed, language=language), language)
    for seed in range(80)
    for language in ("north", "south")
]


@pytest.fixture(scope="module")
def models(spark):
    edge_case_rows = [
        (None, None, "north"),
        (1, "", "south"),
        (2, generate_text(2, language="east"), None),
        (3, "123", "digits"),
    ]
    return fit_language_models(
        table(spark, TRAINING_ROWS + edge_case_rows, SCHEMA), order=3
    )


def extract_trigrams(text: str) -> list[str]:
    padded = "  " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts: Counter, gram: str) -> float:
    if not gram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), gram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == gram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[gram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_job_predicts_held_out_rows_without_label_leakage(spark, sample_dir, tmp_path):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_df = documents.withColumn(
        "lang", when(in_fold("doc_id", 2, 4), "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        jobs.language_id(spark, str(tmp_path))
        .join(documents.select("doc_id", "lang"), "doc_id")
        .collect()
    )
    assert len(rows) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01


@pytest.mark.parametrize("unlearned", ["de", "en", "es", "fr"])
def test_rejects_unseen_language_in_same_script(spark, large_dir, unlearned):
    documents = spark.read.parquet(f"{large_dir}/documents.parquet")
    trained_models = jobs.train_language_models(
        documents.withColumn("lang", nullif("lang", lit(unlearned)))
    )
    predictions = (
        identify_languages(documents, trained_models)
        .select("lang", "rejected")
        .collect()
    )
    assert (
        np.mean([row.rejected for row in predictions if row.lang == unlearned]) > 0.99
    )
    assert (
        np.mean([row.rejected for row in predictions if row.lang != unlearned]) < 0.002
    )


def test_duplicate_calibration_texts_do_not_change_rejection_thresholds(spark):
    documents = table(spark, TRAINING_ROWS, SCHEMA).select("doc_id", "text", "lang")
    calibration_row = (
        documents.where(xxhash64("text") % 10 == 0).orderBy("doc_id", "lang").first()
    )
    trained_models = fit_language_models(
        table(spark, TRAINING_ROWS + [tuple(calibration_row)] * 2_000, SCHEMA), order=3
    )
    assert trained_models.limits == pytest.approx(
        fit_language_models(documents, order=3).limits
    )


def test_cross_entropies_match_reference_for_any_block_size(models, monkeypatch):
    counts = Counter(
        gram
        for _, text, language in TRAINING_ROWS
        if language == "north"
        for gram in extract_trigrams(text)
    )
    texts = ["Kaki,  NOR!", "?", "12 tuk\n\nzz ño", "k"]
    surprisals = [
        [
            -math.log2(reference_probability(counts, gram))
            for gram in extract_trigrams(text)
        ]
        for text in texts
    ]
    for block_size in (1_000, 4):
        monkeypatch.setattr(ngrams, "_GRAMS_AT_ONCE", block_size)
        entropies, lengths = cross_entropies([models.models["north"]], texts, 3)
        assert lengths.tolist() == [9, 0, 10, 2]
        assert entropies[[0, 2, 3], 0] == pytest.approx(
            [np.mean(surprisals[index]) for index in (0, 2, 3)]
        )


@pytest.mark.parametrize("max_entries", [30, 10_000])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_entries):
    counts = count_ngrams(
        table(spark, TRAINING_ROWS[:20], SCHEMA).select("lang", "part", "text"), 3
    )
    trained_models = list(estimate_models(counts, 3, max_entries).values())
    assert sum(len(model.shares.keys) for model in trained_models) <= max_entries
    for context in (" k", "tu", "zz"):
        grams = np.array(
            [[*map(ord, context), code] for code in range(ALPHABET_SIZE)], np.uint32
        )
        assert [
            probs.sum() for probs in probabilities(trained_models, grams)
        ] == pytest.approx([1, 1])


def test_models_too_large_to_broadcast_give_the_same_results(spark):
    training_df = table(spark, TRAINING_ROWS, SCHEMA)
    rows = EDGE_CASE_ROWS + [
        (200, generate_text(900, language=language))
        for language in ("north", "south", "east")
    ]
    distributed_models, broadcast_models = (
        fit_language_models(training_df, max_entries=limit) for limit in (30, 10_000)
    )
    assert distributed_models.limits == pytest.approx(broadcast_models.limits, rel=1e-9)
    actual_df, expected_df = (
        identify_languages(table(spark, rows), model_set)
        for model_set in (distributed_models, broadcast_models)
    )
    assert actual_df.dtypes == expected_df.dtypes
    for row, expected_row in zip(
        *(df.orderBy("doc_id", "text").collect() for df in (actual_df, expected_df)),
        strict=True,
    ):
        assert list(row) == [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        ]


def test_scores_full_text_and_rejects_out_of_distribution_text(spark, models):
    mostly_south = generate_text(1, 2_000) + " " + generate_text(2, 60_000, "south")
    texts = [
        generate_text(900),
        mostly_south,
        generate_text(3, language="east"),
        "qwzx vvhj pgfy " * 9,
    ]
    predictions = (
        identify_languages(table(spark, enumerate(texts)), models)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:2]] == ["north", "south"]
    assert [(row.rejected, row.score > 0.5) for row in predictions] == [
        (False, True)
    ] * 2 + [(True, False)] * 2


def test_handles_edge_case_rows(spark, models):
    predictions = identify_languages(table(spark, EDGE_CASE_ROWS), models).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and list(models.models) == [
        "north",
        "south",
    ]
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in models.models and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )


def test_breaks_ties_alphabetically(spark):
    documents = table(spark, [(1, "same words", "b"), (2, "same words", "a")], SCHEMA)
    predictions_df = identify_languages(documents, fit_language_models(documents))
    assert (
        collect_sorted_rows(predictions_df.select("lang_pred", "score"))
        == [("a", 0.5)] * 2
    )


def test_handles_empty_input(spark):
    empty_models = fit_language_models(table(spark, [], SCHEMA))
    assert identify_languages(table(spark, []), empty_models).collect() == []
    predictions_df = identify_languages(
        table(spark, [(1, "words"), (2, None)]), empty_models
    )
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected")
    ) == [(1, "und", False), (2, "und", True)]
