"""The quality model is accurate on held-out rows, and those rows do not leak into training."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.columns import in_fold
from tillhouse.llm.factorization import FactorizationMachine, SparseRows
from tillhouse.llm.quality import fit_quality_model, score_quality

LABEL_SCHEMA = "doc_id long, quality int"


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample_dir, tmp_path):
    documents, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scores = jobs.quality_scores(spark, sample_dir)
    rows = scores.join(labels, "doc_id", "left").collect()
    assert len(rows) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )

    flipped_label = when(in_fold("doc_id", 0, 5), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    masked_metadata_df = documents.withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    masked_metadata_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


def test_handles_edge_case_rows_and_dirty_labels(spark):
    texts = [
        generate_text(seed) if seed % 2 else generate_text(seed).replace(" ", " $$$ ")
        for seed in range(40)
    ]
    train_df = table(spark, [*enumerate(texts, 1_000), *EDGE_CASE_ROWS])
    dirty_labels = [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (100, 1),
        (100, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        train_df,
        table(
            spark,
            [(n, n % 2) for n in range(1_000, 1_040)] + dirty_labels,
            LABEL_SCHEMA,
        ),
    )

    noisy_tail_text = generate_text(50, 3_000) + generate_text(51, 30_000).replace(
        " ", " $$$ "
    )
    scored_df = score_quality(
        table(
            spark,
            [*EDGE_CASE_ROWS, (200, generate_text(50, 3_000)), (201, noisy_tail_text)],
        ),
        model,
    )
    rows = collect_sorted_rows(scored_df.select("doc_id", "score"))
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in rows
    )
    assert scores[0] == scores[1]
    assert scores[200] > 0.7 and scores[201] < 0.3


def test_learns_metadata_and_word_feature_interactions(spark):
    rows = [
        (n, ["alpha", "beta"][n % 2], ["web", "book"][n // 2 % 2]) for n in range(80)
    ]
    documents = table(
        spark, [*rows, (80, "alpha", None)], "doc_id long, text string, origin string"
    )
    labels = table(spark, [(n, (n + n // 2) % 2) for n in range(80)], LABEL_SCHEMA)
    scored_df = score_quality(
        documents, fit_quality_model(documents, labels, metadata_columns=["origin"])
    )
    assert all(
        round(score) == (n + n // 2) % 2
        for n, score in collect_sorted_rows(scored_df.select("doc_id", "score"))[:80]
    )


def test_scores_default_to_one_half_without_training_samples(spark):
    documents = table(spark, [(1, "a text"), (2, None)])
    no_labels_model = fit_quality_model(documents, table(spark, [], LABEL_SCHEMA))
    empty_sample_model = fit_quality_model(
        documents, table(spark, [(1, 1)], LABEL_SCHEMA), max_training_entries=3
    )
    for model in (no_labels_model, empty_sample_model):
        assert collect_sorted_rows(score_quality(documents, model).select("score")) == [
            (0.5,),
            (0.5,),
        ]


def test_empty_input_returns_no_rows(spark):
    documents = table(spark, [])
    assert (
        score_quality(
            documents,
            fit_quality_model(documents, table(spark, [(1, 1)], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=9), rng.normal(size=(4, 9)))
    entries = list(zip([1, 4, 4, 8, 0], rng.normal(size=5)))
    pairwise_sum = sum(
        model.factors[:, i] @ model.factors[:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    expected = 0.3 + sum(model.weights[i] * x for i, x in entries) + pairwise_sum
    assert model.logits(
        SparseRows(np.array([0, 5]), *map(np.array, zip(*entries)))
    ) == pytest.approx([expected])
