"""Each pipeline stage removes the synthetic documents injected for it and nothing else."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, size

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support import collect_sorted_rows
from tillhouse.errors import DataError
from tillhouse.sources.storage import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_its_injected_documents(
    spark, sample_dir, sample_documents, tmp_path
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    clean_ids = {row.doc_id for row in labels.where("quality = 1").collect()}
    clean_doc = max(
        (row for row in sample_documents if row["doc_id"] in clean_ids),
        key=lambda row: row["n_chars"],
    )
    injected = {
        "language_id": {
            10_001: "Ξένη γλώσσα χωρίς μοντέλο. " * 9,
            10_002: None,
            10_003: "12 34",
        },
        "quality_classifier": {10_004: clean_doc["text"].replace(" ", " | ")},
        "exact_dedup": {-1: clean_doc["text"]},
        "simhash_dedup": {10_005: clean_doc["text"].replace(" ", "  ", 1)},
    }
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for texts in injected.values()
        for doc_id, text in texts.items()
    ]
    docs = table(
        spark, [tuple(row.values()) for row in sample_documents] + rows, SCHEMA
    )

    def collect_texts_by_id(documents) -> dict:
        return dict(collect_sorted_rows(documents.select("doc_id", "text")))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, sample_dir), name)
        before = collect_texts_by_id(docs)
        after = collect_texts_by_id(filtered_df)
        assert filtered_df.dtypes == docs.dtypes and after.items() <= before.items()
        assert injected[name].keys() <= before.keys() - after.keys()
        if name == "exact_dedup":
            assert sorted(after.values()) == sorted(set(before.values()))
        elif name != "simhash_dedup":
            assert len(clean_ids - after.keys()) <= 0.01 * len(clean_ids)
        docs = filtered_df

    assert clean_doc["text"] in after.values() and len(after) > 0.7 * len(
        sample_documents
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    token_checks_df = packed_df.groupBy("doc_id").agg(
        F.sum(size("token_ids")) == F.max("doc_tokens")
    )
    assert dict(collect_sorted_rows(token_checks_df)) == dict.fromkeys(after, True)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (
            corpus_pipeline.drop_exact_duplicates,
            [(None, "d"), (1, "b"), (1, "c"), (2, "A"), (3, "a"), (5, "")],
        ),
        (
            corpus_pipeline.drop_near_duplicates,
            [(None, "a"), (None, "d"), (1, "b"), (1, "c"), (4, None)],
        ),
    ],
)
def test_dedup_keeps_one_row_with_null_or_duplicate_ids(
    spark, sample_dir, stage, expected
):
    rows = [
        (None, "a"),
        (None, "d"),
        (None, "d"),
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (1, "c"),
        (2, "A"),
        (3, "a"),
    ]
    deduplicated_df = stage(
        spark, table(spark, [*rows, (4, None), (5, "")]), sample_dir
    )
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["no rows", "odd rows"])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    table(spark, [(*row, None, None, None) for row in rows], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    }
    assert packed_ids == ({None, 5, 6, 8, 10, 11, 100, 101} if rows else set())


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    calls = []
    table(spark, [(1, "a"), (2, "a"), (3, "b")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def deduplicate(*args):
        calls.append("deduplicate")
        return corpus_pipeline.drop_exact_duplicates(*args)

    def fail_once(_spark, docs, _data_dir):
        calls.append("fail_once")
        return docs.where(
            assert_true(col("doc_id") < len(calls) + 1, "stopped").isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("deduplicate", deduplicate), ("fail_once", fail_once)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, output_dir).select("doc_id")
    ) == [(2,), (3,)]
    corpus_pipeline.main([data_dir, output_dir])
    assert calls == ["deduplicate", "fail_once", "fail_once"]
    assert "|deduplicate|2 " in capsys.readouterr().out

    table(spark, [(4, "c")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    with pytest.raises(DataError, match="other input"):
        corpus_pipeline.run(spark, data_dir, output_dir)
