"""Test that exact deduplication matches the reference SQL regardless of chunking and hash collisions."""

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_text, table
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.exact_dedup import content_defined_chunks, find_exact_duplicates


def run_reference_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return connection.sql(jobs.EXACT_DEDUP_SQL).to_arrow_table()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        jobs.exact_dedup(spark, sample_dir),
        run_reference_sql(spark.read.parquet(f"{sample_dir}/documents.parquet")),
    )


def test_handles_edge_case_rows_and_texts_differing_only_in_suffix(spark):
    documents = table(
        spark,
        [
            *EDGE_CASE_ROWS,
            (102, LONG_TEXT),
            (103, LONG_TEXT + " "),
            (104, "a.b."),
            (105, "b.a."),
        ],
    )
    assert_same_rows(find_exact_duplicates(documents), run_reference_sql(documents))


def test_keeps_largest_id_and_treats_null_text_as_empty(spark):
    result_df = find_exact_duplicates(
        table(spark, [(1, None), (7, ""), (2, "a"), (2, "a"), (3, "A")])
    )
    assert collect_sorted_rows(result_df.drop("text_sha256")) == [
        (1, 7, 2, False),
        (2, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (7, 7, 2, True),
    ]


@pytest.mark.parametrize("hash_bits", [1, 9])
def test_resolves_chunk_hash_collisions(spark, hash_bits):
    rows = [
        (doc_id, generate_text(doc_id % 150, 1 + doc_id % 150 // 5))
        for doc_id in range(200)
    ]
    documents = table(spark, [*rows, *EDGE_CASE_ROWS[:-1]])
    assert_same_rows(
        find_exact_duplicates(documents, segments_per_chunk=2, hash_bits=hash_bits),
        run_reference_sql(documents),
    )


def test_chunks_are_lossless_bounded_and_stable_under_insertion(spark):
    text = generate_text(1, 3_000)
    texts = [text, "Something new. " + text, "y" * 50_000, ""]
    chunked_df = table(spark, enumerate(texts)).select(
        "doc_id", content_defined_chunks(col("text"), 4)
    )
    chunks = [doc_chunks for _, doc_chunks in collect_sorted_rows(chunked_df)]
    assert list(map("".join, chunks)) == texts
    assert len(chunks[0]) > 30 and len(set(chunks[0]) - set(chunks[1])) <= 1
    assert max(map(len, chunks[2])) <= 4 * 8 * 257


def test_handles_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
