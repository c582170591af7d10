"""The Voronoi join matches brute-force search and replicates only the data each query group needs."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import table
from tests.support import assert_same_rows, sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.search import quantize, route_to_tasks, top_k_inner_products
from tillhouse.llm.voronoi import Cells

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or ()))
        ]

    results = []
    for query_id, query in drop_nulls(queries):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in drop_nulls(data)
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sort_rows(results)


def assert_matches_brute_force(
    spark, queries: list[tuple], data: list[tuple], k: int, **options
) -> None:
    actual_df = top_k_inner_products(
        table(spark, queries, SCHEMA), table(spark, data, SCHEMA), k, **options
    )
    assert collect_sorted_rows(actual_df) == brute_force_top_k(queries, data, k)


def generate_clustered_vectors(n: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    return list(
        enumerate(
            (
                200 * np.eye(8, dtype=int)[np.arange(n) % 8]
                + rng.integers(-6, 7, (n, 8))
            ).tolist()
        )
    )


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        assert_same_rows(
            jobs.top_k_search(spark, sample_dir),
            connection.sql(jobs.TOP_K_SEARCH_SQL).to_arrow_table(),
        )


def test_handles_clusters_and_skewed_cell_with_small_blocks(spark):
    data = generate_clustered_vectors(400) + [
        (vec_id, [200, 1, 0, 0, 0, 0, 0, 0]) for vec_id in range(400, 600)
    ]
    assert_matches_brute_force(spark, data[::3], data, 5, block_values=8 * 30)


def test_handles_ties_and_unequal_norms_in_low_dimensions(spark):
    data = list(enumerate(np.random.default_rng(1).integers(-6, 7, (500, 2)).tolist()))
    assert_matches_brute_force(spark, data, data, 4, block_values=2 * 60)


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    data = [
        (0, [0, 0]),
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [2]),
        (5, [1, 2]),
        (5, [1, 2]),
    ]
    assert_matches_brute_force(spark, data, [*data, (5, [-3, 1, 7])], 6)


def test_scores_are_exact_beyond_double_precision(spark):
    data = [(vec_id, [2**30, vec_id]) for vec_id in range(1, 9)]
    assert_matches_brute_force(spark, data, data, 2)
    with pytest.raises(ValueError, match="64 bits"):
        assert_matches_brute_force(spark, [(0, [2**40])], data, 2)


def test_routes_only_nearby_vectors_to_each_query_group(spark):
    rows = generate_clustered_vectors(800)
    vectors_df = table(spark, rows, "id long, vector array<long>").select(
        "id", "vector"
    )
    max_norm = max(math.hypot(*vector) for _, vector in rows)
    cells = Cells.around(pa.array([vector for _, vector in rows[:16]]), 8, max_norm)
    _, replicas = route_to_tasks(
        vectors_df.where("id < 80"), vectors_df, cells, k=3, block_rows=10
    )
    group_sizes = [size for _, size in replicas.groupBy("group").count().collect()]
    assert len(group_sizes) >= 8 and max(group_sizes) <= len(rows) / 4


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = table(spark, enumerate(vectors), "n long, v array<float>").select(
        "n", quantize(col("v"), 256)
    )
    assert [vector for _, vector in collect_sorted_rows(quantized_df)] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    assert_matches_brute_force(spark, [], [(1, [1])], 3)
    assert_matches_brute_force(spark, [(1, [1])], [], 3)
    assert_matches_brute_force(spark, [(1, [1])], [(1, [1])], 3)
