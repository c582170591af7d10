"""Exact top-k search by integer inner product, implemented as a Voronoi kNN join.

Query and data vectors are assigned to the cell of their nearest pivot. Per-cell statistics determine which
data vectors are candidates for each group of query cells, and only those are replicated to the group. Both
sides of a group are split into blocks, so a skewed cell produces more tasks rather than larger ones. Each
task emits its local top k rows per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.batches import make_arrow_udf
from tillhouse.llm.columns import named, unpack_struct
from tillhouse.llm.voronoi import Cells, as_matrix, split_into_tiles
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.sources.storage import materialize

_CELL_ASSIGNMENT_SCHEMA = "cell int, distance double"
_MATCH_COLUMNS = ("query_row", "query_id", "id", "score")
_ROUTE_SCHEMA = (
    "cell int, group int, least_distance double, query_blocks int, data_blocks int"
)
_TASK_KEYS = ("group", "query_block", "data_block")
_ID_CLASSES_PER_NEIGHBOUR = 3
_EXACT_IN_DOUBLES = 2.0**52
_EXACT_IN_LONGS = 2.0**62
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(
        is_finite, transform(vector, lambda value: floor(value.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    max_pivots: int = 1024,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the top k data rows per query as ``query_id``, 1-based ``rank``, the row's id and ``score``.

    Both inputs must have integer ids and vectors; other columns are ignored. Ties are broken by the smaller id,
    and rows with the query's own id are excluded. Rows with a null id, vector or component are dropped. Neither
    side is deduplicated. Short vectors are zero-padded. The result is empty if either input is empty. Raises
    ``ValueError`` if the vector norms are large enough that a score could overflow 64 bits.

    At most ``max_pivots`` vectors are sampled as pivots, and each block holds about ``block_values`` components.
    Neither setting affects the result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    spark = data.sparkSession
    queries, data = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, data)
    )
    query_stats, data_stats = run_concurrently(
        spark, _compute_vector_stats, [queries, data]
    )
    if not query_stats.n_rows or not data_stats.n_rows:
        return create_small_df(
            spark, [], "query_id long, rank int, id long, score long"
        ).withColumnRenamed("id", id_column)
    if query_stats.norm * data_stats.norm >= _EXACT_IN_LONGS:
        raise ValueError(
            "inner products of these vectors may not fit 64 bits; quantize them with a smaller scale"
        )
    dtype = (
        np.float64
        if query_stats.norm * data_stats.norm < _EXACT_IN_DOUBLES
        else np.int64
    )
    dimensions = max(query_stats.dimensions, data_stats.dimensions, 1)

    sample = data.orderBy(xxhash64("id", "vector")).limit(
        min(max_pivots, math.isqrt(data_stats.n_rows))
    )
    cells = Cells.around(
        sample.toArrow()["vector"].combine_chunks(), dimensions, data_stats.norm
    )
    query_blocks, data_blocks = route_to_tasks(
        queries, data, cells, k, max(1, block_values // dimensions)
    )
    tasks = query_blocks.groupBy(*_TASK_KEYS).cogroup(data_blocks.groupBy(*_TASK_KEYS))
    matches = tasks.applyInArrow(
        lambda query_block, data_block: _search_block(
            query_block, data_block, k, dimensions, dtype
        ),
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "id")
    )
    top_matches = matches.withColumn("rank", rank).where(col("rank") <= k)
    return top_matches.select("query_id", "rank", col("id").alias(id_column), "score")


def route_to_tasks(
    queries: DataFrame, data: DataFrame, cells: Cells, k: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate the query and data rows (``id``, ``vector``) to each task that needs them."""
    spark = data.sparkSession

    def assign_cells(side: tuple) -> DataFrame:
        df, cell_udf = side
        df = unpack_struct(df, cell_udf("vector"), _CELL_ASSIGNMENT_SCHEMA)
        return materialize(df.withColumn("row", monotonically_increasing_id()), "cells")

    cell_udfs = [
        make_arrow_udf(spark, locate, _CELL_ASSIGNMENT_SCHEMA)
        for locate in (cells.locate_queries, cells.locate_data)
    ]
    queries, data = run_concurrently(
        spark, assign_cells, zip([queries, data], cell_udfs)
    )
    query_routes, data_routes = _plan_routes(queries, data, cells, k, block_rows)

    def assign_blocks(
        rows: DataFrame, routes: list[tuple], side: str, other_side: str
    ) -> DataFrame:
        rows = rows.join(
            broadcast(create_small_df(spark, routes, _ROUTE_SCHEMA)), "cell"
        )
        return rows.where(col("distance") >= col("least_distance")).select(
            "group",
            pmod(xxhash64("row"), col(f"{side}_blocks"))
            .cast("int")
            .alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            "row",
            "id",
            "vector",
        )

    return assign_blocks(queries, query_routes, "query", "data"), assign_blocks(
        data, data_routes, "data", "query"
    )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        named(id_column).cast("long"), named(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return rows.where(
        col("id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )


def _compute_vector_stats(rows: DataFrame) -> Row:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    return rows.agg(
        count("*").alias("n_rows"),
        F.max(F.size("vector")).alias("dimensions"),
        sqrt(F.max(squared_norm)).alias("norm"),
    ).first()


def _plan_routes(
    queries: DataFrame, data: DataFrame, cells: Cells, k: int, block_rows: int
) -> tuple[list[tuple], list[tuple]]:
    """Map query cells to groups and data cells to the groups that need them, with at most one row per pivot pair."""
    # A query cannot match its own id, so guaranteeing k neighbours takes k + 1 rows from distinct id hash classes.
    n_classes = _ID_CLASSES_PER_NEIGHBOUR * (k + 1)
    class_stats = data.groupBy("cell", pmod(xxhash64("id"), lit(n_classes))).agg(
        F.min("distance")
    )
    cell_stats = [
        df.groupBy("cell").agg(count("*"), F.max("distance")) for df in (queries, data)
    ]
    query_cells, data_cells, class_distances = run_concurrently(
        data.sparkSession, lambda df: df.collect(), [*cell_stats, class_stats]
    )
    min_distances = np.full((len(cells.pivots), n_classes), np.inf)
    for cell, id_class, distance in class_distances:
        min_distances[cell, id_class] = distance
    data_cell_ids, sizes, radii = map(np.array, zip(*data_cells))
    n_queries = {cell: size for cell, size, _ in query_cells}
    lower_bounds = {
        cell: cells.least_needed(cell, radius, min_distances, k + 1)[data_cell_ids]
        for cell, _, radius in query_cells
    }

    query_routes, data_routes = [], []
    for group, members in enumerate(cells.neighbourhoods(n_queries, block_rows)):
        bounds = np.min([lower_bounds[cell] for cell in members], axis=0)
        is_candidate = bounds <= radii
        block_counts = [
            math.ceil(n / block_rows)
            for n in (sum(map(n_queries.get, members)), sizes[is_candidate].sum())
        ]
        query_routes += [(cell, group, 0.0, *block_counts) for cell in members]
        data_routes += [
            (cell, group, bound, *block_counts)
            for cell, bound in zip(data_cell_ids[is_candidate], bounds[is_candidate])
        ]
    return query_routes, data_routes


def _search_block(
    queries: pa.Table, data: pa.Table, k: int, dimensions: int, dtype: type
) -> pa.Table:
    matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("id")
        ids = data["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        query_rows = queries["row"].to_numpy()
        query_matrix, data_matrix = (
            as_matrix(table["vector"].combine_chunks(), dimensions).astype(dtype)
            for table in (queries, data)
        )
        for tile in split_into_tiles(np.arange(len(queries)), len(data)):
            scores = (query_matrix[tile] @ data_matrix.T).astype(np.int64)
            scores[query_ids[tile, None] == ids] = _NO_SCORE
            query, row = np.nonzero(_top_k_mask(scores, k) & (scores != _NO_SCORE))
            matches.append(
                np.stack(
                    [
                        query_rows[tile[query]],
                        query_ids[tile[query]],
                        ids[row],
                        scores[query, row],
                    ]
                )
            )
    return pa.table(dict(zip(_MATCH_COLUMNS, np.concatenate(matches, axis=1))))


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k highest scores in each row, breaking ties by the lowest index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_higher = scores > kth_score
    is_tied = scores == kth_score
    return is_higher | is_tied & (
        np.cumsum(is_tied, axis=1, dtype=np.int32)
        <= k - is_higher.sum(axis=1, keepdims=True)
    )
