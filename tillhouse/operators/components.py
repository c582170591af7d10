"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in about
log(n) iterations even on a long chain, never increases the edge count, and never collects a node's adjacency list.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.storage import materialize


def find_component_roots(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component. Roots get no row of their own."""
    edges = input_edges.where(col(src_column) != col(dst_column)).select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("root"),
    )
    edges = materialize(edges, "edges")
    while True:
        observation = Observation()
        updated_edges = _small_star(_large_star(edges)).observe(
            observation, count_if("moved").alias("moved")
        )
        edges = materialize(updated_edges.drop("moved"), "edges")
        if not observation.get["moved"]:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if it has a smaller one."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return skew_safe_join(edges, min_neighbors, "root", "left").select(
        "node",
        coalesce("least", "root").alias("root"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    is_not_min = col("root") != col("least")
    updated_edges = skew_safe_join(edges, min_neighbors, "node").select(
        when(is_not_min, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        (col("moved") | is_not_min).alias("moved"),
    )
    return updated_edges.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
