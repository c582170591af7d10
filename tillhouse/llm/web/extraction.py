"""Main-text extraction: score each DOM node with boosted trees, then decode a consistent set of content nodes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tillhouse.llm.batches import make_arrow_udf, make_list_array, make_struct_array
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.web.boosting import BoostedTrees
from tillhouse.llm.web.dom import Forest, Trait
from tillhouse.llm.web.features import BOILERPLATE_TRAITS, extract_node_features
from tillhouse.llm.web.layouts import generate_synthetic_page

_EXAMPLES_SCHEMA = "array<struct<is_content boolean, features binary>>"
_BODY_TEXT_TRAITS = Trait.TEXT | Trait.PARAGRAPH | Trait.HEADING


def fit_extractor(
    pages: DataFrame,
    html_column: str = "html",
    max_sampled_pages: int = 300,
    composed_pages: int = 3_000,
    max_nodes_per_page: int = 32,
    n_trees: int = 250,
) -> BoostedTrees:
    """Train a classifier to predict which nodes are or contain main content. No manual labelling is required.

    Training uses ``composed_pages`` synthetic pages and a sample of up to ``max_sampled_pages`` input pages. A sampled
    page is used only if its labels are unambiguous: it marks its content with ``data-main-content="1"``, or has one
    plain-prose article surrounded only by explicit boilerplate. Each page yields at most ``max_nodes_per_page`` nodes.
    """
    spark = pages.sparkSession
    html_df = pages.select(text_or_empty(html_column).alias("html")).withColumn(
        "draw", xxhash64("html")
    )
    sample_keys_df = (
        html_df.select("draw").distinct().orderBy("draw").limit(max_sampled_pages)
    )
    generate_udf = make_arrow_udf(spark, _generate_synthetic_pages, "string")
    synthetic_df = (
        spark.range(composed_pages)
        .select("id", generate_udf(expr("string(id)")))
        .toDF("draw", "html")
    )

    examples_udf = make_arrow_udf(
        spark, partial(_sample_training_examples, max_nodes_per_page), _EXAMPLES_SCHEMA
    )
    training_df = (
        html_df.join(broadcast(sample_keys_df), "draw")
        .distinct()
        .unionByName(synthetic_df)
    )
    examples = (
        training_df.select("draw", examples_udf("html").alias("nodes"))
        .toArrow()
        .sort_by("draw")["nodes"]
    )
    labels, features = examples.combine_chunks().flatten().flatten()
    if not len(labels):
        raise ValueError(
            "no page has known content; mark some, or let composed_pages be positive"
        )
    feature_matrix = np.frombuffer(b"".join(features.to_pylist()), np.float32).reshape(
        len(labels), -1
    )
    return BoostedTrees.fit(
        feature_matrix.T, labels.to_numpy(zero_copy_only=False), n_trees
    )


def extract_main_text(
    pages: DataFrame, trees: BoostedTrees, html_column: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with each page's main content blocks, space-separated in document order.

    Character references are decoded and whitespace is collapsed. Null, empty and text-free pages produce an
    empty string. Malformed HTML is parsed best-effort, with no limit on page length or nesting depth.
    Each page is processed independently, so no rows are dropped and no shuffle is required.
    """
    extract_udf = make_arrow_udf(
        pages.sparkSession, partial(_extract_main_text_batch, trees), "string"
    )
    return pages.withColumn("text", extract_udf(text_or_empty(html_column)))


def decode(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes that maximize total log-odds subject to tree consistency constraints.

    A selected node needs a selected parent, and a selected element needs a selected child. A bottom-up pass
    computes each node's best subtree score, then a top-down pass selects nodes. Ties favour the smaller set.
    """
    parents = forest.parent.tolist()
    is_text = forest.has(Trait.TEXT).tolist()
    scores = logits.tolist()
    best_child = [-1] * len(parents)
    best_child_score = [-np.inf] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_text[node] and best_child_score[node] < 0:
            scores[node] += best_child_score[node]
        parent, score = parents[node], scores[node]
        if parent != node:
            if score > 0:
                scores[parent] += score
            if score >= best_child_score[parent]:
                best_child[parent], best_child_score[parent] = node, score

    selected = [False] * len(parents)
    for node, parent in enumerate(parents):
        selected[node] = (parent == node or selected[parent]) and (
            scores[node] > 0 or best_child[parent] == node
        )
    return np.array(selected)


def _extract_main_text_batch(trees: BoostedTrees, pages: pa.Array) -> pa.Array:
    forest = Forest.parse(pages.to_pylist())
    content_nodes = np.flatnonzero(
        decode(forest, trees.logits(extract_node_features(forest)))
        & forest.has(Trait.TEXT)
    )
    nodes_by_page = np.split(
        content_nodes, np.searchsorted(content_nodes, forest.roots[1:])
    )
    return pa.array(
        [
            " ".join(forest.texts[node] for node in nodes.tolist())
            for nodes in nodes_by_page
        ],
        pa.string(),
    )


def _generate_synthetic_pages(seeds: pa.Array) -> pa.Array:
    return pa.array([generate_synthetic_page(int(seed)) for seed in seeds.to_pylist()])


def _sample_training_examples(max_nodes: int, pages: pa.Array) -> pa.Array:
    """Return labels and serialized features for evenly spaced nodes from each page with ground truth."""
    forest = Forest.parse(pages.to_pylist())
    is_content, has_ground_truth = _ground_truth_labels(forest)
    eligible_nodes = np.flatnonzero(
        has_ground_truth[forest.page] & (forest.below(forest.chars) > 0)
    )
    nodes_by_page = [
        nodes[
            np.linspace(
                0, len(nodes), min(len(nodes), max_nodes), endpoint=False, dtype=int
            )
        ]
        for nodes in np.split(
            eligible_nodes, np.searchsorted(eligible_nodes, forest.roots[1:])
        )
    ]
    nodes = np.concatenate(nodes_by_page)
    features = pa.array(
        [row.tobytes() for row in extract_node_features(forest).T[nodes]], pa.binary()
    )
    examples = make_struct_array(
        is_content=forest.below(is_content)[nodes] > 0, features=features
    )
    return make_list_array(examples, np.cumsum([0, *map(len, nodes_by_page)]))


def _ground_truth_labels(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of main-content text nodes and a mask of pages whose labels are reliable."""

    def is_within(traits: Trait) -> np.ndarray:
        return forest.has(traits)[forest.nearest(forest.has(traits))]

    def sum_by_page(values: np.ndarray) -> np.ndarray:
        return forest.below(values)[forest.roots]

    is_text = forest.has(Trait.TEXT)
    in_article = is_within(Trait.ARTICLE)
    in_boilerplate = is_within(BOILERPLATE_TRAITS)
    is_plain_prose = forest.has(Trait.ARTICLE) | forest.has(
        _BODY_TEXT_TRAITS
    ) & ~forest.has(Trait.NAMED)
    is_ambiguous = in_article & (
        ~is_plain_prose | in_boilerplate | (2 * forest.link_chars > forest.chars)
    )
    is_unclassified = is_text & ~in_article & ~in_boilerplate
    is_inferable = (sum_by_page(forest.has(Trait.ARTICLE)) == 1) & (
        sum_by_page(is_ambiguous | is_unclassified) == 0
    )
    is_labelled = sum_by_page(forest.label >= 0) > 0
    return (
        is_text & np.where(is_labelled[forest.page], forest.label == 1, in_article),
        is_labelled | is_inferable,
    )
