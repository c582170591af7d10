"""Language-independent numeric features for DOM nodes."""

import numpy as np

from tillhouse.llm.web.dom import Forest, Trait

BOILERPLATE_TRAITS = Trait.FRAME | Trait.FRAME_WORD | Trait.COMMENT_WORD

# Traits that apply to an element's entire subtree.
_CONTENT_TRAITS = (Trait.ARTICLE, Trait.MAIN, Trait.CONTENT_WORD, Trait.TITLE)
_INHERITED_TRAITS = (
    *_CONTENT_TRAITS,
    Trait.HEADER | Trait.HEADER_WORD,
    Trait.FORM,
    Trait.SIDEBAR_WORD,
    BOILERPLATE_TRAITS,
)
_PROSE_TRAITS = Trait.TEXT | Trait.PARAGRAPH | Trait.HEADING | Trait.LIST
_LANDMARK_TRAITS = Trait.NAMED | Trait.ARTICLE | Trait.MAIN | Trait.FRAME
_MAX_DISTANCE = 99


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``.

    Features cover a node's traits, subtree and siblings; the same statistics for its *container*, the nearest
    enclosing non-prose element; and ancestors whose tag or attribute keywords identify a page section.
    """
    root = forest.roots[forest.page]
    non_link_chars = forest.below(forest.chars - forest.link_chars)
    page_ratio = non_link_chars / np.maximum(non_link_chars[root], 1)
    container = forest.nearest(~forest.has(_PROSE_TRAITS))
    element = np.where(forest.has(Trait.TEXT), forest.parent, np.arange(len(root)))

    node_features = [
        page_ratio,
        *_subtree_features(forest),
        *_sibling_features(forest, non_link_chars),
    ]
    features = [
        forest.depth,
        forest.has(Trait.TEXT),
        *node_features,
        *(feature[container] for feature in node_features),
    ]
    features += [forest.has(trait)[element] for trait in Trait if trait != Trait.TEXT]
    features += [
        page_ratio[forest.parent[container]],
        forest.has(Trait.NAMED)[container],
        forest.has(Trait.TABLE)[container],
    ]
    for traits in _INHERITED_TRAITS:
        has_trait = forest.has(traits)
        ancestor = forest.nearest(has_trait)
        features.append(
            np.where(
                has_trait[ancestor],
                forest.depth - forest.depth[ancestor],
                _MAX_DISTANCE,
            )
        )
        features.append(np.where(has_trait[ancestor], page_ratio[ancestor], -1))
    features += _page_position_features(forest, root, container, non_link_chars)
    features += _candidate_features(forest, root, container, page_ratio)
    return np.array(features, np.float32)


def _subtree_features(forest: Forest) -> list[np.ndarray]:
    """Compute each subtree's text length and density, link and paragraph ratios, and element counts."""
    chars = forest.below(forest.chars)
    n_text_nodes = forest.below(forest.chars > 0)
    paragraph_chars = forest.below(
        forest.chars * forest.has(Trait.PARAGRAPH)[forest.parent]
    )
    return [
        chars,
        n_text_nodes,
        chars / np.maximum(n_text_nodes, 1),
        chars / forest.below(forest.inline_tags + 1),
        forest.below(forest.link_chars) / np.maximum(chars, 1),
        paragraph_chars / np.maximum(chars, 1),
        forest.below(forest.has(Trait.TITLE)),
        forest.below(forest.has(Trait.ARTICLE | Trait.MAIN)),
        forest.below(forest.controls),
    ]


def _sibling_features(forest: Forest, non_link_chars: np.ndarray) -> list[np.ndarray]:
    """Compute sibling counts (total, paragraph and same-shape) and each node's text length relative to its siblings."""
    is_child = forest.depth > 0
    _, group_ids, group_sizes = np.unique(
        forest.parent << 32 | forest.shape, return_inverse=True, return_counts=True
    )
    max_child_chars = np.zeros(len(non_link_chars), np.int64)
    np.maximum.at(max_child_chars, forest.parent, non_link_chars * is_child)
    return [
        np.bincount(forest.parent, is_child)[forest.parent],
        np.bincount(forest.parent, forest.has(Trait.PARAGRAPH))[forest.parent],
        group_sizes[group_ids],
        non_link_chars / np.maximum(non_link_chars[forest.parent], 1),
        non_link_chars / np.maximum(max_child_chars[forest.parent], 1),
    ]


def _candidate_features(
    forest: Forest, root: np.ndarray, container: np.ndarray, page_ratio: np.ndarray
) -> list[np.ndarray]:
    """Compute subtree and segment features for *candidate* text, which no tag or keyword marks as boilerplate.

    Segments are split at lines that are mostly link text, as is typical of menus and comment footers.
    """
    is_boilerplate = forest.has(
        BOILERPLATE_TRAITS | Trait.SIDEBAR_WORD | Trait.FORM
    ) & (page_ratio < 1)
    in_boilerplate = is_boilerplate[forest.nearest(is_boilerplate)]
    candidate_chars = (forest.chars - forest.link_chars) * ~in_boilerplate
    subtree_chars = forest.below(candidate_chars)
    page_chars = np.maximum(subtree_chars[root], 1)
    is_link_line = (2 * forest.link_chars > forest.chars) & ~in_boilerplate
    segment_ids = np.cumsum(is_link_line | (forest.depth == 0))
    is_title = forest.has(Trait.TITLE) & ~in_boilerplate
    segment_chars, segment_titles = (
        np.bincount(segment_ids, values)[segment_ids]
        for values in (candidate_chars, is_title)
    )
    features = [
        in_boilerplate,
        subtree_chars / page_chars,
        segment_chars / page_chars,
        segment_titles,
    ]
    for ancestor in (
        container,
        forest.parent[container],
        forest.nearest(forest.has(_LANDMARK_TRAITS)),
    ):
        n_lines = np.maximum(
            forest.below((forest.chars > 0) & ~in_boilerplate)[ancestor], 1
        )
        features += [
            subtree_chars[ancestor] / page_chars,
            forest.below(is_link_line)[ancestor] / n_lines,
            forest.below(is_title)[ancestor],
        ]
    return features


def _page_position_features(
    forest: Forest, root: np.ndarray, container: np.ndarray, non_link_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute each node's position in document order and relative to the title and the container with the most text."""

    def exclusive_page_cumsum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[root]

    node_chars = forest.chars - forest.link_chars
    is_title = forest.has(Trait.TITLE)
    in_boilerplate = forest.has(BOILERPLATE_TRAITS)[
        forest.nearest(forest.has(BOILERPLATE_TRAITS))
    ]
    container_chars = np.bincount(
        container, node_chars * ~in_boilerplate, len(container)
    )
    max_container_chars = np.maximum.reduceat(container_chars, forest.roots)[
        forest.page
    ]
    features = [
        exclusive_page_cumsum(node_chars) / np.maximum(non_link_chars[root], 1),
        exclusive_page_cumsum(is_title),
        container_chars[container] / np.maximum(max_container_chars, 1),
        *(forest.below(forest.has(trait))[root] for trait in _CONTENT_TRAITS),
    ]
    for is_landmark in (is_title, container_chars == max_container_chars):
        common_ancestor = forest.nearest(forest.below(is_landmark) > 0)
        features += [
            np.maximum(forest.depth[container] - forest.depth[common_ancestor], 0),
            forest.depth[common_ancestor] > 0,
        ]
    return features
