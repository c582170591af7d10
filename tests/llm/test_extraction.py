"""Test main text extraction on layouts not seen during training. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import LONG_TEXT, generate_text, table
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.web.boosting import BoostedTrees
from tillhouse.llm.web.dom import Forest, Trait
from tillhouse.llm.web.extraction import decode, extract_main_text, fit_extractor
from tillhouse.llm.web.layouts import generate_synthetic_page
from tillhouse.llm.web.markup import normalize_whitespace

SCHEMA = "page_id long, html string"
ONE, TWO, THREE, OTHER = (
    normalize_whitespace(generate_text(seed, 45)) for seed in range(4)
)
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "News", "Sport", "About us")
)
STORY = f"<h1>The title</h1><p>{ONE}</p><p>{TWO}</p><p>Short.</p><p>{THREE}</p>"
WITH_ADVERT = STORY.replace("<p>Short", "<div class=ad>Buy!</div><p>Short")
LAYOUTS = {
    "semantic": f"<header><h2>Daily Site</h2><nav><ul>{LINKS}</ul></nav></header><main><article>{STORY}</article>"
    f'<section id="comments"><article><p>{OTHER}</p></article><article><p>{OTHER} {OTHER}</p></article></section>'
    f"</main><aside><p>{OTHER}</p></aside><footer>All rights reserved.</footer>",
    "named": f'<div class="cookieBanner">We use cookies. <button>OK</button></div><div id="menu"><ul>{LINKS}</ul></div>'
    f'<div class="layout with-sidebar"><div class="post">{WITH_ADVERT}'
    f'<div class="comments"><div class="comment-content"><p>{OTHER}</p></div></div></div>'
    f'<div class="sidebar"><p>{OTHER}</p></div></div><form><p>Sign up for news</p><input></form>',
    "anonymous": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div><h3>More</h3><ul>{LINKS}</ul></div></div>"
    "<div>Copyright by the owner of this site.</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td colspan=2>Copyright 1999</table>",
    "bare": STORY,
    "run-on names": f'<div class="cookiebar"><p>{OTHER}</p></div><div class="maincontent">{STORY}</div>'
    f'<div class="usercomments"><p>{OTHER}</p><p>{OTHER}</p></div><div class="sitefooter"><p>{OTHER}</p></div>',
    "named paragraphs": f'<article>{STORY}<p class="advert">{OTHER}</p><p class="notice">{OTHER}</p></article>',
    "nested inline": f'<article>{STORY}<span class="ad"><span>Advert:</span> {OTHER}</span></article>',
    "spoken labels": f'<article>{STORY}<section aria-label="Reader comments"><p>{OTHER}</p></section></article>',
    "sections": f"<main>{STORY.replace('<p>', '<section><p>').replace('</p>', '</p></section>')}</main>",
}


@pytest.fixture(scope="module")
def extract(spark):
    model = fit_extractor(table(spark, [], SCHEMA))

    def extract(pages: list[str | None]) -> list[str]:
        extracted_df = extract_main_text(table(spark, enumerate(pages), SCHEMA), model)
        return [
            text
            for _, text in collect_sorted_rows(extracted_df.select("page_id", "text"))
        ]

    return extract


def extract_blocks(page: str) -> list[str]:
    return list(filter(None, Forest.parse([page]).texts))


def test_job_extracts_article_from_every_page(spark, sample_dir):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = normalize_whitespace(html.unescape(re.sub("<[^>]*>", " ", article)))
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert collect_sorted_rows(jobs.html_extraction(spark, sample_dir)) == sort_rows(
        map(build_expected_row, pages)
    )


def test_extracts_main_text_from_handwritten_layouts(extract):
    actual = dict(zip(LAYOUTS, extract(list(LAYOUTS.values()))))
    assert actual == dict.fromkeys(LAYOUTS, f"The title {ONE} {TWO} Short. {THREE}")


def test_generalizes_to_held_out_synthetic_layouts(extract):
    pages = [generate_synthetic_page(seed) for seed in range(10**6, 10**6 + 300)]
    forests = [Forest.parse([page]) for page in pages]
    expected_lengths = np.array(
        [
            len(" ".join(filter(None, np.array(forest.texts)[forest.label == 1])))
            for forest in forests
        ]
    )
    assert (
        np.abs(expected_lengths - list(map(len, extract(pages)))).sum()
        < 0.03 * expected_lengths.sum()
    )


def test_handles_edge_case_pages(extract):
    nested_page = "<div>" * 20_000 + f"<article>{STORY}"
    long_page = f"<nav><a href=/>Home</a></nav><article><p>{LONG_TEXT.replace(chr(10), '<p>')}</article>"
    malformed_pages = [
        "<",
        "<p",
        '<a href="',
        "<!-- never closed <p>x",
        "<script>x",
        "</p></div>",
        "<!--" * 50_000,
    ]
    texts = extract([None, "", nested_page, long_page, STORY, STORY, *malformed_pages])
    assert texts[:2] == ["", ""] and texts[7:] == [""] * 6
    assert texts[2] == texts[4] == texts[5] and texts[3] == normalize_whitespace(
        LONG_TEXT
    )
    assert extract([]) == []


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<P>a\n &amp;\t&#x41;&eacute; <B>b</B>c<br>d</P>", ["a & Aé bc d"]),
        ("<p>&lt;p&gt; &amp;amp; 1 < 2</p>", ["<p> &amp; 1 < 2"]),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">y',
            ["y"],
        ),
        pytest.param(f"a&#{'9' * 5_000};&amp;", ["a\ufffd&"], id="overlong reference"),
        ("<p><b>one<p>two<div>three</div>four", ["one", "two", "three", "four"]),
        ("<p>a<span hidden>x</span> b<svg><title/><text>x</text></svg></p>", ["a b"]),
        ('<span class="ad">a<span>b</span>c</span>d', ["abc", "d"]),
        ('<p style="display: none">x<p>c', ["c"]),
        (
            "<select><option>x</select><textarea><p>x</textarea><ul><li>a<li>b</ul>",
            ["a", "b"],
        ),
    ],
)
def test_parses_html_into_text_blocks(page, expected):
    assert extract_blocks(page) == expected


def test_decode_finds_optimal_consistent_node_selection():
    forest = Forest.parse(
        ["<div><p>a</p><p>b</p></div><div></div><div>c<p>d</p></div>"]
    )
    children = [
        np.flatnonzero((forest.parent == node) & (forest.depth > 0))
        for node in range(len(forest.parent))
    ]
    is_text = forest.has(Trait.TEXT)

    def is_consistent(mask: np.ndarray) -> bool:
        nodes = np.flatnonzero(mask)
        return all(
            mask[forest.parent[node]] and (is_text[node] or mask[children[node]].any())
            for node in nodes
        )

    valid_masks = np.array(
        list(
            filter(
                is_consistent,
                map(np.array, product([False, True], repeat=len(is_text))),
            )
        )
    )
    for logits in np.random.default_rng(0).normal(size=(200, len(is_text))):
        assert (
            decode(forest, logits).tolist()
            == valid_masks[(valid_masks @ logits).argmax()].tolist()
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 4_000)).astype(np.float32)
    labels = (features[0] > 0) ^ (features[1] > 0.5)
    model = BoostedTrees.fit(features[:, :3_000], labels[:3_000], n_trees=60)
    assert np.mean((model.logits(features[:, 3_000:]) > 0) == labels[3_000:]) > 0.95
