"""Block-level DOM trees for HTML pages: internal nodes are block elements and leaves are text nodes."""

import re
from dataclasses import dataclass
from enum import IntFlag, auto
from functools import lru_cache
from itertools import product
from zlib import crc32

import numpy as np

from tillhouse.llm.web.markup import (
    BLOCK_TAGS,
    BREAK_TAGS,
    VOID_TAGS,
    attributes,
    normalize_whitespace,
    tokenize_html,
    unescape,
)

LABEL_ATTRIBUTE = "data-main-content"


class Trait(IntFlag):
    """Bit flags for an element's likely role, inferred from its tag and attribute tokens."""

    TEXT = auto()
    PARAGRAPH = auto()
    TITLE = auto()
    HEADING = auto()
    LIST = auto()
    TABLE = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    FORM = auto()
    FRAME = auto()
    FRAME_WORD = auto()
    SIDEBAR_WORD = auto()
    HEADER_WORD = auto()
    COMMENT_WORD = auto()
    CONTENT_WORD = auto()
    NAMED = auto()


_TAGS_BY_TRAIT = {
    Trait.PARAGRAPH: "p pre blockquote figure figcaption",
    Trait.TITLE: "h1",
    Trait.HEADING: "h1 h2 h3 h4 h5 h6",
    Trait.LIST: "ul ol li dl dt dd",
    Trait.TABLE: "table thead tbody tfoot tr td th caption",
    Trait.ARTICLE: "article",
    Trait.MAIN: "main",
    Trait.HEADER: "header",
    Trait.FORM: "form fieldset",
    Trait.FRAME: "nav aside footer menu dialog search address",
}
# Keywords commonly used in class, id and role attributes to identify page sections.
ATTRIBUTE_WORDS = {
    Trait.FRAME_WORD: "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar skip footer "
    "foot contentinfo copyright legal disclaimer ad ads advert adverts advertisement advertising sponsor sponsored "
    "promo banner cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login "
    "alertdialog search share sharing social related recommended popular trending teaser tags",
    Trait.SIDEBAR_WORD: "sidebar side aside rail widget widgets complementary",
    Trait.HEADER_WORD: "header head masthead logo brand",
    Trait.COMMENT_WORD: "comment comments commentlist reply replies respond responses discussion feedback",
    Trait.CONTENT_WORD: "article content main post entry story body text prose",
}
# Affixes that form compounds with the keywords above, e.g. "topnav" and "cookiebar".
_COMPOUND_AFFIXES = "top bottom left right site page main sub user reader bar box slot unit area block section list wrap"

_NON_TEXT_TAGS = frozenset(
    {
        "template",
        "svg",
        "select",
        "button",
        "label",
        "object",
        "video",
        "audio",
        "canvas",
    }
)
_ROOT_TAGS = frozenset({"html", "head", "body"})
_HEADING_TAGS = frozenset(_TAGS_BY_TRAIT[Trait.HEADING].split())
# Maps each start tag to the open elements it implicitly closes. Every block tag closes an open paragraph.
_IMPLICITLY_CLOSED_BY = dict.fromkeys(BLOCK_TAGS, {"p"}) | {
    **dict.fromkeys(["p", *_HEADING_TAGS], {"p", *_HEADING_TAGS}),
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-comments" and "category-social" describe a state or topic, not the element's role.
_MODIFIER = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNSEEN, _UNLABELLED = -1, -1
# An ``aria-label`` longer than this is more likely a title than a section name.
_WORDS_IN_PART_LABEL = 2
_TEXT = int(Trait.TEXT)
_ASIDE_FROM_TEXT = int(Trait.FRAME_WORD | Trait.COMMENT_WORD)
# Field indices: during parsing, each node is a list ordered like the fields of ``Forest``.
_END = 1
_DEPTH = 2
_LABEL = 5
_INLINE_TAGS = 8
_CONTROLS = 9


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages, as arrays in document order. The subtree of node i spans ``[i, end[i])``.

    Each page's root has depth 0 and is its own parent. ``shape`` is a hash of the element's tag and class.
    ``label`` is the nearest enclosing ``LABEL_ATTRIBUTE`` (1 or 0), or -1 if unlabelled. Only leaves have ``texts``.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    traits: np.ndarray
    shape: np.ndarray
    label: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    inline_tags: np.ndarray
    controls: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: list[str]) -> "Forest":
        """Parse any input as HTML, ignoring unmatched end tags and closing unclosed elements with their parent."""
        nodes, texts = [], []
        for html in pages:
            _PageBuilder(nodes, texts).read(html)
        return cls(
            *np.array(nodes, np.int64).reshape(-1, _CONTROLS + 1).T.copy(), texts
        )

    @property
    def roots(self) -> np.ndarray:
        """The root node index of each page."""
        return np.flatnonzero(self.depth == 0)

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def has(self, traits: Trait) -> np.ndarray:
        """Return a boolean mask of the nodes that have any of the given traits."""
        return self.traits & int(traits) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors


class _PageBuilder:
    """Parses one page and appends its nodes. Inline elements get no node; hidden ones are dropped with their text."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        self._open = [("", len(nodes))]
        self._times_open: dict[str, int] = {}
        self._run: list[str] = []
        self._link_chars = self._link_depth = 0
        nodes.append([len(nodes), 0, 0, 0, 0, _UNLABELLED, 0, 0, 0, 0])
        texts.append("")

    def read(self, html: str) -> None:
        for text, _, _, tag, source in tokenize_html(html):
            if text and self._open[-1][1] != _UNSEEN:
                self._run.append(unescape(text))
                if self._link_depth:
                    self._link_chars += len(text.strip())
            if not tag:
                continue
            if tag[0] == "/":
                self._end(tag[1:].lower())
            else:
                self._start(tag.lower(), source)
        while self._open:
            self._close()

    def _start(self, tag: str, source: str) -> None:
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while self._open[-1][0] in tags_to_close:
            self._close()
        parent_tag, parent = self._open[-1]
        traits, shape, label, is_hidden = _parse_start_tag(tag, source)
        if tag in _ROOT_TAGS:
            root = self._nodes[self._open[0][1]]
            root[_LABEL] = max(root[_LABEL], label)
            return
        if parent != _UNSEEN and tag not in BLOCK_TAGS:
            self._nodes[parent][
                _CONTROLS if tag in ("input", "button", "select") else _INLINE_TAGS
            ] += 1

        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and source.endswith("/")
        ):
            if tag in BREAK_TAGS and parent != _UNSEEN:
                self._run.append(" ")
        elif is_hidden or parent == _UNSEEN:
            self._push(tag, _UNSEEN)
        elif (
            tag in BLOCK_TAGS
            or traits & _ASIDE_FROM_TEXT
            and parent_tag not in ("p", "pre")
        ):
            self._end_run()
            self._push(tag, self._add(parent, traits, shape, label))
        elif tag == parent_tag != "a":
            # No node is created, but track the element so its end tag does not close the parent.
            self._push(tag, parent)
        if tag == "a" and "href" in source.lower():
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._times_open.get(tag):
            while self._close() != tag:
                continue
        elif tag in ("p", "br"):
            self._run.append(" ")

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._times_open[tag] = self._times_open.get(tag, 0) + 1

    def _close(self) -> str:
        tag, node = self._open[-1]
        if node != _UNSEEN and self._open[-2:-1] != [(tag, node)]:
            self._end_run()
            self._nodes[node][_END] = len(self._nodes)
        if self._link_depth == len(self._open):
            self._link_depth = 0
        self._open.pop()
        self._times_open[tag] = self._times_open.get(tag, 1) - 1
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := normalize_whitespace("".join(self._run)):
                self._add(self._open[-1][1], _TEXT, 0, _UNLABELLED, text)
            self._run, self._link_chars = [], 0

    def _add(
        self, parent: int, traits: int, shape: int, label: int, text: str = ""
    ) -> int:
        node = len(self._nodes)
        parent_row = self._nodes[parent]
        label = parent_row[_LABEL] if label == _UNLABELLED else label
        link_chars = min(self._link_chars, len(text))
        self._nodes.append(
            [
                parent,
                node + 1,
                parent_row[_DEPTH] + 1,
                traits,
                shape,
                label,
                len(text),
                link_chars,
                0,
                0,
            ]
        )
        self._texts.append(text)
        return node


def _traits_by_word(words_by_trait: dict[Trait, str]) -> dict[str, int]:
    traits: dict[str, int] = {}
    for trait, words in words_by_trait.items():
        traits |= {word: traits.get(word, 0) | int(trait) for word in words.split()}
    return traits


def _with_compounds(traits: dict[str, int]) -> dict[str, int]:
    compounds: dict[str, int] = {}
    for word, affix in product(traits, _COMPOUND_AFFIXES.split()):
        compounds |= dict.fromkeys(
            [word + affix, affix + word], traits[word] | traits.get(affix, 0)
        )
    return compounds | traits


_TRAITS_OF_TAG = _traits_by_word(_TAGS_BY_TRAIT)
_TRAITS_OF_WORD = _with_compounds(_traits_by_word(ATTRIBUTE_WORDS))


@lru_cache(maxsize=256)
def _parse_start_tag(tag: str, source: str) -> tuple[int, int, int, bool]:
    """Return ``(traits, shape, label, is_hidden)`` for a start tag."""
    attrs = attributes(source)
    attr_values = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = _WORD.findall(_MODIFIER.sub("", attr_values))
    if (
        tag in ("div", "section")
        and len(aria_words := attrs.get("aria-label", "").split())
        <= _WORDS_IN_PART_LABEL
    ):
        words += aria_words
    traits = _TRAITS_OF_TAG.get(tag, 0) | (int(Trait.NAMED) if words else 0)
    for word in words:
        traits |= _TRAITS_OF_WORD.get(word.lower(), 0)
    label = {"0": 0, "1": 1}.get(attrs.get(LABEL_ATTRIBUTE), _UNLABELLED)
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return traits, crc32(f"{tag} {attrs.get('class', '')}".encode()), label, is_hidden
