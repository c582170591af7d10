"""Synthetic training pages: an article surrounded by menus, ads, notices and comments, in varied markup styles.

Crawled pages are unlabelled, whereas here the main content is known by construction and marked with
``LABEL_ATTRIBUTE``. Features use only the length of the text, so placeholder characters are sufficient.
"""

import random
from collections.abc import Callable

from tillhouse.llm.web.dom import LABEL_ATTRIBUTE

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "header": ("header", ["header", "site-header", "masthead", "top", "banner"]),
    "menu": ("nav", ["nav", "menu", "main-menu", "navbar", "breadcrumbs", "links"]),
    "sidebar": (
        "aside",
        ["sidebar", "side", "widget-area", "right-rail", "sidebar-content"],
    ),
    "footer": (
        "footer",
        ["footer", "site-footer", "copyright", "bottom", "footer-text"],
    ),
    "advert": ("div", ["ad", "ads", "advert", "sponsored-content", "promo", "ad-text"]),
    "notice": ("div", ["cookie-notice", "consent", "alert", "newsletter", "notice"]),
    "related": ("aside", ["related", "related-posts", "share", "tags", "recommended"]),
    "comments": (
        "section",
        ["comments", "comment-list", "discussion", "responses", "post-comments"],
    ),
    "comment": ("article", ["comment", "reply", "comment-body", "item", "post"]),
    "article": (
        "article",
        ["article", "post", "content", "story", "entry", "main-content"],
    ),
    "headline": ("header", ["entry-header", "title", "post-head", "headline"]),
    "body": ("div", ["entry-content", "article-body", "text", "post-body", "inner"]),
    "main": ("main", ["main", "content", "primary", "column"]),
    "wrapper": (
        "div",
        [
            "page",
            "container",
            "wrap",
            "row",
            "site-content",
            "layout has-sidebar",
            "page nav-closed",
        ],
    ),
}
# Wrapper markup that content editors add around one or more article blocks.
_BLOCK_WRAPPERS = [
    "<section>{}</section>",
    "<div>{}</div>",
    '<div class="block"><div>{}</div></div>',
]


def generate_synthetic_page(seed: int) -> str:
    """Generate a labelled HTML page deterministically from ``seed``."""
    return _SyntheticPageGenerator(random.Random(seed)).page()


class _SyntheticPageGenerator:
    """Generates pages in a random site style: rates of semantic tags and descriptive classes, and paragraph length."""

    def __init__(self, rng: random.Random):
        self._random = rng
        self._semantic = rng.choice([0, 0, 0.5, 1, 1])
        self._telling = rng.choice([0, 0.7, 1, 1])
        self._paragraph_length = rng.lognormvariate(5.1, 0.7)
        self._inline_share = rng.choice([0, 0.2, 0.3, 0.9])
        self._paragraph_tag = rng.choice(["p"] * 8 + ["div", "br"])

    def page(self) -> str:
        if self._chance(0.08):
            content = (
                self._article("")
                if self._chance(0.4)
                else self._several(1, 2, lambda: self._line(100))
            )
            return f'<body {LABEL_ATTRIBUTE}="1">{content}</body>'
        comments = self._some(0.4, self._comments)
        nested_comments, trailing_comments = (
            (comments, "") if self._chance(0.3) else ("", comments)
        )
        column = self._some(0.15, self._advert, self._menu) + self._some(
            0.92, lambda: self._article(nested_comments)
        )
        column += (
            self._some(0.2, self._related, self._advert, self._form) + trailing_comments
        )
        columns = [
            self._part("main", column) if self._chance(0.5) else column,
            self._some(0.5, self._sidebar),
        ]
        self._random.shuffle(columns)
        uses_table = not self._semantic and self._chance(0.2)
        middle = (
            self._in_table(columns) if uses_table else self._wrapped("".join(columns))
        )
        top = self._some(0.65, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        bottom = self._some(0.15, self._advert, self._related) + self._some(
            0.85, self._footer
        )
        body = self._wrapped(top + middle + bottom + self._some(0.15, self._notice))
        return f"<form>{body}</form>" if self._chance(0.02) else body

    def _article(self, comments: str) -> str:
        blocks = [
            self._paragraph(),
            *(
                self._block()
                for _ in range(min(int(self._random.lognormvariate(1.4, 1)), 40))
            ),
        ]
        if self._chance(0.15):
            template, group_size = self._random.choice(
                _BLOCK_WRAPPERS
            ), self._random.choice([1, 1, 2, 3])
            blocks = [
                template.format("".join(blocks[i : i + group_size]))
                for i in range(0, len(blocks), group_size)
            ]
        for make_boilerplate in (
            self._advert,
            self._related,
            self._notice,
            self._form,
            self._stray_paragraph,
        ):
            blocks.insert(
                self._random.randint(0, len(blocks)), self._some(0.12, make_boilerplate)
            )
        body = (
            self._part("body", "".join(blocks))
            if self._chance(0.3)
            else "".join(blocks)
        )
        title = self._some(
            0.85,
            lambda: self._element(self._random.choice(["h1", "h1", "h1", "h2"]), 45),
        )
        title = self._part("headline", title) if self._chance(0.2) else title
        if self._chance(0.08):
            return "".join(
                f'<p {LABEL_ATTRIBUTE}="1">{self._prose(self._paragraph_length)}</p>'
                for _ in blocks
            )
        if self._chance(0.08):
            template, continuation = self._part("body", "{}", label=1), self._several(
                1, 5, self._paragraph
            )
            return (
                template.format(title + body)
                + self._some(0.7, self._advert)
                + template.format(continuation)
            )
        if self._chance(0.1):
            return f'<div {LABEL_ATTRIBUTE}="1">{title}</div>' + self._part(
                "article", body + comments, label=1
            )
        section = "main" if self._chance(0.1) else "article"
        return self._part(
            section, title + body + self._some(0.08, self._footer) + comments, label=1
        )

    def _block(self) -> str:
        weights_by_factory = {
            self._paragraph: 30,
            lambda: self._element(self._random.choice(["h2", "h3"]), 30): 4,
            lambda: f"<ul>{self._several(2, 6, lambda: f'<li>{self._prose(50)}')}</ul>": 2,
            lambda: f"<blockquote>{self._paragraph()}</blockquote>": 1,
            lambda: self._element(self._random.choice(["pre", "blockquote"]), 150): 1,
            lambda: f"<figure><img>{self._element('figcaption', 50)}</figure>": 1,
            lambda: f"<table>{self._several(1, 4, lambda: '<tr>' + self._element('td', 20) * 3)}</table>": 1,
        }
        return self._random.choices(
            list(weights_by_factory), list(weights_by_factory.values())
        )[0]()

    def _paragraph(self) -> str:
        text = self._prose(self._paragraph_length * (0.1 if self._chance(0.15) else 1))
        tag = self._paragraph_tag
        class_attr = (
            f' class="{self._random.choice(["lead", "intro", "text"])}"'
            if self._chance(0.05)
            else ""
        )
        return (
            f"{text}<br><br>" if tag == "br" else f"<{tag}{class_attr}>{text}</{tag}>"
        )

    def _stray_paragraph(self) -> str:
        """Generate boilerplate paragraphs that differ from the surrounding content only by class name."""
        class_name = self._random.choice(
            ["ad", "sponsored", "notice", "share", "comment", "promo-text"]
        )
        return self._several(
            1,
            2,
            lambda: f'<p class="{class_name}" {LABEL_ATTRIBUTE}="0">{self._prose(120)}</p>',
        )

    def _prose(self, length: float) -> str:
        inline = self._several(
            1,
            3,
            lambda: (
                self._link(length / 8) if self._chance(0.6) else self._element("b", 8)
            ),
        )
        return self._text(length) + (inline if self._chance(self._inline_share) else "")

    def _header(self) -> str:
        site_name = self._link(14) if self._chance(0.6) else self._text(14)
        tag = self._random.choice(["div", "div", "span", "h1", "h2"])
        extras = self._some(0.4, lambda: self._line(50), self._menu) + self._some(
            0.15, self._form
        )
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extras}", label=0)

    def _menu(self) -> str:
        return self._part("menu", self._links(8), label=0)

    def _sidebar(self) -> str:
        def make_widget() -> str:
            content = (
                self._links(25)
                if self._chance(0.5)
                else self._several(1, 2, lambda: self._line(140))
            )
            content = self._some(0.6, lambda: self._element("h3", 14)) + content
            return f"<div>{content}</div>" if self._chance(0.5) else content

        extras = self._some(0.2, self._advert, self._related, self._form)
        return self._part("sidebar", self._several(1, 3, make_widget) + extras, label=0)

    def _footer(self) -> str:
        content = self._some(0.4, lambda: self._links(10)) + self._several(
            1, 2, lambda: self._line(80)
        )
        return self._part("footer", content, label=0)

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._line(70) + self._some(0.4, lambda: self._link(20), lambda: "<img>"),
            label=0,
        )

    def _notice(self) -> str:
        extras = self._some(0.45, lambda: self._link(12), lambda: "<button>x</button>")
        return self._part("notice", self._line(120) + extras, label=0)

    def _related(self) -> str:
        tag = "article" if self._chance(self._semantic / 2) else "div"
        teasers = self._several(
            2, 4, lambda: f"<{tag}><h4>{self._link(35)}</h4>{self._line(100)}</{tag}>"
        )
        heading = self._some(0.5, lambda: self._element("h3", 14))
        return self._part(
            "related",
            heading + (teasers if self._chance(0.3) else self._links(25)),
            label=0,
        )

    def _form(self) -> str:
        return f'<form {LABEL_ATTRIBUTE}="0">{self._line(50)}<input>{self._some(0.7, lambda: "<input>")}</form>'

    def _comments(self) -> str:
        template = (
            self._part("comment", "{}")
            if self._chance(0.85)
            else self._random.choice(["<li>{}</li>", "{}"])
        )
        author = self._some(
            0.7, lambda: self._element(self._random.choice(["div", "b", "h4", "p"]), 14)
        )
        reply = self._some(0.4, lambda: self._link(5))
        max_count = self._random.choice([3, 6, 6, 25])
        length = self._random.choice([60, 160, 400])
        comments = self._several(
            1,
            max_count,
            lambda: template.format(author + self._element("p", length) + reply),
        )
        heading = self._some(
            0.6, lambda: self._element(self._random.choice(["h2", "h3"]), 12)
        )
        return self._part(
            "comments", heading + comments + self._some(0.3, self._form), label=0
        )

    def _links(self, length: float) -> str:
        max_count = self._random.choice([4, 7, 7, 20])
        if self._chance(0.65):
            return f"<ul>{self._several(1, max_count, lambda: f'<li>{self._link(length)}</li>')}</ul>"
        return self._several(2, max_count, lambda: f"{self._link(length)} | ")

    def _in_table(self, columns: list[str]) -> str:
        def make_banner_row() -> str:
            return f'<tr><td {LABEL_ATTRIBUTE}="0">{self._line(40)}'

        header_row = self._some(0.5, make_banner_row)
        footer_row = self._some(0.6, make_banner_row)
        return f"<table>{header_row}<tr><td>{'<td>'.join(columns)}{footer_row}</table>"

    def _wrapped(self, content: str) -> str:
        while self._chance(0.35):
            content = self._part("wrapper", content)
        return content

    def _part(self, section: str, content: str, label: int | None = None) -> str:
        semantic_tag, class_names = _PAGE_SECTIONS[section]
        tag = semantic_tag if self._chance(self._semantic) else "div"
        class_name = (
            self._random.choice(class_names)
            if self._chance(self._telling)
            else f"x{self._random.randrange(1000)}"
        )
        omit_class = self._chance(
            0.6 if tag not in ("div", "section") else 0.25 * (1 - self._telling)
        )
        attrs = ("" if omit_class else f' class="{class_name}"') + (
            "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        )
        return f"<{tag}{attrs}>{content}</{tag}>"

    def _line(self, length: float) -> str:
        return self._element("p", length) if self._chance(0.6) else self._text(length)

    def _link(self, length: float) -> str:
        return f'<a href="/">{self._text(length)}</a>'

    def _element(self, tag: str, length: float) -> str:
        return f"<{tag}>{self._text(length)}</{tag}>"

    def _text(self, median_length: float) -> str:
        return "x" * (1 + int(median_length * self._random.lognormvariate(0, 0.7)))

    def _several(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(factory() for factory in factories if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
