"""Linear-time HTML tokenizer. As in a browser, unterminated markup extends to the end of the input."""

import html
import re
from collections.abc import Iterator

# Standard HTML elements, grouped by layout behaviour.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noscript|noembed|noframes"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|({_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_TERMINATED_CHAR_REF = re.compile(r"&#?\w+;")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


def tokenize_html(
    page: str,
) -> Iterator[tuple[str, str | None, str | None, str | None, str | None]]:
    """Split HTML into ``(text, raw_tag, raw_text, tag, attributes)`` tuples: a text span and the markup after it.

    Raw-text elements such as script and title are returned whole, and end tags start with a slash. The last four
    fields are None for comments, declarations and trailing text. Case is preserved and nothing is decoded.
    """
    parts = iter([*_MARKUP.split(page), None, None, None, None])
    return zip(parts, parts, parts, parts, parts)


def attributes(source: str) -> dict[str, str]:
    """Parse attributes by lowercase name, keeping the first of any duplicates. ``&copy=1`` in a URL is not decoded."""
    attrs: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(source):
        value = "".join(value_groups)
        attrs.setdefault(
            name.lower(),
            (
                _TERMINATED_CHAR_REF.sub(_decode_char_ref, value)
                if "&" in value
                else value
            ),
        )
    return attrs


def unescape(text: str) -> str:
    """Decode character references, tolerating numeric ones that exceed Python's integer conversion limit."""
    try:
        return html.unescape(text)
    except ValueError:
        return html.unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))


def normalize_whitespace(text: str) -> str:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return " ".join(text.split())


def _decode_char_ref(reference: re.Match) -> str:
    return unescape(reference[0])
