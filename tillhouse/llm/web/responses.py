"""Decode archived HTTP response bodies and extract each page's title, links and visible text."""

import codecs
import re
import zlib
from dataclasses import dataclass, field

from tillhouse.llm.web.markup import (
    BLOCK_TAGS,
    BREAK_TAGS,
    attributes,
    normalize_whitespace,
    tokenize_html,
    unescape,
)
from tillhouse.llm.web.warc import MalformedRecord, Message

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_WIDE_CHARSET = re.compile(r"utf[-_]?(16|32)", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# The HTML standard requires the charset declaration to appear within this many leading bytes.
_CHARSET_SNIFF_BYTES = 1024
# The Encoding standard maps these charsets to supersets, since pages that declare them often use the superset.
_ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_URL_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}
_LINE_BREAK_TAGS = {
    prefix + tag for tag in BLOCK_TAGS | BREAK_TAGS for prefix in ("", "/")
}


@dataclass
class PageContent:
    """A page's visible text (one block per line), title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def decode_chunked_body(response: Message) -> bytes:
    """Decode chunked transfer encoding, if present. Crawlers often store the decoded body but keep the header."""
    body, chunks, offset = response.body, [], 0
    if "chunked" not in response.by_name().get(
        "transfer-encoding", ""
    ).lower() or not _CHUNK_SIZE.match(body):
        return body
    while (header := _CHUNK_SIZE.match(body, offset)) and (size := int(header[1], 16)):
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    return b"".join(chunks)


def read_content(
    payload: bytes, headers: dict[str, str], max_inflated_bytes: int
) -> PageContent | None:
    """Parse an HTML or plain-text payload, or return None for other media types. The content type defaults to HTML."""
    content_type = headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = _decode_text(
        _decompress(
            payload, headers.get("content-encoding", "").lower(), max_inflated_bytes
        ),
        content_type,
    )
    return _parse_html_content(text) if media_type in _HTML_TYPES else PageContent(text)


def _decompress(payload: bytes, content_encoding: str, max_bytes: int) -> bytes:
    if content_encoding in ("", "identity") or not payload:
        return payload
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecord(f"unsupported content coding {content_encoding}")
    auto_detect_wbits = zlib.MAX_WBITS | 32
    raw_deflate_wbits = -zlib.MAX_WBITS
    for wbits in (auto_detect_wbits, raw_deflate_wbits):
        decompressor = zlib.decompressobj(wbits)
        try:
            data = decompressor.decompress(payload, max_bytes + 1)
        except zlib.error:
            continue
        if len(data) > max_bytes:
            raise MalformedRecord(f"the payload inflates to over {max_bytes} bytes")
        if decompressor.eof:
            return data
    raise MalformedRecord(f"the payload is not valid {content_encoding}")


def _decode_text(data: bytes, content_type: str) -> str:
    """Decode with the first supported charset from the BOM, header or in-page declaration, falling back to UTF-8."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if data.startswith(bom)
    ]
    # Ignore UTF-16/32 declarations: a page whose declaration is readable as single bytes cannot use those encodings.
    declared_charsets = [
        name
        for name in _CHARSET.findall(data[:_CHARSET_SNIFF_BYTES].decode("latin-1"))
        if not _WIDE_CHARSET.match(name)
    ]
    for charset in [*bom_charsets, *_CHARSET.findall(content_type), *declared_charsets]:
        try:
            return data.decode(
                _ENCODING_SUPERSETS.get(codecs.lookup(charset).name, charset), "replace"
            )
        except (LookupError, UnicodeError):
            continue
    return data.decode("utf-8", "replace")


def _parse_html_content(html: str) -> PageContent:
    content = PageContent()
    lines = []
    line_buffer = []
    link_text = None
    for text, raw_tag, raw_text, tag, source in tokenize_html(html):
        if text:
            line_buffer.append(text := unescape(text))
            if link_text is not None:
                link_text.append(text)
        if raw_tag and content.title is None and raw_tag.lower() == "title":
            content.title = normalize_whitespace(unescape(raw_text))
        elif not tag:
            continue
        elif (tag := tag.lower()) in _LINE_BREAK_TAGS:
            if line_buffer:
                lines.append(normalize_whitespace("".join(line_buffer)))
                line_buffer = []
        elif tag == "meta":
            content.metas.append(attributes(source))
        elif tag in _URL_ATTRIBUTE_BY_TAG and (
            url := attributes(source).get(_URL_ATTRIBUTE_BY_TAG[tag])
        ):
            content.links.append(
                {"path": f"{tag.upper()}@/{_URL_ATTRIBUTE_BY_TAG[tag]}", "url": url}
            )
            if tag == "a":
                link, link_text = content.links[-1], []
        elif tag == "/a" and link_text is not None:
            link["text"], link_text = normalize_whitespace("".join(link_text)), None
    content.text = "\n".join(
        filter(None, [*lines, normalize_whitespace("".join(line_buffer))])
    )
    return content
