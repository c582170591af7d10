"""WARC derivatives preserve links, headers and digests. All records, including malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from tests.llm.corpus import LONG_TEXT, table
from tests.support import collect_sorted_rows
from tillhouse.llm.web.derivatives import build_derivatives
from tillhouse.llm.web.warc import (
    format_record,
    parse_record,
    read_records,
    write_records,
)

PAGE = (
    '<title>Caf&eacute;</title><meta name="robots" content="all"><script>x("<p>")</script>'
    '<p>One  <a href="/a?x=1&amp;copy=2">first <b>link</b></a><br>Two é<img src="i.png"></p>'
)
PAGE_TEXT = "One first link\nTwo é"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    payload: bytes, http_headers: str = "Content-Type: text/html", **changed: str | None
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    headers = {
        "Type": "response",
        "Record_ID": f"<urn:test:{zlib.crc32(block)}>",
        "Date": "2024-05-06T07:08:09Z",
        "Target_URI": "https://example.org/",
        "Block_Digest": sha1(block),
        "Payload_Digest": sha1(payload),
    } | changed
    return format_record(
        [
            (f"WARC-{name.replace('_', '-')}", value)
            for name, value in headers.items()
            if value
        ],
        block,
    )


@pytest.fixture
def derive(spark):
    """Return a function that builds each record's derivatives, keyed by record type."""

    def collect_derivatives(*records: bytes | None, **options) -> list[dict]:
        rows = build_derivatives(
            table(spark, enumerate(records), "n long, record binary"), **options
        ).collect()
        return [
            {row.record_type: row for row in rows if row.n == n}
            for n in range(len(records))
        ]

    return collect_derivatives


def text_in(derived: dict) -> str:
    return parse_record(derived["conversion"].record).body.decode()


def test_derivatives_are_linked_and_preserve_headers_and_digests(derive):
    source = response(
        PAGE.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n  folded",
    )
    [derived], original = derive(source), parse_record(source)
    metadata, conversion = (
        parse_record(derived[record_type].record)
        for record_type in ("metadata", "conversion")
    )
    for record_type, record in (("metadata", metadata), ("conversion", conversion)):
        fields = record.by_name()
        row = derived[record_type]
        assert (fields["warc-type"], fields["warc-record-id"], row.problem) == (
            record_type,
            row.record_id,
            None,
        )
        assert (
            fields["warc-refers-to"]
            == row.refers_to
            == original.by_name()["warc-record-id"]
        )
        assert (fields["warc-date"], fields["warc-target-uri"]) == (
            "2024-05-06T07:08:09Z",
            "https://example.org/",
        )
        assert fields["warc-block-digest"] == row.block_digest == sha1(record.body)
        assert row.record.endswith(
            record.body + b"\r\n\r\n"
        ) and row.source_payload_digest == sha1(PAGE.encode())
    assert conversion.by_name()["warc-concurrent-to"] == derived["metadata"].record_id
    assert derived["metadata"].record_id != derived["conversion"].record_id
    assert text_in(derived) == PAGE_TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    payload = envelope["Payload-Metadata"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert list(map(tuple, envelope["WARC-Header-Metadata"])) == original.headers
    assert payload["Block-Digest-Verified"] and payload["Payload-Digest-Verified"]
    assert http["Headers"][1:] == [["Set-Cookie", "a"], ["Set-Cookie", "b, folded"]]
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "robots", "content": "all"}]},
        "Links": [
            {"path": "A@/href", "url": "/a?x=1&copy=2", "text": "first link"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_decodes_http_encodings_and_charsets(derive):
    compressed = gzip.compress(PAGE.encode())
    chunks = b"".join(
        b"%x;x=1\r\n%s\r\n" % (len(part), part)
        for part in (compressed[:20], compressed[20:], b"")
    )
    results = derive(
        response(
            chunks,
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            Payload_Digest=sha1(compressed),
        ),
        response(zlib.compress(PAGE.encode(), wbits=-15), "Content-Encoding: deflate"),
        response(
            PAGE.encode(),
            "Transfer-Encoding: chunked\r\nContent-Type: text/html; charset=nonsense",
        ),
        response(PAGE.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"),
        response(("<meta charset='cp1252'>" + PAGE).encode("cp1252")),
        response(
            PAGE.encode("utf-16"),
            Block_Digest=None,
            Payload_Digest=None,
            Target_URI=None,
        ),
    )
    assert [(text_in(result), result["conversion"].problem) for result in results] == [
        (PAGE_TEXT, None)
    ] * 6


def test_decodes_mislabelled_charsets_like_a_browser(derive):
    results = derive(
        response(
            "“5 €”".encode("cp1252"), "Content-Type: text/html; charset=ISO-8859-1"
        ),
        response("<meta charset=gb2312>漢字".encode("gbk")),
        response('<meta charset="UTF-16">café'.encode()),
    )
    assert list(map(text_in, results)) == ["“5 €”", "漢字", "café"]


def test_malformed_records_are_reported_not_dropped(derive):
    valid_record = response(PAGE.encode())
    unparseable = derive(
        None,
        b"",
        b"not a record\r\n\r\n",
        valid_record[:-30],
        response(b"", Record_ID=None),
    )
    assert all(
        list(result) == [None] and result[None].problem for result in unparseable
    )

    (
        request,
        image,
        empty,
        long_text,
        bad_digest,
        invalid_gzip,
        gzip_bomb,
        first,
        second,
    ) = derive(
        response(b"", Type="request"),
        response(b"\x89PNG", "Content-Type: image/png"),
        response(b""),
        response(LONG_TEXT.encode(), "Content-Type: text/plain"),
        response(b"x", Payload_Digest=sha1(b"y")),
        response(b"not gzip", "Content-Encoding: gzip"),
        response(gzip.compress(b"x" * 5_000), "Content-Encoding: gzip"),
        valid_record,
        valid_record,
        max_inflated_bytes=1_000,
    )
    assert (
        request == {}
        and list(image) == ["metadata"]
        and image["metadata"].problem is None
    )
    assert (text_in(empty), text_in(long_text), text_in(bad_digest)) == (
        "",
        LONG_TEXT,
        "x",
    )
    assert "digest" in bad_digest["conversion"].problem
    assert all(
        list(result) == ["metadata"] and result["metadata"].problem
        for result in (invalid_gzip, gzip_bomb)
    )
    assert (
        first["conversion"].record == second["conversion"].record
        and first["conversion"].score == "extra"
    )
    assert derive() == []


def test_records_round_trip_byte_for_byte(spark, tmp_path):
    records = list(
        map(
            response,
            [PAGE.encode(), bytes(range(256)), response(b"a record inside"), b""],
        )
    )
    write_records(
        table(spark, zip([*records, None]), "record binary"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        read_records(spark, str(tmp_path / "out")).select("record")
    ) == sorted(zip(records))


def test_reads_plain_and_multi_member_gzip_files_up_to_truncation(spark, tmp_path):
    first, second = response(b"one"), response(b"two")
    (tmp_path / "a.warc").write_bytes(first + second[:-9])
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second) + gzip.compress(first)[:30]
    )
    actual = [
        (position, record)
        for _, position, record in collect_sorted_rows(
            read_records(spark, str(tmp_path))
        )
    ]
    assert actual == [(0, first), (1, None), (0, first), (1, second), (2, None)]
