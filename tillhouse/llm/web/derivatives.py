"""Derive ``metadata`` (WAT) and ``conversion`` (WET) records from crawled responses.

Both reference their response through ``WARC-Refers-To``, and the conversion record references the metadata
record through ``WARC-Concurrent-To``. Their ids are derived from the response and they reuse its date, so
retried tasks write byte-identical output.
"""

import json
import uuid
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tillhouse.llm.batches import make_arrow_udf
from tillhouse.llm.columns import named
from tillhouse.llm.web.responses import PageContent, read_content, decode_chunked_body
from tillhouse.llm.web.warc import (
    MalformedRecord,
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
    write_records,
)
from tillhouse.sources.storage import join_path, materialize

_TEXT_FIELDS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "date",
    "source_payload_digest",
    "block_digest",
    "problem",
)
_ROW_ARROW_TYPE = pa.struct(
    {**dict.fromkeys(_TEXT_FIELDS, pa.string()), "record": pa.binary()}
)
_DERIVATIVES_SCHEMA = f"array<struct<{', '.join(f'{name} string' for name in _TEXT_FIELDS)}, record binary>>"


def build_derivatives(
    records: DataFrame,
    record_column: str = "record",
    max_inflated_bytes: int = 256 << 20,
) -> DataFrame:
    """Return one row per derivative of each response, with the serialized ``record`` and its main headers as columns.

    The metadata record is JSON containing the source's WARC and HTTP headers in their original order, its digests
    and their verification results, and the page's title, meta tags and links. The conversion record contains the
    full visible text, even if empty, and is only produced for HTML and plain-text payloads. Non-response records
    are skipped, duplicates are preserved, and empty input produces an empty result.

    Errors are reported in the ``problem`` column. A null or malformed record produces one row with only
    ``problem`` set. A digest mismatch is reported on both derivatives. An undecodable payload, or a decompression
    bomb exceeding ``max_inflated_bytes``, produces a metadata record with ``problem`` set. Other input columns
    are passed through unless their names collide with an output column. No shuffle is required.
    """
    derive_udf = make_arrow_udf(
        records.sparkSession,
        partial(_derive_batch, max_inflated_bytes),
        _DERIVATIVES_SCHEMA,
    )
    passthrough_columns = records.drop(record_column, *_ROW_ARROW_TYPE.names).columns
    return records.select(
        *map(named, passthrough_columns),
        inline(derive_udf(named(record_column).cast("binary"))),
    )


def write_derivatives(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the derivatives of ``record`` as WARC files to new ``metadata`` and ``conversion`` subdirectories.

    The remaining columns from ``build_derivatives``, including ``problem``, are written to the Parquet table
    ``index``, which is returned. Each response is parsed once.
    """
    derivatives = materialize(build_derivatives(records), "derivatives")
    for record_type in ("metadata", "conversion"):
        write_records(
            derivatives.where(col("record_type") == record_type),
            join_path(output_dir, record_type),
        )
    derivatives.drop("record").write.parquet(join_path(output_dir, "index"))
    return records.sparkSession.read.parquet(join_path(output_dir, "index"))


def _derive_batch(max_inflated_bytes: int, records: pa.Array) -> pa.Array:
    return pa.array(
        [
            _derive_records(data or b"", max_inflated_bytes)
            for data in records.to_pylist()
        ],
        pa.list_(_ROW_ARROW_TYPE),
    )


def _derive_records(data: bytes, max_inflated_bytes: int) -> list[dict]:
    try:
        source = parse_record(data)
    except MalformedRecord as error:
        return [{"problem": str(error)}]
    fields = source.by_name()
    if fields.get("warc-type", "").lower() != "response":
        return []
    if not fields.get("warc-record-id") or not fields.get("warc-date"):
        return [{"problem": "the response has no WARC-Record-ID or no WARC-Date"}]

    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    payload = decode_chunked_body(response)
    expected_digest = fields.get("warc-payload-digest")
    # Crawlers differ in whether the payload digest is computed before or after removing the transfer encoding.
    digest_checks = {
        "Block-Digest-Verified": digest_matches(
            fields.get("warc-block-digest"), source.body
        ),
        "Payload-Digest-Verified": digest_matches(expected_digest, payload)
        or digest_matches(expected_digest, response.body),
    }
    problem = (
        "a digest of the response does not match"
        if False in digest_checks.values()
        else None
    )
    try:
        content = read_content(
            payload, response.by_name() if is_http else fields, max_inflated_bytes
        )
    except MalformedRecord as error:
        content, problem = None, str(error)

    common_fields = {
        "refers_to": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "source_payload_digest": expected_digest or digest(payload),
        "problem": problem,
    }
    digests = {
        "Block-Digest": fields.get("warc-block-digest"),
        "Payload-Digest": common_fields["source_payload_digest"],
    }
    envelope = json.dumps(
        _build_envelope(source, response, content, digests | digest_checks),
        ensure_ascii=False,
    )
    metadata = _build_derivative_row(
        common_fields, "metadata", envelope, {"Content-Type": "application/json"}
    )
    if content is None:
        return [metadata]
    headers = {
        "WARC-Concurrent-To": metadata["record_id"],
        "Content-Type": "text/plain; charset=utf-8",
    }
    return [
        metadata,
        _build_derivative_row(common_fields, "conversion", content.text, headers),
    ]


def _build_envelope(
    source: Message, response: Message, content: PageContent | None, digests: dict
) -> dict:
    html_metadata = content and {
        "Head": {"Title": content.title, "Metas": content.metas},
        "Links": content.links,
    }
    http_metadata = {
        "Status-Line": response.first_line,
        "Headers": response.headers,
        "Entity-Length": len(response.body),
    }
    return {
        "Envelope": {
            "Format": source.first_line,
            "WARC-Header-Metadata": source.headers,
            "Payload-Metadata": {
                **digests,
                "HTTP-Response-Metadata": {
                    **http_metadata,
                    "HTML-Metadata": html_metadata,
                },
            },
        }
    }


def _build_derivative_row(
    common_fields: dict, record_type: str, text: str, extra_headers: dict[str, str]
) -> dict:
    block = text.encode(errors="replace")
    block_digest = digest(block)
    uuid_name = " ".join([common_fields["refers_to"], record_type, block_digest])
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": common_fields["date"],
        "WARC-Target-URI": common_fields["target_uri"],
        "WARC-Refers-To": common_fields["refers_to"],
        "WARC-Block-Digest": block_digest,
        **extra_headers,
    }
    record = format_record(
        [(name, value) for name, value in headers.items() if value], block
    )
    return dict(
        common_fields,
        record_type=record_type,
        record_id=record_id,
        block_digest=block_digest,
        record=record,
    )
