"""Parse, read and write WARC 1.1 (ISO 28500) records, stored one per row in a binary column."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from tillhouse.llm.batches import SLICE_SIZE, prepare_workers
from tillhouse.llm.columns import named

_GZIP_MAGIC = b"\x1f\x8b"
_DECOMPRESSION_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class MalformedRecord(ValueError):
    """Raised when bytes cannot be parsed as the expected record or message."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Split a message at the first blank line. Headers are decoded as UTF-8 (Latin-1 fallback) and unfolded."""
        header_bytes, *body = _BLANK_LINE.split(data, maxsplit=1)
        try:
            header_text = header_bytes.decode()
        except UnicodeDecodeError:
            header_text = header_bytes.decode("latin-1")
        first_line, *lines = _HEADER_CONTINUATION.sub(" ", header_text).split("\n")
        fields = (line.partition(":") for line in lines if ":" in line)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, _, value in fields],
            b"".join(body),
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, truncating the body to its ``Content-Length``."""
    record = Message.parse(data)
    length = _block_length(record)
    if len(record.body) < length:
        raise MalformedRecord("the record is shorter than its Content-Length")
    return Message(record.first_line, record.headers, record.body[:length])


def format_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """Serialize a WARC record, adding the ``Content-Length`` header."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Verify data against a hex or base32 digest. Return None if the digest is missing or its algorithm is unknown."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file``, zero-based ``position`` and ``record``.

    A task loads a whole compressed file, so files must be under 2 GB, as WARC files usually are. A truncated
    or malformed file ends with a null ``record``; the preceding records are kept.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, position long, record binary")


def write_records(
    df: DataFrame, output_dir: str, record_column: str = "record"
) -> None:
    """Write the non-null records to gzipped WARC files in a new directory, one file per task."""
    record = named(record_column)
    # Spark's text writer passes bytes through unchanged and restores the trailing CRLF stripped here.
    trimmed_record = substring(record, 1, F.length(record) - 2).cast("string")
    df.where(record.isNotNull()).select(trimmed_record).write.text(
        output_dir, compression="gzip", lineSep="\r\n"
    )


def _block_length(record: Message) -> int:
    length = record.by_name().get("content-length", "")
    if not record.first_line.startswith("WARC/") or not re.fullmatch(
        r"[0-9]{1,10}", length
    ):
        raise MalformedRecord("not a WARC record")
    return int(length)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "position": pa.int64(), "record": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for position, record in enumerate(_split_file(content.as_py())):
                rows.append({"file": path, "position": position, "record": record})
                buffered_bytes += len(record or b"")
                if buffered_bytes > SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _split_file(content: bytes) -> Iterator[bytes | None]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    try:
        while header_bytes := _read_header_bytes(stream):
            length = _block_length(Message.parse(header_bytes))
            block = stream.read(length)
            yield header_bytes + block + b"\r\n\r\n" if len(block) == length else None
    except (MalformedRecord, *_DECOMPRESSION_ERRORS):
        yield None


def _read_header_bytes(stream: BinaryIO) -> bytes:
    lines = []
    for line in stream:
        if line.strip():
            lines.append(line)
        elif lines:
            return b"".join([*lines, line])
    return b"".join(lines)
