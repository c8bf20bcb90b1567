"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A file starts with a ``filedesc://`` record whose content declares the version. Each record consists of a header line
followed by its content. The header fields depend on the version and end with the content length in bytes. Files may be
concatenated, and may be gzipped as a whole or per record.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

# Header fields by ARC version.
HEADER_FIELDS = {
    1: ("url", "address", "date", "content_type", "length"),
    2: (
        "url",
        "address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file_name",
        "length",
    ),
}
# Old crawlers left spaces in URLs and content types, so those fields are delimited by the adjacent fields.
FIELD_PATTERNS = {
    "url": ".*?",
    "date": r"\d{8,17}",
    "content_type": ".*?",
    "length": r"\d+",
}
HEADER_PATTERNS = {
    version: re.compile(
        " ".join(f"(?P<{name}>{FIELD_PATTERNS.get(name, '[^ ]*')})" for name in names)
    )
    for version, names in HEADER_FIELDS.items()
}
HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
# Spark's size limit for a single value.
MAX_RECORD_BYTES = (1 << 31) - 1


class Capture(NamedTuple):
    """An ARC record at ``offset`` in the uncompressed file. ``head`` holds its HTTP status line and headers, if any."""

    offset: int
    url: str
    address: str
    date: str
    content_type: str
    head: bytes
    payload: bytes


def read_captures(file_name: str, content: bytes) -> Iterator[Capture]:
    """Yield all records, including version blocks. Corrupt input raises ``ValueError`` with the byte offset."""
    stream = open_archive(content)
    try:
        yield from _parse_captures(file_name, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(
            f"{file_name} cannot be unpacked beyond byte {stream.tell()}: {error}"
        ) from error


def open_archive(content: bytes) -> BinaryIO:
    """Open an archive as a byte stream, decompressing it if gzipped."""
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into head and payload. Non-HTTP content is returned entirely as payload."""
    separator = HTTP_HEADER_END.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_captures(file_name: str, stream: BinaryIO) -> Iterator[Capture]:
    header_pattern = None
    while line := stream.readline():
        if line.isspace():
            continue
        offset = stream.tell() - len(line)
        header = line.decode(errors="backslashreplace").rstrip()
        declared_length = header.rpartition(" ")[2]
        block = (
            stream.read(min(int(declared_length), MAX_RECORD_BYTES))
            if declared_length.isdecimal()
            else b""
        )
        if header.startswith("filedesc://"):
            header_pattern = HEADER_PATTERNS.get(
                int(block[:1]) if block[:1].isdigit() else None
            )
        fields = header_pattern and header_pattern.fullmatch(header)
        if not fields:
            raise ValueError(
                f"{file_name} has no ARC header line of a known version at byte {offset}"
            )
        if len(block) < int(declared_length):
            raise ValueError(f"{file_name} ends within the record at byte {offset}")
        metadata = (
            fields["url"],
            fields["address"],
            _to_iso_timestamp(fields["date"]),
            fields["content_type"],
        )
        yield Capture(offset, *metadata, *split_http(block))


def _to_iso_timestamp(date: str) -> str:
    """Convert an ARC YYYYMMDDhhmmss date to ISO 8601. Some crawlers wrote fewer or more digits."""
    date = date.ljust(14, "0")
    return (
        f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
    )
