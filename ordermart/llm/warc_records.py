"""Format and parse individual WARC 1.1 HTTP response records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, and the raw payload after any HTTP header."""

    fields: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record as its own gzip member so it can be read independently. Null fields are omitted."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WINDOW)
    return (
        compressor.compress(b"".join([header, _BLANK_LINE, block, _BLANK_LINE]))
        + compressor.flush()
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse a single, optionally gzipped record. Raise an error if it is invalid or truncated."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, _GZIP_WINDOW)
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or not 0 <= int(
        fields.get("content-length", -1)
    ) <= len(body):
        raise ValueError("The indexed range does not hold a whole WARC record.")
    block = body[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    return WarcRecord(fields, block.partition(_BLANK_LINE)[2] if is_http else block)


def http_header(content_length: int) -> bytes:
    """Build the header of an HTTP 200 response with an HTML payload."""
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {content_length}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def payload_digest(payload: bytes) -> str:
    """Return the payload's Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_index_line(url: str, date: str, entry: Mapping[str, object]) -> str:
    """Format a CDXJ line: a SURT key (reversed host name, then path), a digits-only timestamp and the JSON entry."""
    host, path = re.fullmatch(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)/?([^#]*).*", url.lower()
    ).groups()
    surt_key = f"{','.join(reversed(host.split('.')))})/{path}"
    return (
        f"{surt_key} {re.sub('[^0-9]', '', date)} {json.dumps({'url': url, **entry})}\n"
    )


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse a CDXJ line into its record's file name, offset and length."""
    entry = json.loads(line.split(b" ", 2)[2])
    return entry["filename"], int(entry["offset"]), int(entry["length"])
