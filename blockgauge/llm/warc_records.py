"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Characters allowed in a URI in addition to letters, digits and ``-._~``.
URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"

HEADER_TERMINATOR = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    page: dict, payload: bytes, date: str, response: dict | None
) -> bytes:
    """Serialize a page (``page_id``, ``url``) as a response record, or as a revisit if ``response`` is given."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if response else payload
    )
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if response:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(response, digest, date),
            "WARC-Refers-To-Target-URI": _get_target_uri(response),
            "WARC-Refers-To-Date": date,
        }
    return _format_headers("WARC/1.1", fields) + block + HEADER_TERMINATOR


def parse_record(record: bytes) -> dict:
    """Parse a record's metadata and payload. Raises on truncation or a payload digest mismatch."""
    header, _, body = record.partition(HEADER_TERMINATOR)
    version, *lines = header.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    length = int(fields.get("content-length", -1))
    if (
        not version.startswith("WARC/")
        or length < 0
        or body[length:] != HEADER_TERMINATOR
    ):
        raise ValueError("not one whole WARC record")
    payload = body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(HEADER_TERMINATOR)[2]
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    is_revisit = fields.get("warc-type") == "revisit"
    digest = expected_digest if is_revisit else payload_digest(payload)
    if (
        algorithm == "sha1"
        and len(expected_digest) == len(digest)
        and expected_digest.upper() != digest.upper()
    ):
        raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "digest": digest,
        "refers_to": fields.get("warc-refers-to"),
        "payload": None if is_revisit else payload,
    }


def compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=3, mtime=0)


def iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each member in a chunked gzip stream."""
    decompressor = zlib.decompressobj(31)
    length = 0
    parts = []
    for chunk in chunks:
        while chunk:
            parts.append(decompressor.decompress(chunk))
            length = length + len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield length, b"".join(parts)
                decompressor = zlib.decompressobj(31)
                length = 0
                parts = []
    if length:
        raise ValueError("the archive ends inside a record")


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + HEADER_TERMINATOR


def _get_target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=URI_SAFE_CHARS)


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {_get_target_uri(page)} {digest} {date}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
