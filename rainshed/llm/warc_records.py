"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

# Values defined by the standard.
_VERSION_LINE = b"WARC/1.1\r\n"
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# Extension header fields that link a record to its source row.
PAGE_ID = "X-Page-ID"
ORIGINAL_PAGE_ID = "X-Refers-To-Page-ID"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        fields, b"software: rainshed\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping[str, Any] | None,
    date: str,
) -> bytes:
    """Build a response record, or a headers-only revisit if the `original` page (`id`, `url`) stores the payload."""
    digest, uri = _digest(payload), _target_uri(url)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _RECORD_TERMINATOR
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
    }
    if not original:
        return _compress_record(fields, http_headers + payload)
    original_uri = _target_uri(original["url"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["id"], original_uri, digest, date),
        "WARC-Refers-To-Target-URI": original_uri,
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID: original["id"],
    }
    return _compress_record(fields | revisit_fields, http_headers)


def _compress_record(fields: Mapping[str, Any], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return zlib.compress(
        b"".join((_VERSION_LINE, header.encode(), b"\r\n", block, _RECORD_TERMINATOR)),
        wbits=31,
    )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records of a decompressed archive. Raises ValueError on a digest mismatch."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, not {version[:40]!r}")
        fields = dict(_read_header_fields(stream))
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
            or _digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _read_header_fields(stream: BinaryIO) -> Iterator[list[str]]:
    while line := stream.readline().rstrip():
        yield line.decode().split(": ", 1)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    http_headers, _, payload = block.partition(_RECORD_TERMINATOR)
    is_response = fields["WARC-Type"] == "response"
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:])
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID, ORIGINAL_PAGE_ID)
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length: ")[2])
        ),
        "payload_digest": digest.hex(),
        "payload": payload if is_response else None,
    }
