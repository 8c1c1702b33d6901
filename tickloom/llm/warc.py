"""WARC 1.1 records: conversion from ARC, serialization and parsing."""

from __future__ import annotations

import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from tickloom.llm.arc import ArcRecord

# Constants defined by the WARC standard.
VERSION = b"WARC/1.1"
HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BASE32 = string.ascii_uppercase + "234567"
_BASE32_PAIRS = [first + second for first in _BASE32 for second in _BASE32]
_BASE32_TO_DIGITS = str.maketrans(
    _BASE32, (string.digits + string.ascii_lowercase)[:32]
)
_SHA1_VALUE = re.compile("sha1:([A-Z2-7]{32})")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_UNKNOWN_VALUES = ("-", "0.0.0.0", "no-type")
# ARC version 2 fields that have no WARC equivalent.
_EXTENSION_HEADERS = {
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}


@dataclass(frozen=True)
class WarcRecord:
    headers: dict[str, str]
    block: bytes

    @classmethod
    def from_arc(cls, record: ArcRecord, archive_name: str) -> WarcRecord:
        """Convert a record from the ARC file ``archive_name`` to a WARC record.

        A file description maps to ``warcinfo``, a capture with an HTTP or DNS response to ``response``, and anything
        else to ``resource``. The id is derived from the record, so repeated conversions produce identical bytes.
        """
        fields, content = record.fields, record.content
        is_http = content.startswith(b"HTTP/")
        is_response = is_http or fields["url"].startswith("dns:")
        record_key = f"{archive_name} {record.offset} {fields['url']} {fields['date']}"
        headers = {
            "WARC-Type": (
                "warcinfo"
                if record.describes_file
                else "response" if is_response else "resource"
            ),
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
            "WARC-Date": record.captured_at.isoformat().replace("+00:00", "Z"),
            "Content-Type": HTTP_RESPONSE if is_http else fields["content_type"],
        }
        if not record.describes_file:
            headers["WARC-Target-URI"] = _INVALID_URI_CHARS.sub(
                lambda match: quote(match[0]), fields["url"]
            )
            headers["WARC-IP-Address"] = fields["ip"]
            headers["WARC-Payload-Digest"] = digest(cls(headers, content).payload)
            headers |= {
                header: fields[name]
                for name, header in _EXTENSION_HEADERS.items()
                if name in fields
            }
        if record.truncated:
            headers["WARC-Truncated"] = "unspecified"
        return cls(
            {
                name: value
                for name, value in headers.items()
                if value not in _UNKNOWN_VALUES
            },
            content,
        )

    @property
    def http_head(self) -> bytes:
        """The HTTP status line and headers, including the trailing blank line. Empty for a non-HTTP block."""
        if not self.headers.get("Content-Type", "").startswith("application/http"):
            return b""
        separator = _END_OF_HEADERS.search(self.block)
        return self.block[: separator.end()] if separator else self.block

    @property
    def payload(self) -> bytes:
        return self.block[len(self.http_head) :]

    def revisiting(self, record_id: str, target_uri: str, date: str) -> WarcRecord:
        """Return a ``revisit`` record that omits the payload and references the original by id, URI and date."""
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": target_uri,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(
            self.headers
            | {name: value for name, value in revisit_headers.items() if value},
            self.http_head,
        )

    def to_bytes(self) -> bytes:
        headers = self.headers | {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": str(len(self.block)),
        }
        lines = [
            VERSION,
            *(f"{name}: {value}".encode() for name, value in headers.items()),
        ]
        return b"\r\n".join([*lines, b"", self.block, b"", b""])


def digest(data: bytes) -> str:
    """Return the SHA-1 as a header value. Encoding via an integer is several times faster than ``base64.b32encode``."""
    digest_int = int.from_bytes(hashlib.sha1(data).digest())
    return "sha1:" + "".join(
        [_BASE32_PAIRS[digest_int >> shift & 1023] for shift in range(150, -1, -10)]
    )


def hex_digest(header_value: str | None) -> str | None:
    """Convert a base32 SHA-1 header value to unprefixed hex. Returns None for a missing value or another algorithm."""
    match = _SHA1_VALUE.fullmatch(header_value or "")
    return f"{int(match[1].translate(_BASE32_TO_DIGITS), 32):040x}" if match else None


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Parse an uncompressed stream. Raises ValueError if a record is malformed, truncated or fails its digest check."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name] = value.strip(" \t")
        length = int(headers.get("Content-Length", ""))
        block = stream.read(length)
        expected_digest = hex_digest(headers.get("WARC-Block-Digest"))
        if len(block) < length or expected_digest not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ValueError(
                f"the block of record {headers.get('WARC-Record-ID')} is damaged"
            )
        yield WarcRecord(headers, block)
