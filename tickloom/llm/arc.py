"""Reader for the legacy ARC web archive format, versions 1 and 2."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header line fields by format version.
HEADER_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "result_code",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
DESCRIPTION_SCHEME = "filedesc:"

_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 24
# Old crawlers left spaces in URLs and content types, so the date field anchors the match.
_FIELD_PATTERNS = {
    "url": r"\S.*?",
    "date": r"\d{12}|\d{14}",
    "content_type": ".+?",
    "length": r"\d{1,18}",
}
_HEADER_LINES = {
    version: re.compile(
        " ".join(f"(?P<{name}>{_FIELD_PATTERNS.get(name, '[^ ]+')})" for name in names),
        re.ASCII,
    )
    for version, names in HEADER_FIELDS.items()
}


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    version: int
    fields: dict[str, str]
    captured_at: datetime
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.fields["url"].startswith(DESCRIPTION_SCHEME)

    @property
    def truncated(self) -> bool:
        return len(self.content) < int(self.fields["length"])


class ArcReader:
    """Iterates over the records in an uncompressed ARC stream.

    Content is read by its declared length, so it may contain arbitrary bytes. Each ``filedesc`` record sets the version
    of subsequent headers; before the first one, either version is accepted. Invalid header lines are skipped and
    counted in ``skipped_bytes``. A truncated final record is yielded with its partial content.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        all_versions = sorted(HEADER_FIELDS, reverse=True)
        versions, offset = all_versions, 0
        while line := self._stream.readline(_MAX_HEADER_BYTES):
            text = line.decode(errors="replace").rstrip("\r\n")
            header = _parse_header(
                text, all_versions if text.startswith(DESCRIPTION_SCHEME) else versions
            )
            if header:
                version, fields, captured_at = header
                record = ArcRecord(
                    offset,
                    version,
                    fields,
                    captured_at,
                    self._read(int(fields["length"])),
                )
                if record.describes_file:
                    declared_versions = [
                        v for v in all_versions if record.content.startswith(b"%d " % v)
                    ]
                    versions = declared_versions or [version]
                yield record
                offset += len(record.content)
            elif text:
                self.skipped_bytes += len(line)
            offset += len(line)

    def _read(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _parse_header(
    line: str, versions: list[int]
) -> tuple[int, dict[str, str], datetime] | None:
    for version in versions:
        if match := _HEADER_LINES[version].fullmatch(line):
            date = match["date"]
            try:
                return (
                    version,
                    match.groupdict(),
                    datetime.fromisoformat(f"{date[:8]}T{date[8:]}Z"),
                )
            except ValueError:
                return None
    return None
