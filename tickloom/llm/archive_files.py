"""Streaming archive I/O inside Spark tasks, on any file system that pyarrow supports."""

from __future__ import annotations

import io
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 16
_DECOMPRESS_CHUNK_BYTES = 1 << 14


def _resolve_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to a file system and path. Spark's qualified paths are URI-like but not percent-encoded."""
    return FileSystem.from_uri(quote(location, safe="/:@"))


def _decompress_members(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress concatenated gzip members. With one member per record, this is much faster than ``gzip.open``."""
    decompressor = None
    while data := stream.read(_DECOMPRESS_CHUNK_BYTES):
        while data:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WINDOW_BITS)
            yield decompressor.decompress(data)
            data = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise zlib.error("the last member is cut off")


class _TolerantGzipStream(io.RawIOBase):
    """A gzip decompression stream that treats truncated or corrupt input as EOF and sets ``damaged``."""

    def __init__(self, stream: BinaryIO):
        self._pieces = filter(None, _decompress_members(stream))
        self._unread = memoryview(b"")
        self.damaged = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            chunk = self._unread or memoryview(next(self._pieces, b""))
        except zlib.error:
            self.damaged = True
            return 0
        size = min(len(chunk), len(buffer))
        buffer[:size], self._unread = chunk[:size], chunk[size:]
        return size


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped file as a stream of uncompressed bytes."""
    fs, path = _resolve_path(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        is_gzipped = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        yield (
            io.BufferedReader(_TolerantGzipStream(stream), _BUFFER_BYTES)
            if is_gzipped
            else stream
        )


def ended_early(stream: BinaryIO) -> bool:
    """Return whether a stream from ``open_archive`` has encountered truncated or corrupt gzip data."""
    return getattr(stream.raw, "damaged", False)


def write_archive(
    output_dir: str, name: str, records: Iterable[bytes], compression_level: int
) -> None:
    """Write each record as a separate gzip member, so that readers can seek to any record.

    Data goes to a temporary file that is renamed on completion, so failed or duplicate task attempts never
    publish a partial archive.
    """
    fs, path = _resolve_path(output_dir)
    target_path = posixpath.join(path, name)
    fs.create_dir(posixpath.dirname(target_path))
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f".{uuid.uuid4().hex}.open"
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            stream.write(zlib.compress(record, compression_level, _GZIP_WINDOW_BITS))
    fs.move(temp_path, target_path)
