"""Byte-level WARC reading: locate candidate record offsets and parse records."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_LINE_FOLDING = re.compile(r"\r\n[ \t]+")
_READ_AHEAD = 2**16
_INFLATE_CHUNK_BYTES = 2**13


class Record(NamedTuple):
    """A WARC record's header fields (with lowercase names) and content block."""

    fields: dict[str, str]
    block: bytes


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI (local, HDFS, S3, GCS or Azure)."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


class Span:
    """A byte range of an archive, fetched in one request and extended if a record overruns it."""

    def __init__(self, source: pa.NativeFile, start: int, end: int) -> None:
        self._source = source
        self._start = start
        self._end = end
        self._file_size = source.size()
        self._compressed = source.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._data = bytearray()
        self._reach(end + len(_PLAIN_MAGIC))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record that starts in the span."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        pos = -1
        limit = self._end - self._start + len(magic) - 1
        while (pos := self._data.find(magic, pos + 1, limit)) >= 0:
            offset = self._start + pos
            next_offset = (
                self._inflate(offset, None)
                if self._compressed
                else self._plain_end(offset)
            )
            if next_offset is not None:
                yield offset, next_offset

    def records(self) -> Iterator[tuple[int, int, Record]]:
        """Yield ``(offset, stored_length, record)``. The span must align with record boundaries."""
        offset = self._start
        while offset < self._end:
            if self._compressed:
                content = bytearray()
                end = self._inflate(offset, content)
            else:
                end = self._plain_end(offset)
                content = self._data[offset - self._start : end - self._start]
            for record in _parse_records(content):
                yield offset, end - offset, record
            offset = end

    def _reach(self, offset: int) -> bool:
        """Extend the buffer to cover ``offset`` and return whether any new bytes were read."""
        buffer_end = self._start + len(self._data)
        bytes_to_read = min(offset + _READ_AHEAD, self._file_size) - buffer_end
        if offset <= buffer_end or bytes_to_read <= 0:
            return False
        self._data += self._source.read_at(bytes_to_read, buffer_end)
        return True

    def _plain_end(self, offset: int) -> int | None:
        pos = offset - self._start
        header_match = _HEADER_LINES.match(self._data, pos)
        while self._data.find(b"\n", header_match.end() if header_match else pos) < 0:
            if not self._reach(self._start + 2 * len(self._data)):
                return None
            header_match = _HEADER_LINES.match(self._data, pos)
        if not (block := _find_content_block(self._data, header_match)):
            return None
        end = self._start + block.stop + len(BLANK_LINE)
        return end if end <= self._file_size else None

    def _inflate(self, offset: int, content: bytearray | None) -> int | None:
        """Decompress a gzip member and return its end offset, or None if corrupt or not a record.

        The decompressed bytes are appended to ``content``, if given.
        """
        decompressor = zlib.decompressobj(wbits=31)
        prefix = b""
        while not decompressor.eof:
            self._reach(offset + _INFLATE_CHUNK_BYTES)
            chunk = self._data[
                offset - self._start : offset - self._start + _INFLATE_CHUNK_BYTES
            ]
            offset += len(chunk)
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            prefix += decompressed[: len(_PLAIN_MAGIC) - len(prefix)]
            if not chunk or not _PLAIN_MAGIC.startswith(prefix):
                return None
            if content is not None:
                content += decompressed
        return offset - len(decompressor.unused_data)


def _find_content_block(data: bytearray, header_match: re.Match | None) -> slice | None:
    """Return the content block's slice, or None if the header is malformed or has no length."""
    if not header_match or not data.startswith(b"\r\n", header_match.end()):
        return None
    length = _CONTENT_LENGTH.search(data, *header_match.span())
    return (
        slice(header_match.end() + 2, header_match.end() + 2 + int(length[1]))
        if length
        else None
    )


def _parse_records(content: bytearray) -> Iterator[Record]:
    pos = 0
    while pos < len(content):
        header_match = _HEADER_LINES.match(content, pos)
        block = _find_content_block(content, header_match)
        if not block or not content.startswith(BLANK_LINE, block.stop):
            raise ValueError("a record does not end where its Content-Length says")
        header = _LINE_FOLDING.sub(" ", header_match[0].decode(errors="replace"))
        pairs = (line.partition(":") for line in header.split("\r\n")[1:-1])
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        yield Record(fields, bytes(content[block]))
        pos = block.stop + len(BLANK_LINE)
