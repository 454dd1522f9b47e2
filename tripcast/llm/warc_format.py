"""Serialise WARC records and scan possibly corrupt files for them."""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

CHUNK_BYTES = 1 << 13
MAX_HEADER_BYTES = 1 << 16
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID:[ \t]*(\S+)", re.IGNORECASE)
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d{1,18})", re.IGNORECASE)


class Extent(NamedTuple):
    """A stored byte range and its SHA-256: a record, or unreadable data if ``record_id`` is None."""

    offset: int
    length: int
    record_id: str | None
    digest: bytes


def build_resource_record(
    name: str, url: str, html: str, date: str
) -> tuple[str, bytes]:
    """Return a page's record ID (derived from its name, URL and content) and its gzipped record."""
    block = html.encode()
    digest = hashlib.sha256(block).hexdigest()
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {url} {digest}').urn}>"
    header = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;="),
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    ]
    record = "\r\n".join(header).encode() + BLANK_LINE + block + BLANK_LINE
    return record_id, gzip.compress(record, compresslevel=3, mtime=0)


def _parse_header(prefix: bytes) -> tuple[str, int] | None:
    """Parse a record's ID and total uncompressed length from its leading bytes, or return None."""
    header, blank_line, _ = prefix.partition(BLANK_LINE)
    record_id = _RECORD_ID.search(header)
    content_length = _CONTENT_LENGTH.search(header)
    if not (
        header.startswith(WARC_MAGIC) and blank_line and record_id and content_length
    ):
        return None
    length = len(header) + int(content_length[1]) + 2 * len(BLANK_LINE)
    return record_id[1].decode(errors="replace"), length


class ArchiveReader:
    """Chunked reader for WARC files that are uncompressed or have one gzip member per record."""

    def __init__(self, file: BinaryIO, compressed: bool):
        self.file, self.size = file, file.seek(0, 2)
        self.magic = GZIP_MAGIC if compressed else WARC_MAGIC
        self.record_at = self._gzip_record if compressed else self._plain_record

    def extents(self) -> Iterator[Extent]:
        """Yield extents covering the whole file in order, resuming at the next record after corruption."""
        offset = 0
        while offset < self.size:
            record_id, length = self.record_at(offset) or (
                None,
                self._next_record(offset) - offset,
            )
            digest = hashlib.sha256()
            for chunk in self._chunks(offset, offset + length):
                digest.update(chunk)
            yield Extent(offset, length, record_id, digest.digest())
            offset += length

    def _read(self, offset: int, length: int) -> bytes:
        self.file.seek(min(offset, self.size))
        return self.file.read(length)

    def _chunks(self, start: int, stop: int) -> Iterator[bytes]:
        for offset in range(start, stop, CHUNK_BYTES):
            yield self._read(offset, min(CHUNK_BYTES, stop - offset))

    def _plain_record(self, offset: int) -> tuple[str, int] | None:
        record = _parse_header(self._read(offset, MAX_HEADER_BYTES))
        if record and self._read(offset + record[1] - len(BLANK_LINE), 4) == BLANK_LINE:
            return record
        return None

    def _gzip_record(self, offset: int) -> tuple[str, int] | None:
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        prefix, bytes_read, bytes_decompressed = b"", 0, 0
        for chunk in self._chunks(offset, self.size):
            try:
                data = decompressor.decompress(chunk)
            except zlib.error:
                return None
            prefix += data[: MAX_HEADER_BYTES - len(prefix)]
            bytes_read = bytes_read + len(chunk)
            bytes_decompressed = bytes_decompressed + len(data)
            if decompressor.eof:
                record = _parse_header(prefix)
                is_valid = record and record[1] == bytes_decompressed
                return (
                    (record[0], bytes_read - len(decompressor.unused_data))
                    if is_valid
                    else None
                )
        return None

    def _next_record(self, after_offset: int) -> int:
        for offset in range(after_offset + 1, self.size, CHUNK_BYTES):
            window = self._read(offset, CHUNK_BYTES + len(self.magic) - 1)
            for match in re.finditer(re.escape(self.magic), window):
                if self.record_at(offset + match.start()):
                    return offset + match.start()
        return self.size
