"""Executor-side reader for a single WARC file, either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs

END_OF_RECORD = b"\r\n\r\n"
GZIP_FORMAT = 16 + zlib.MAX_WBITS

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_VERSION_BYTES = len(_VERSION_LINES[0])
_FIELDS = re.compile(rb"(?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)*+")
_LENGTH_FIELD = re.compile(rb"^content-length:", re.IGNORECASE | re.MULTILINE)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_READ_AHEAD_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 13


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    scheme, rest = re.match(
        r"(?:([a-z][a-z0-9]+):(?=/))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), re.sub("^/+", "/", rest)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class ArchiveReader:
    """Random-access WARC reader with a read-ahead buffer, so adjacent records are fetched in one request."""

    def __init__(self, path: str):
        file_system, fs_path = resolve_path(path)
        self._file = file_system.open_input_file(fs_path)
        self._size = self._file.size()
        self._compressed = path.endswith(".gz")
        self._held_from, self._held = 0, b""

    def close(self) -> None:
        self._file.close()

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield (offset, next offset) for each complete candidate record starting in the range.

        Candidates may include false positives embedded in payloads.
        """
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        matches = re.finditer(
            re.escape(magic), self._read(start, stop - start + len(magic) - 1)
        )
        offsets = [start + match.start() for match in matches]
        successors = (
            map(self._member_end, offsets)
            if self._compressed
            else self._record_ends(offsets)
        )
        return (
            (offset, successor)
            for offset, successor in zip(offsets, successors)
            if successor
        )

    def records(
        self, offset: int, length: int
    ) -> Iterator[tuple[dict[str, str], bytes]]:
        """Yield the headers, keyed by lowercase name, and the content block of each record in a verified range."""
        data = self._read(offset, length)
        data = zlib.decompress(data, GZIP_FORMAT) if self._compressed else data
        pos = 0
        while pos < len(data):
            header = data.startswith(_VERSION_LINES, pos) and _FIELDS.match(
                data, pos + _VERSION_BYTES
            )
            if not header or not (parsed := _parse_header(header)):
                raise ValueError(
                    f"the gzip member at offset {offset} holds a broken record"
                )
            fields, block_start, block_end = parsed
            yield fields, data[block_start:block_end]
            pos = block_end + len(END_OF_RECORD)

    def _record_ends(self, offsets: list[int]) -> Iterator[int | None]:
        """Yield the end of the record at each of the sorted offsets, or None if no valid record starts there.

        Headers may be any length. Candidates that start in the same run of header lines share its end and its last
        Content-Length field, so each run is scanned once regardless of how many candidates it contains.
        """
        header_end, length_field_offset, end = 0, -1, None
        for offset in offsets:
            is_start = self._read(offset, _VERSION_BYTES) in _VERSION_LINES
            if is_start and offset >= header_end:
                length_field_offset, header_end = self._scan_fields(
                    offset + _VERSION_BYTES
                )
                end = (
                    self._record_end(length_field_offset, header_end)
                    if offset < length_field_offset
                    else None
                )
            yield end if is_start and offset < length_field_offset else None

    def _scan_fields(self, offset: int) -> tuple[int, int]:
        """Scan from ``offset`` and return the offsets of the last Content-Length field (or -1) and the header end."""
        length_field_offset, read_size = -1, _CHUNK_BYTES
        while True:
            data = self._read(offset, read_size)
            matched_bytes = _FIELDS.match(data).end()
            for field in _LENGTH_FIELD.finditer(data, 0, matched_bytes):
                length_field_offset = offset + field.start()
            offset += matched_bytes
            # The header is complete once a full line follows its last field.
            if data.find(b"\n", matched_bytes) >= 0 or len(data) < read_size:
                return length_field_offset, offset
            read_size = _CHUNK_BYTES if matched_bytes else read_size * 8

    def _record_end(self, length_field_offset: int, header_end: int) -> int | None:
        if not (
            parsed := _parse_header(
                _FIELDS.match(
                    self._read(
                        length_field_offset, header_end + 2 - length_field_offset
                    )
                )
            )
        ):
            return None
        end = length_field_offset + parsed[2]
        return (
            end + len(END_OF_RECORD)
            if self._read(end, len(END_OF_RECORD)) == END_OF_RECORD
            else None
        )

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_FORMAT)
        prefix = b""
        try:
            while not decompressor.eof and (chunk := self._read(offset, _CHUNK_BYTES)):
                offset += len(chunk)
                prefix = (prefix + decompressor.decompress(chunk))[: len(_PLAIN_MAGIC)]
        except zlib.error:
            return None
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and prefix == _PLAIN_MAGIC
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if not self._held_from <= offset <= self._held_from + len(self._held) - length:
            self._held_from, self._held = offset, self._file.read_at(
                length + _READ_AHEAD_BYTES, offset
            )
        return self._held[offset - self._held_from : offset - self._held_from + length]


def _parse_header(header: re.Match[bytes]) -> tuple[dict[str, str], int, int] | None:
    """Return (fields, block start, block end), or None if the blank line or a valid Content-Length is missing."""
    lines = _FOLDED_LINE.sub(" ", header[0].decode(errors="replace")).split("\r\n")[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if not header.string.startswith(b"\r\n", header.end()) or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        return None
    return fields, header.end() + 2, header.end() + 2 + int(length)
