"""Executor-side writing and random-access reading of a single WARC file, uncompressed or gzipped per record."""

import io
import re
import zlib
from collections.abc import Iterable
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"

_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC_PATTERN = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_MAX_HEADER_LINES = 256
_BUFFER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4


def write_records(path: str, records: Iterable[bytes], compress: bool) -> None:
    """Write serialized records (header and block) to a file. Compression is per record to keep the file splittable."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in records:
            terminated_record = record + RECORD_END
            stream.write(
                zlib.compress(terminated_record, _GZIP_LEVEL, _GZIP_WBITS)
                if compress
                else terminated_record
            )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe=":/@"))


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


class Archive:
    """Random-access reader for a WARC file, given its Hadoop path on any filesystem that PyArrow supports."""

    def __init__(self, path: str):
        filesystem, fs_path = _resolve_filesystem(path)
        raw_file = filesystem.open_input_file(fs_path)
        self.size = raw_file.size()
        self._magic = (
            _GZIP_MAGIC_PATTERN
            if _GZIP_MAGIC_PATTERN.match(raw_file.read(_MAGIC_BYTES))
            else _VERSION_LINE_PATTERN
        )
        self._stream = io.BufferedReader(raw_file, _BUFFER_BYTES)

    def __enter__(self) -> "Archive":
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return the offsets in ``[start, end)`` where the magic bytes indicate a possible record start."""
        offsets = []
        for chunk_start in range(start, min(end, self.size), _BUFFER_BYTES):
            chunk_length = min(end - chunk_start, _BUFFER_BYTES)
            self._stream.seek(chunk_start)
            matches = self._magic.finditer(
                self._stream.read(chunk_length + _MAGIC_BYTES)
            )
            offsets += [
                chunk_start + match.start()
                for match in matches
                if match.start() < chunk_length
            ]
        return offsets

    def record_at(self, offset: int, skip_block: bool = False) -> WarcRecord | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        self._stream.seek(offset)
        try:
            return (
                self._inflate_record()
                if self._magic is _GZIP_MAGIC_PATTERN
                else self._plain_record(skip_block)
            )
        except zlib.error:
            return None

    def _plain_record(self, skip_block: bool) -> WarcRecord | None:
        if not (fields := _read_header(self._stream)):
            return None
        block_end = self._stream.tell() + int(fields["content-length"])
        if block_end > self.size:
            return None
        block = b"" if skip_block else self._stream.read(int(fields["content-length"]))
        self._stream.seek(block_end)
        return (
            WarcRecord(fields, block, self._stream.tell())
            if self._stream.read(len(RECORD_END)) == RECORD_END
            else None
        )

    def _inflate_record(self) -> WarcRecord | None:
        member = _GzipMember(self._stream)
        reader = io.BufferedReader(member)
        if not (fields := _read_header(reader)):
            return None
        content_length = int(fields["content-length"])
        buffer = bytearray()
        while len(buffer) <= content_length + len(RECORD_END) and (
            chunk := reader.read1()
        ):
            buffer += chunk
        if buffer[content_length:] != RECORD_END or not member.inflater.eof:
            return None
        return WarcRecord(
            fields,
            bytes(buffer[:content_length]),
            self._stream.tell() - len(member.inflater.unused_data),
        )


class _GzipMember(io.RawIOBase):
    """Raw stream that decompresses the single gzip member at the underlying stream's current position."""

    def __init__(self, stream: BinaryIO):
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self._stream.read(
                io.DEFAULT_BUFFER_SIZE
            )
            if (
                decompressed := self.inflater.decompress(compressed, len(buffer))
            ) or not compressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the WARC header fields. Return None if the header is malformed or lacks a valid Content-Length."""
    if not _VERSION_LINE_PATTERN.fullmatch(stream.readline(_MAGIC_BYTES)):
        return None
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline().decode(errors="replace")
        if line == "\r\n":
            return (
                fields
                if re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
                else None
            )
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.lower()] = value.strip()
        else:
            break
    return None
