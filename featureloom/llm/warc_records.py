"""WARC record (ISO 28500) parsing and serialization, and file system access for tasks."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# The wbits value that makes zlib read and write the gzip format.
GZIP_WBITS = 16 + zlib.MAX_WBITS

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated WARC record."""


@dataclass(frozen=True)
class Header:
    """A WARC record header: its raw bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]

    @classmethod
    def read(cls, stream: BinaryIO) -> Header | None:
        """Read the next header from the stream, or return ``None`` at EOF."""
        while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
            pass
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record but found {line[:40]!r}")
        lines, fields, name = [line], {}, ""
        while (line := stream.readline()) and not line.isspace():
            lines.append(line)
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] = f"{fields[name]} {text.strip()}".strip()
            else:
                name, _, value = text.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        if not line or not re.fullmatch("[0-9]+", fields.get("content-length", "")):
            raise CorruptArchiveError("a header is cut off or has no length")
        return cls(b"".join([*lines, line]), fields)

    def block(self, stream: BinaryIO) -> Iterator[bytes]:
        """Yield the record's content block in chunks."""
        remaining_bytes = int(self.fields["content-length"])
        while remaining_bytes:
            chunk = stream.read(min(remaining_bytes, _CHUNK_BYTES))
            if not chunk:
                raise CorruptArchiveError("a record is cut off")
            remaining_bytes -= len(chunk)
            yield chunk

    def as_member(self, stream: BinaryIO, level: int) -> bytes:
        """Compress the full record into a single gzip member."""
        compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
        chunks = [
            compressor.compress(self.raw),
            *map(compressor.compress, self.block(stream)),
        ]
        return b"".join(
            [*chunks, compressor.compress(2 * _LINE_END), compressor.flush()]
        )


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null header fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return b"".join([header, 2 * _LINE_END, block, 2 * _LINE_END])


def escape_header_url(url: str | None) -> str | None:
    """Percent-encode whitespace and control characters in a URL."""
    return url and re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(/.*)", uri, re.S
    ).groups()
    scheme = {None: "file", "s3a": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")
