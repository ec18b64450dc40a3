"""Read and write WARC 1.1 records, one per gzip member to allow random access by offset."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_SIZE = 2**14


class Record(NamedTuple):
    """A WARC record's byte range, header fields (keyed by lowercase name) and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by WARC files and their indexes."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip a record, omitting fields that are None and adding Content-Length."""
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    lines = [f"{name}: {value}" for name, value in non_null_fields.items()]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compression_level, mtime=0
    )


def read_records(archive: bytes | memoryview) -> Iterator[Record]:
    """Yield each record in an archive. Raise ValueError if the archive is corrupt."""
    offset = 0
    while offset < len(archive):
        content, end_offset = _inflate(archive, offset)
        if content:
            header, _, body = content.partition(_BLANK_LINE)
            version, *lines = header.decode(errors="replace").split("\r\n")
            pairs = (line.partition(":") for line in lines)
            fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
            content_length = int(fields.get("content-length", -1))
            if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
                raise ValueError(f"the member at byte {offset} is not one whole record")
            yield Record(offset, end_offset - offset, fields, body[:content_length])
        offset = end_offset


def _inflate(archive: bytes | memoryview, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at `offset` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    position = offset
    while not decompressor.eof:
        compressed = archive[position : position + _INFLATE_CHUNK_SIZE]
        if not compressed:
            raise ValueError(f"the member at byte {offset} is cut short")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error as error:
            raise ValueError(
                f"the member at byte {offset} is damaged: {error}"
            ) from error
        position += len(compressed)
    return b"".join(chunks), position - len(decompressor.unused_data)
