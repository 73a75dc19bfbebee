"""Read and write WARC 1.1 records. Each record is a separate gzip member, which allows random access by offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_GZIP_LEVEL = 4
_READ_BYTES = 2**16


class Record(NamedTuple):
    """A WARC record with its file offset, compressed length, header fields and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC format: `sha1:` followed by uppercase base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_message(
    start_line: str, fields: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a WARC or HTTP message, omitting header fields whose value is None."""
    header_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    return "\r\n".join([start_line, *header_lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse the output of `serialize_message` into its header fields and body."""
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding the block digest and content length to its header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        serialize_message(_VERSION, fields, block + _BLANK_LINE),
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from the current file position, raising ValueError on truncation or a digest mismatch."""
    offset = file.tell()
    pending = file.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if not pending:
                raise ValueError(f"The record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(pending))
            pending = decompressor.unused_data or file.read(_READ_BYTES)
        fields, body = parse_message(b"".join(chunks))
        block = body[: int(fields["Content-Length"])]
        end = file.tell() - len(pending)
        if format_sha1_digest(block) != fields["WARC-Block-Digest"]:
            raise ValueError(f"The record at offset {offset} contradicts its digest")
        yield Record(offset, end - offset, fields, block)
        offset = end
