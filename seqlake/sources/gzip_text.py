"""Decompress gzip streams in bounded chunks, preserving all output that precedes corruption."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

from seqlake.storage import CHUNK_BYTES

_MAGIC = b"\x1f\x8b"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS


class NotGzip(OSError):
    """Raised when a stream does not start with the gzip magic bytes."""


class Damaged(OSError):
    """Raised when a gzip member is truncated, corrupt or followed by non-zero trailing garbage."""


def inflate(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Decompress all members of a gzip stream, yielding chunks of about `chunk_bytes`."""
    buffer = stream.read(chunk_bytes)
    if buffer and not buffer.startswith(_MAGIC):
        raise NotGzip("not a gzip file")
    while buffer:
        if buffer := buffer.lstrip(b"\0"):
            buffer = yield from _inflate_member(stream, buffer, chunk_bytes)
        buffer = buffer or stream.read(chunk_bytes)


def _inflate_member(
    stream: BinaryIO, buffer: bytes, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield decompressed chunks of the member starting in `buffer`, and return any unused input."""
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    while not decompressor.eof:
        snapshot = decompressor.copy()
        try:
            chunk = decompressor.decompress(buffer, chunk_bytes)
        except zlib.error as error:
            yield _recover_partial_output(snapshot, buffer)
            raise Damaged(str(error)) from error
        if not (chunk or buffer or decompressor.eof):
            raise Damaged("the file ends inside a gzip member")
        yield chunk
        if not decompressor.eof:
            buffer = decompressor.unconsumed_tail or stream.read(chunk_bytes)
    return decompressor.unused_data


def _recover_partial_output(decompressor, corrupt_data: bytes) -> bytes:
    """Replay the input byte by byte to recover the output that zlib discards when a call fails."""
    output = bytearray()
    for offset in range(len(corrupt_data)):
        try:
            output += decompressor.decompress(corrupt_data[offset : offset + 1])
        except zlib.error:
            break
    return bytes(output)
