"""File content scans: header extraction, checksums, integrity checks and record parsing.

Each scan takes one row per file with `file_path`, `size_bytes` and `content`, as provided by a
volume. `content` holds the raw bytes, the address of a table row containing them or, for files of
any size, their location. Files are read in bounded chunks on the executors, and a bad file produces
an error row instead of failing the task.

Spark's built-in file sources are unsuitable: `binaryFile` skips empty files and is limited to 2 GB,
and `text` provides no line numbers and fails the job on a truncated gzip file.
"""

import codecs
import os
import re
import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from seqlake.functions import text
from seqlake.sources.gzip_text import Damaged, NotGzip, inflate
from seqlake.sources.row_groups import load_values
from seqlake.storage import CHUNK_BYTES, compute_md5_and_size, map_rows, open_content

RECORD_LINES = ("header_line", "bases", "plus_line", "qualities")
# Spark copies each value several times, so a longer line could exhaust executor memory.
MAX_LINE_BYTES = 64 << 20


class LineTooLong(OSError):
    """Raised when a line exceeds `MAX_LINE_BYTES`."""


_HEAD_BYTES = 1024
_RETRY_DELAYS = (0.1, 0.5)
# These errors indicate a problem with the file itself rather than a transient storage failure.
_NON_RETRYABLE_ERRORS = (
    NotGzip,
    Damaged,
    LineTooLong,
    FileNotFoundError,
    IsADirectoryError,
    PermissionError,
)
_LINE_END = re.compile(rb"[\r\n]")


def map_files(
    files: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `map_rows` to volume rows, resolving `content` for use with `open_content`."""
    if not isinstance(files.schema["content"].dataType, StructType):
        return map_rows(files, func, schema)

    def fill_missing_size(row: dict) -> dict:
        if row.get("size_bytes") is None:
            row["size_bytes"] = len(row["content"] or b"")
        return row

    load_content = partial(load_values, address="content", column="file_bytes")
    return map_rows(
        files, lambda rows: func(map(fill_missing_size, load_content(rows))), schema
    )


def scan_headers(files: DataFrame) -> DataFrame:
    """Return each gzip file's `first_line` (null if it has no text), or `read_error` on failure.

    Reading stops after the first line, so later corruption is not detected. A line longer than
    `MAX_LINE_BYTES` is reported as an error without being buffered in full.
    """

    def read_headers(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            try:
                yield row | {
                    "first_line": read_with_retry(_read_first_line, row["content"])
                }
            except (OSError, UnicodeDecodeError) as error:
                yield row | {"read_error": str(error)}

    return map_files(
        files.select("file_path", "size_bytes", "content"),
        read_headers,
        "file_path string, size_bytes bigint, first_line string, read_error string",
    )


def checksum_files(files: DataFrame) -> DataFrame:
    """Compute `size_bytes` and `md5` for each file as stored. Both are null if it is unreadable."""
    if _has_binary_content(files):
        return files.select("file_path", "size_bytes", md5("content").alias("md5"))

    def hash_files(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            try:
                row["md5"], row["size_bytes"] = read_with_retry(_digest, row["content"])
            except OSError:
                row["md5"] = None
            yield row

    schema = "file_path string, size_bytes bigint, md5 string"
    return map_files(files.select("file_path", "content"), hash_files, schema)


def read_texts(files: DataFrame) -> DataFrame:
    """Read each small text file into `body`, which is null if it is unreadable or not UTF-8.

    Files larger than `MAX_LINE_BYTES` also get a null `body` and are not read in full.
    """

    def read_files(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            try:
                yield row | {
                    "content": read_with_retry(_read_bytes_if_small, row["content"])
                }
            except OSError:
                yield row | {"content": None}

    if not _has_binary_content(files):
        file_locations = files.select("file_path", "content")
        files = map_files(
            file_locations, read_files, "file_path string, content binary"
        )
    body = when(F.length("content") <= MAX_LINE_BYTES, col("content").cast("string"))
    return files.select("file_path", try_validate_utf8(body).alias("body"))


def check_gzip_integrity(files: DataFrame) -> DataFrame:
    """Fully decompress each file and return its integrity `status`.

    The status is 'empty', 'not_gzip', 'damaged', 'not_text' or 'ok', or 'unreadable' if the file
    cannot be read from storage. Valid text files also report `text_bytes` and `n_lines`.
    """
    return map_files(
        files.select("file_path", "content"),
        lambda rows: (row | _check_integrity(row["content"]) for row in rows),
        "file_path string, status string, text_bytes bigint, n_lines bigint",
    )


def inflate_intact(files: DataFrame) -> DataFrame:
    """Decompress valid files into record-aligned `block`s; emit one `status` row per invalid file.

    Gzip is not splittable, so a single task validates and decompresses each file. Validation also
    checks line lengths: a file with a line longer than `MAX_LINE_BYTES` is 'line_too_long'.
    """

    def decompress_files(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            result = {"file_path": row["file_path"]} | _check_integrity(row["content"])
            if result.get("has_long_line"):
                result["status"] = "line_too_long"
            if result["status"] != "ok":
                yield result
                continue
            for record_offset, block in _iter_record_blocks(row["content"]):
                yield result | {"n_before": record_offset, "block": block}

    return map_files(
        files.select("file_path", "content"),
        decompress_files,
        "file_path string, status string, n_before bigint, block binary",
    )


def unpack_records(files: DataFrame) -> DataFrame:
    """Parse valid gzip files into one row per four-line record, with a 1-based `record_no`."""
    return split_records(inflate_intact(files))


def split_records(blocks: DataFrame) -> DataFrame:
    """Split `inflate_intact` blocks into records. Missing lines in the last record are null."""
    # Each match is a record without its trailing LF. Every block ends in LF.
    records = regexp_extract_all(
        col("block").cast("string"), lit(r"([^\n]*+(?:\n[^\n]*+){0,3})\n"), 1
    )
    return (
        blocks.select(
            "file_path", "n_before", posexplode(records).alias("offset", "record")
        )
        .withColumn("lines", text.split_lines(col("record")))
        .select(
            "file_path",
            (col("n_before") + col("offset") + 1).alias("record_no"),
            *(
                get("lines", index).alias(name)
                for index, name in enumerate(RECORD_LINES)
            ),
        )
    )


def _has_binary_content(files: DataFrame) -> bool:
    return files.schema["content"].dataType == BinaryType()


def read_with_retry(read: Callable, content: bytes | str):
    """Call `read(content)`, retrying with backoff on potentially transient I/O errors."""
    for delay in _RETRY_DELAYS:
        try:
            return read(content)
        except _NON_RETRYABLE_ERRORS:
            raise
        except OSError:
            time.sleep(delay)
    return read(content)


def _digest(content: bytes | str) -> tuple[str, int]:
    with open_content(content) as stream:
        return compute_md5_and_size(stream)


def _read_bytes_if_small(content: bytes | str) -> bytes | None:
    with open_content(content) as stream:
        if stream.seek(0, os.SEEK_END) > MAX_LINE_BYTES:
            return None
        stream.seek(0)
        return stream.read()


def _read_first_line(content: bytes | str) -> str | None:
    """Read the first line. A long line is measured first, then reread if within the size limit."""
    line_chunks, length = [], 0
    for chunk in _iter_first_line_chunks(content):
        length += len(chunk)
        if length > MAX_LINE_BYTES:
            raise LineTooLong(f"the first line has more than {MAX_LINE_BYTES} bytes")
        if length <= CHUNK_BYTES:
            line_chunks.append(chunk)
    if length > CHUNK_BYTES:
        line_chunks = list(_iter_first_line_chunks(content))
    return b"".join(line_chunks).decode() if line_chunks else None


def _iter_first_line_chunks(content: bytes | str) -> Iterator[bytes]:
    """Yield the first line in chunks: one empty chunk for an empty line, none for empty text."""
    with open_content(content) as stream:
        for chunk in filter(None, inflate(stream, _HEAD_BYTES)):
            if line_end := _LINE_END.search(chunk):
                yield chunk[: line_end.start()]
                return
            yield chunk


def _check_integrity(content: bytes | str) -> dict:
    try:
        return read_with_retry(_inspect_text, content)
    except OSError:
        return {"status": "unreadable"}


def _inspect_text(content: bytes | str) -> dict:
    decoder = codecs.getincrementaldecoder("utf-8")()

    def is_valid_utf8(chunk: bytes, final: bool = False) -> bool:
        try:
            decoder.decode(chunk, final)
        except UnicodeDecodeError:
            return False
        return True

    text_bytes = 0
    n_newlines = 0
    last_byte = b""
    is_text = True
    line_start, has_long_line = 0, False
    try:
        with open_content(content) as stream:
            for chunk in inflate(stream):
                # Chunks are small, so only a line continued from an earlier chunk can be too long.
                line_end = text_bytes + len(chunk.partition(b"\n")[0])
                has_long_line |= line_end - line_start > MAX_LINE_BYTES
                if next_line_offset := chunk.rfind(b"\n") + 1:
                    line_start = text_bytes + next_line_offset
                text_bytes += len(chunk)
                n_newlines += chunk.count(b"\n")
                last_byte = chunk[-1:] or last_byte
                is_text = is_text and is_valid_utf8(chunk)
    except NotGzip:
        return {"status": "not_gzip"}
    except Damaged:
        return {"status": "damaged"}
    if text_bytes == 0:
        return {"status": "empty"}
    if not (is_text and is_valid_utf8(b"", final=True)):
        return {"status": "not_text"}
    counts = {"text_bytes": text_bytes, "n_lines": n_newlines + (last_byte != b"\n")}
    return {"status": "ok", "has_long_line": has_long_line} | counts


def _iter_record_blocks(content: bytes | str) -> Iterator[tuple[int, bytes]]:
    """Yield record-aligned blocks of decompressed text as `(record_offset, block)` pairs."""
    record_offset, n_lines, buffer = 0, 0, bytearray()
    with open_content(content) as stream:
        for chunk in inflate(stream):
            buffer += chunk
            n_lines += chunk.count(b"\n")
            n_records, n_remaining_lines = divmod(n_lines, len(RECORD_LINES))
            if n_records and len(buffer) >= CHUNK_BYTES:
                end = len(buffer.rsplit(b"\n", n_remaining_lines + 1)[0]) + 1
                yield record_offset, bytes(buffer[:end])
                record_offset, n_lines, buffer = (
                    record_offset + n_records,
                    n_remaining_lines,
                    buffer[end:],
                )
    if buffer:
        yield record_offset, bytes(buffer).removesuffix(b"\n") + b"\n"
