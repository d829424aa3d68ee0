"""Reading and writing files from inside Spark tasks.

A location is an absolute path on a file system that every executor mounts, or a URI such as
`s3://bucket/key` or `hdfs://host/path`. Neither form is URL-encoded.
"""

import hashlib
import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import seqlake

CHUNK_BYTES = 1 << 20
_FILES_PER_TASK = 2_000
_BATCH_ROWS, _BATCH_BYTES = 4096, 32 << 20
_REMOTE_SCHEMES = ("s3", "s3a", "gs", "hdfs", "abfs", "abfss")

# Python reads the bytes of a name that are not UTF-8 as lone surrogates, which Spark cannot store.
# In tables they are characters of a private use plane instead.
_SURROGATE_TO_PRIVATE_USE = {
    0xDC00 + byte: 0x10FE00 + byte for byte in range(0x80, 0x100)
}
_PRIVATE_USE_TO_SURROGATE = {
    text: stray for stray, text in _SURROGATE_TO_PRIVATE_USE.items()
}

# Task functions travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(seqlake)


class ProcessLocalDict(dict):
    """A dict that reaches a task empty, as sessions, clients and credentials are not shipped."""

    def __reduce__(self):
        return dict, ()


_file_systems: dict[str, tuple[fs.FileSystem, str]] = ProcessLocalDict()


def get_io_task_count(rows: DataFrame, n_rows: int | None = None) -> int:
    """The tasks for file I/O on each row. To Spark, rows of paths look like far less work."""
    n_rows = rows.count() if n_rows is None else n_rows
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // _FILES_PER_TASK
    )


def map_batches(
    rows: DataFrame, work: Callable[..., Iterable[Mapping]], schema: str, *arguments
) -> DataFrame:
    """Run `work(batches, *arguments)` on the Arrow batches of each partition.

    It yields its results as columns by name, which are converted to the types of `schema`.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches, *arguments):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, spark_schema)


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Run file I/O on the executors. `work` turns the rows of a partition into result rows.

    Rows are dicts, moved in Arrow batches. Keys that `schema` lacks are dropped, and columns that a
    result lacks are null.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = work(row for batch in batches for row in batch.to_pylist())
        for chunk in _bounded_chunks(results):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return rows.mapInArrow(run, spark_schema)


def _bounded_chunks(rows: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if len(chunk) == _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def escape_file_name(name: str) -> str:
    """A name from the file system in a form that a table can hold. `mounted_path` undoes it."""
    return name.translate(_SURROGATE_TO_PRIVATE_USE)


def mounted_path(location: str) -> str | None:
    """The path of a location on a mounted file system, or None if it is a remote URI."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    elif re.match(r"\w+://", location):
        return None
    return location.translate(_PRIVATE_USE_TO_SURROGATE)


def is_supported_location(location: str) -> bool:
    """Whether tasks have a client for a location. Spark's own readers know further schemes."""
    return (
        mounted_path(location) is not None
        or location.partition(":")[0] in _REMOTE_SCHEMES
    )


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path within it."""
    if (path := mounted_path(location)) is not None:
        return fs.LocalFileSystem(), path
    scheme, _, rest = location.partition("://")
    authority, _, key = rest.partition("/")
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    file_system, base = _file_systems[root]
    return file_system, f"{base.rstrip('/')}/{key}"


def open_content(content: bytes | str | None) -> BinaryIO:
    """Open a value of a `content` column: either the bytes themselves or their location."""
    if not isinstance(content, str):
        return io.BytesIO(content or b"")
    if (path := mounted_path(content)) is not None:
        return open(path, "rb")
    file_system, path = resolve(content)
    return file_system.open_input_file(path)


def chunks(source: BinaryIO, limit: int) -> Iterator[bytes]:
    """The next `limit` bytes of a stream, or all that are left, in bounded pieces."""
    while limit and (chunk := source.read(min(limit, CHUNK_BYTES))):
        limit -= len(chunk)
        yield chunk


def compute_md5_and_size(
    source: BinaryIO, copy_to: BinaryIO | None = None
) -> tuple[str, int]:
    """The MD5 and the length of a stream of any size, optionally copied in the same pass."""
    md5 = hashlib.md5(usedforsecurity=False)
    length = 0
    while chunk := source.read(CHUNK_BYTES):
        md5.update(chunk)
        length += len(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return md5.hexdigest(), length
