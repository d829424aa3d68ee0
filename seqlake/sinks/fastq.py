"""Write unpacked records as gzipped FASTQ files, one per source file, run and lane."""

import gzip
import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    floor,
    last,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    when,
)

from seqlake.operators.catalog import parse_headers
from seqlake.operators.records import FILE_KEYS
from seqlake.sinks.destinations import Destination
from seqlake.sources.contents import RECORD_LINES
from seqlake.sources.gzip_text import inflate
from seqlake.storage import map_rows, get_io_task_count, open_content
from seqlake.workspace import materialize

_RECORDS_PER_BLOCK = 4096
_MAX_NAME_BYTES = 255
_FALLBACK_NAME = "reads.fastq.gz"
_OUTPUT_FIELDS = (
    "path string, folder string, file_name string, header_label string, dest_name string, "
    "n_records bigint"
)
_MEMBERS_SCHEMA = f"{_OUTPUT_FIELDS}, block bigint, content binary"
_WRITTEN_SCHEMA = (
    f"{_OUTPUT_FIELDS}, text_bytes bigint, text_md5 string, error_detail string"
)


def split_by_lane(
    reads: DataFrame, destination: Destination
) -> tuple[DataFrame, DataFrame]:
    """Write per-lane files and return their read-back stats and the source files with no lane.

    A record whose header has no valid lane (1-8) is forward-filled with the previous label, falling
    back to the file's first label. A pass over the headers collects the first and last label of
    each block to derive its start label. Records are then shuffled once, by block, and compressed.
    Gzip members can be concatenated, so the task writing a file only has to append its blocks.

    Each output has a `path` in its own folder, with a fallback name if `dest_name` is not a valid
    file name. Write failures are reported in `error_detail`.
    """
    label = when(
        col("lane").rlike(r"^[1-8]\z"), struct("record_no", "header_label", "lane")
    )
    lines = concat_ws(
        "\n", *(coalesce(line, lit("")) for line in RECORD_LINES), lit("")
    )
    records = parse_headers(reads, "header_line").select(
        *FILE_KEYS,
        floor(col("record_no") / _RECORDS_PER_BLOCK).alias("block"),
        "record_no",
        label.alias("label"),
        lines.alias("lines"),
    )
    start_labels = materialize(_get_block_start_labels(records))
    unlabelled = start_labels.filter("label is null").select(FILE_KEYS).distinct()

    # A block's start label has a null `record_no`, so it sorts before the block's records.
    block_window = Window.partitionBy(*FILE_KEYS, "block").orderBy("record_no")
    sorted_lines = sort_array(collect_set(struct("record_no", "lines")))["lines"]
    blocks = (
        records.unionByName(start_labels, allowMissingColumns=True)
        .withColumn("label", last("label", ignorenulls=True).over(block_window))
        .filter("label is not null and record_no is not null")
        .groupBy(*FILE_KEYS, "block", "label.header_label", "label.lane")
        .agg(
            F.size(collect_set("record_no")).alias("n_records"),
            array_join(sorted_lines, "").cast("binary").alias("content"),
        )
        .withColumn("dest_name", _dest_name())
        .withColumn("path", _per_source_path())
    )
    members = map_rows(blocks, _compress, _MEMBERS_SCHEMA)
    by_file = members.repartition(get_io_task_count(start_labels), "path")
    by_file = by_file.sortWithinPartitions("path", "block")
    return (
        materialize(map_rows(by_file, partial(_write, destination), _WRITTEN_SCHEMA)),
        unlabelled,
    )


def _get_block_start_labels(records: DataFrame) -> DataFrame:
    """Return the last `label` before each block of a file, falling back to the file's first."""
    file_window = Window.partitionBy(*FILE_KEYS)
    preceding = file_window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start_label = coalesce(
        F.max("last").over(preceding), F.min("first").over(file_window)
    )
    return (
        records.groupBy(*FILE_KEYS, "block")
        .agg(F.min("label").alias("first"), F.max("label").alias("last"))
        .select(*FILE_KEYS, "block", start_label.alias("label"))
    )


def _dest_name() -> Column:
    lane_part = concat(lit("_L00"), "lane")
    name = col("file_name")
    replaced = regexp_replace(name, lit("_L[0-9]{3}"), lane_part)
    inserted = replace(name, lit("_S0_"), concat(lit("_S0"), lane_part, lit("_")))
    return when(name.contains("_L"), replaced).otherwise(inserted)


def _per_source_path() -> Column:
    name = col("dest_name")
    is_invalid = (octet_length(name) > _MAX_NAME_BYTES) | name.rlike(
        r"[/\x00]|^\.{0,2}\z"
    )
    subdir = F.md5(to_json(array(*FILE_KEYS, "header_label")))
    return concat_ws(
        "/", lit(""), subdir, when(is_invalid, _FALLBACK_NAME).otherwise(name)
    )


def _compress(blocks: Iterator[dict]) -> Iterator[dict]:
    return (
        row | {"content": gzip.compress(row["content"], 6, mtime=0)} for row in blocks
    )


def _write(destination: Destination, members: Iterator[dict]) -> Iterator[dict]:
    for _, file_members in groupby(members, key=lambda member: member["path"]):
        yield _write_file(destination, file_members)


def _write_file(destination: Destination, members: Iterator[dict]) -> dict:
    first = next(members)
    output = first | {"n_records": 0, "text_bytes": 0}

    def iter_chunks() -> Iterator[bytes]:
        for member in chain([first], members):
            output["n_records"] += member["n_records"]
            yield member["content"]

    chunks = iter_chunks()
    md5 = hashlib.md5(usedforsecurity=False)
    try:
        destination.put(
            output["path"], SimpleNamespace(read=lambda size: next(chunks, b""))
        )
        with open_content(destination.location(output["path"])) as written_file:
            for text_chunk in inflate(written_file):
                md5.update(text_chunk)
                output["text_bytes"] += len(text_chunk)
        output["text_md5"] = md5.hexdigest()
    except OSError as error:
        output |= {
            "text_bytes": None,
            "error_detail": f"{type(error).__name__}: {error}",
        }
    # Drain the iterator to count all records, even if the write failed or an earlier attempt
    # already wrote the file.
    for _ in chunks:
        pass
    return output
