"""Tests for repairs, replication, manifest generation and file splitting, using synthetic data."""

import errno
import gzip
import os
import random

import pytest

from seqlake.plans import reads
from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.fastq import split_by_lane
from tests.by_hand import read_tree, manifest_path, md5
from tests.compare import to_sorted_rows
from tests.samples import fastq_name, make_df, make_header, write_tables

R1, R2 = fastq_name("R1"), fastq_name("R2")
MANIFEST = f"{R1}\t{md5(b'one')}\n{R2}\t{md5(b'two')}\n".encode()


def make_archive(
    archive_dir: str, r2: bytes | None = b"two", manifest: bytes | None = MANIFEST
) -> dict:
    files = {
        f"{archive_dir}/{R1}": b"one",
        f"{archive_dir}/{R2}": r2,
        f"{archive_dir}/sheet.csv": b"",
    }
    files[manifest_path(archive_dir)] = manifest
    return {path: content for path, content in files.items() if content is not None}


def with_read_only_flags(files: dict) -> dict:
    return {path: (content, "fastq.gz" in path) for path, content in files.items()}


class FullDisk(FolderDestination):
    """Destination that raises ENOSPC mid-write on paths containing 'full' (R2 only when staging)."""

    def stage(self, archive, name, source, read_only):
        should_fail = "full" in archive.folder and name == R2
        return super().stage(
            archive, name, _FailingStream(source) if should_fail else source, read_only
        )

    def put(self, path, source):
        super().put(path, _FailingStream(source) if "full" in path else source)


class _FailingStream:
    def __init__(self, source):
        self._pieces = [source.read(1)]

    def read(self, size):
        if not self._pieces:
            raise OSError(errno.ENOSPC, os.strerror(errno.ENOSPC))
        return self._pieces.pop()

    def fileno(self):
        raise OSError("not a file")


def test_split_writes_records_to_per_lane_files(spark, tmp_path):
    headers = {
        1: None,
        2: make_header(lane=2),
        5000: make_header(lane=9),
        9000: make_header(lane=1),
        9001: "é",
    }
    records = [
        ("/f", fastq_name("R1", None), n, header, "AC", "+")
        for n, header in headers.items()
    ]
    tables = write_tables(
        tmp_path, fastq_reads=[*records[::-1], *records, ("/f", "odd", 1, "x")]
    )
    rows = to_sorted_rows(
        reads.split_fastq_by_lane(spark, tables, str(tmp_path / "out"))
    )
    encoded_records = [
        f"{header or ''}\nAC\n+\n\n".encode() for header in headers.values()
    ]
    expected = {
        fastq_name("R1", 1): b"".join(encoded_records[3:]),
        fastq_name("R1", 2): b"".join(encoded_records[:3]),
    }
    assert [row[3:] for row in rows] == [
        (name, text.count(b"\nAC\n"), len(text), md5(text))
        for name, text in expected.items()
    ]
    output_files = (tmp_path / "out/files").glob("*/*")
    assert {
        file.name: gzip.decompress(file.read_bytes()) for file in output_files
    } == expected
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).collect() == [
        ("/f", "odd")
    ]


def test_split_shuffles_records_once_and_isolates_write_failures(
    spark, tmp_path, shuffles
):
    names = [f"{'x' * 238}_S0_.fastq.gz", "..", "a/b", "full", "plain"]
    records = [
        ("/f", name, n, make_header(), "AC", "+", "FF")
        for name in names
        for n in (1, 5000)
    ]
    outputs, _ = split_by_lane(
        make_df(spark, records, "fastq_reads"), FullDisk(str(tmp_path))
    )
    expected_text = f"{make_header()}\nAC\n+\nFF\n".encode() * 2
    assert to_sorted_rows(outputs.select("file_name", "n_records", "text_md5")) == [
        (name, 2, None if name == "full" else md5(expected_text))
        for name in sorted(names)
    ]
    assert [
        gzip.decompress(content) for content, _ in read_tree(tmp_path).values()
    ] == [expected_text] * 4
    assert [
        sum(name in columns for columns in shuffles) for name in ("lines", "content")
    ] == [1, 1]
