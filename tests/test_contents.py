"""Tests for scans that read file contents. All file corruption is simulated."""

import io
import os
import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from seqlake.operators.catalog import head_error
from seqlake.plans import landing
from seqlake.sources import contents
from seqlake.sources.gzip_text import Damaged, inflate
from seqlake.sources.volumes import FolderVolume, PackedVolume
from seqlake.storage import CHUNK_BYTES, compute_md5_and_size
from tests import by_hand
from tests.compare import sort_rows, to_sorted_rows
from tests.samples import make_df, gzipped, write_tree

RECORD = gzipped("@a 1\nACGT\n+\n@III\n")

# Case name -> (file bytes, expected first line, expected header error, expected integrity status).
FILES = {
    "intact": (RECORD, "@a 1", None, "ok"),
    "no bytes": (b"", None, "EMPTY_FILE", "empty"),
    "gzip of nothing": (gzipped("") * 2, None, "EMPTY_FILE", "empty"),
    "plain text": (b"@a 1\n", None, "UNREADABLE_FILE", "not_gzip"),
    "blank first line": (gzipped("\r\nACGT"), "", None, "ok"),
    "no line end": (gzipped("\ufeff @a "), "\ufeff @a ", None, "ok"),
    "members": (
        gzipped(b"@\xc3") + bytes(5000) + gzipped(b"\xa9\rx"),
        "@é",
        None,
        "ok",
    ),
    "cut in the first line": (RECORD[:13], None, "UNREADABLE_FILE", "damaged"),
    "cut without line end": (gzipped("@a")[:-1], None, "UNREADABLE_FILE", "damaged"),
    "cut later": (RECORD[:-10], "@a 1", None, "damaged"),
    "wrong checksum": (RECORD[:-8] + bytes(8), "@a 1", None, "damaged"),
    "trailing bytes": (RECORD + b"\0x", "@a 1", None, "damaged"),
    "first line not text": (gzipped(b"@\xff\n"), None, "UNREADABLE_FILE", "not_text"),
    "ends inside a character": (gzipped(b"@a\n\xc3"), "@a", None, "not_text"),
    "not text and damaged": (gzipped(b"@a\n\xff") + b"x", "@a", None, "damaged"),
}


def make_files_df(spark, tmp_path, content_by_name: dict[str, bytes], packed: bool):
    if packed:
        rows = [
            (f"/{name}", len(content), content)
            for name, content in content_by_name.items()
        ]
        return make_df(
            spark, rows, "file_path string, size_bytes bigint, content binary"
        )
    for name, content in content_by_name.items():
        (tmp_path / name).write_bytes(content)
    paths_df = make_df(
        spark,
        [(f"/{name}",) for name in [*content_by_name, "absent"]],
        "file_path string",
    )
    return FolderVolume(str(tmp_path)).find(paths_df)


@pytest.mark.parametrize("packed", [True, False])
def test_scans_classify_each_corruption_type(spark, tmp_path, packed):
    files_df = make_files_df(
        spark, tmp_path, {name: case[0] for name, case in FILES.items()}, packed
    )
    result_df = (
        contents.scan_headers(files_df)
        .join(contents.check_gzip_integrity(files_df), "file_path")
        .join(contents.checksum_files(files_df), "file_path")
        .select("file_path", "md5", "first_line", head_error(), "status")
    )
    assert to_sorted_rows(result_df) == sort_rows(
        (f"/{name}", by_hand.md5(content), *rest)
        for name, (content, *rest) in FILES.items()
    )


@pytest.mark.parametrize("packed", [True, False])
def test_checksums_and_text_match_known_values(spark, tmp_path, packed):
    files_df = make_files_df(
        spark, tmp_path, {"a": b"abc", "b": b"", "c": b"\xff"}, packed
    )
    assert to_sorted_rows(contents.checksum_files(files_df))[:2] == [
        ("/a", 3, "900150983cd24fb0d6963f7d28e17f72"),
        ("/b", 0, "d41d8cd98f00b204e9800998ecf8427e"),
    ]
    assert to_sorted_rows(contents.read_texts(files_df)) == [
        ("/a", "abc"),
        ("/b", ""),
        ("/c", None),
    ]


def test_packed_volume_scans_only_requested_files(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = [("/a", True), ("/b", True), ("/dir", False)]
    volume = PackedVolume(make_df(spark, entries, "landing_files"))
    paths_df = make_df(
        spark, [("/a",), ("/a",), ("/dir",), ("/absent",)], "file_path string"
    )
    scanned_paths = []

    def record_scan(files_df):
        scanned_paths.extend(row.file_path for row in files_df.collect())
        return files_df

    assert (
        [row.file_path for row in volume.find(paths_df, record_scan).collect()]
        == scanned_paths
        == ["/a"]
    )


def test_oversized_first_line_is_rejected_with_bounded_memory(spark):
    # Synthetic files: one with a long first line, and one with 4 GiB and no line break.
    long_line = "é" * CHUNK_BYTES
    oversized_gzip = gzipped(bytes(4 << 20)) * 1024
    tracemalloc.start()
    with pytest.raises(contents.LineTooLong):
        contents._read_first_line(oversized_gzip)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 * CHUNK_BYTES

    rows = [
        ("/endless", 0, oversized_gzip),
        ("/long", 0, gzipped(f"{long_line}\nrest")),
    ]
    files_df = make_df(
        spark, rows, "file_path string, size_bytes bigint, content binary"
    )
    headers_df = contents.scan_headers(files_df).select(
        "file_path", "first_line", head_error()
    )
    assert to_sorted_rows(headers_df) == [
        ("/endless", None, "UNREADABLE_FILE"),
        ("/long", long_line, None),
    ]


def test_oversized_later_line_flags_only_the_affected_file(spark):
    # Synthetic files: a valid record followed by null bytes with no line break.
    gzip_at_limit = RECORD + gzipped(bytes(CHUNK_BYTES)) * (
        contents.MAX_LINE_BYTES // CHUNK_BYTES
    )
    assert not contents._check_integrity(gzip_at_limit + gzipped("\nx"))[
        "has_long_line"
    ]
    rows = [("/long", gzip_at_limit + gzipped("x\n")), ("/plain", RECORD)]
    files_df = make_df(spark, rows, "file_path string, content binary")
    status_df = contents.inflate_intact(files_df).select("file_path", "status")
    assert to_sorted_rows(status_df) == [("/long", "line_too_long"), ("/plain", "ok")]
    assert {
        row.status for row in contents.check_gzip_integrity(files_df).collect()
    } == {"ok"}


def test_oversized_manifest_is_not_loaded(spark, tmp_path):
    tree = write_tree(tmp_path, {"/huge.md5": b"", "/small.md5": b"text"})
    os.truncate(f"{tree}/huge.md5", 3 << 30)
    paths_df = make_df(spark, [("/huge.md5",), ("/small.md5",)], "file_path string")
    texts_df = FolderVolume(tree).find(paths_df, contents.read_texts)
    assert to_sorted_rows(texts_df) == [("/huge.md5", None), ("/small.md5", "text")]


def test_copy_partitions_are_balanced_by_size(spark):
    sizes = [(f"/{n}", 1000 if n % 8 == 0 else 1) for n in range(512)]
    listing_df = make_df(spark, sizes, "file_path string, size_bytes bigint").coalesce(
        1
    )
    files_df = FolderVolume(bytes_per_task=1000).with_content(listing_df)
    partition_sizes = files_df.groupBy(spark_partition_id()).sum("size_bytes").collect()
    assert [row[1] for row in partition_sizes] == [1007] * 64


@pytest.mark.parametrize(("n_errors", "status"), [(2, "ok"), (3, "unreadable")])
def test_storage_error_is_retried_and_not_reported_as_corruption(
    monkeypatch, n_errors, status
):
    errors = [OSError(5, "made-up device error")] * n_errors

    def flaky_open(content):
        if errors:
            raise errors.pop()
        return io.BytesIO(content)

    monkeypatch.setattr(contents, "open_content", flaky_open)
    assert contents._check_integrity(gzipped("@a"))["status"] == status


def test_scans_tolerate_file_deleted_after_listing(spark, tmp_path):
    listing_df = make_df(spark, [("/gone", 5)], "file_path string, size_bytes bigint")
    files_df = FolderVolume(str(tmp_path)).with_content(listing_df)
    assert to_sorted_rows(contents.checksum_files(files_df)) == [("/gone", None, None)]
    assert to_sorted_rows(contents.read_texts(files_df)) == [("/gone", None)]
    assert (
        contents.scan_headers(files_df).select(head_error()).first()[0]
        == "UNREADABLE_FILE"
    )
    assert contents.check_gzip_integrity(files_df).first().status == "unreadable"


def test_record_numbering_continues_across_blocks(spark, tmp_path):
    rng = random.Random(3)
    lines = [rng.choice(["", "@é", "A\r", "\r\r", "ACGT" * 200]) for _ in range(20_001)]
    lines[7_000] = "N" * (2 * CHUNK_BYTES)
    texts = {
        "large": "\n".join(lines),
        "blank": "\n" * 5,
        "short": "@a\r",
        "whole": "a\nb\nc\n\n",
    }
    files_df = make_files_df(
        spark, tmp_path, {name: gzipped(text) for name, text in texts.items()}, False
    )
    assert to_sorted_rows(contents.unpack_records(files_df)) == sort_rows(
        (f"/{name}", *record)
        for name, text in texts.items()
        for record in by_hand.parse_records(text)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.binary() | st.just(b"A" * 5000), min_size=1),
    st.integers(2, 64),
    st.data(),
)
def test_inflate_reads_all_members_and_detects_truncation(payloads, chunk_bytes, data):
    members = [gzipped(payload) for payload in payloads]
    compressed = b"".join(members)
    chunks = list(inflate(io.BytesIO(compressed), chunk_bytes))
    assert b"".join(chunks) == b"".join(payloads)
    assert max(map(len, chunks)) <= chunk_bytes

    truncated_bytes = data.draw(st.integers(1, len(members[-1]) - 2))
    with pytest.raises(Damaged):
        list(inflate(io.BytesIO(compressed[:-truncated_bytes]), chunk_bytes))


def test_inflate_reads_input_lazily():
    stream = io.BytesIO(gzipped(b"@a\n" + random.Random(1).randbytes(100_000)))
    assert next(inflate(stream, 1024)).startswith(b"@a\n")
    assert stream.tell() == 1024


def test_file_is_hashed_with_bounded_memory(tmp_path):
    size = 64 * CHUNK_BYTES
    with open(tmp_path / "sparse", "w+b") as file:
        file.truncate(size)
        tracemalloc.start()
        result = compute_md5_and_size(file)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert result == (by_hand.md5(bytes(size)), size)
    assert peak_bytes < 4 * CHUNK_BYTES


def test_scan_headers(spark, tables):
    files = by_hand.landing(tables).fastq
    expected = [(path, *by_hand.first_line(content)) for path, content in files.items()]
    assert to_sorted_rows(landing.scan_headers(spark, tables)) == sort_rows(expected)


def test_integrity_records_and_quarantine_match_reference(spark, tables, tmp_path):
    statuses, records = [], []
    for path, content in by_hand.landing(tables).fastq.items():
        status, text = by_hand.read_full_text(content)
        counts = (
            (len(text.encode()), len(by_hand.split_lines(text)))
            if text
            else (None, None)
        )
        statuses.append((path, status, *counts))
        records += (
            [(path, *record) for record in by_hand.parse_records(text)] if text else []
        )

    assert to_sorted_rows(landing.check_gzip_integrity(spark, tables)) == sort_rows(
        statuses
    )
    assert to_sorted_rows(
        landing.unpack_fastq_records(spark, tables, str(tmp_path))
    ) == sort_rows(records)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert to_sorted_rows(quarantine_df) == sort_rows(
        row[:2] for row in statuses if row[1] != "ok"
    )


def test_inspect_fastq_files(spark, tables):
    expected = []
    for file in by_hand.landing(tables).query("_catalog").to_pylist():
        lane, barcode = file["lane"], file["index_reads"]
        values = [
            *(file[name] for name in ("header_label", "machine_type", "run_date")),
            None if lane is None else f"{file['run_name']}_L{lane.rjust(3, '0')}",
            file["all_ok"],
            file["size_bytes"] > 100,
            None if barcode is None else len(barcode) > 2,
        ]
        expected_values = [None] * len(values) if file["error_code"] else values
        expected.append((file["file_path"], file["error_code"], *expected_values))
    result_df = landing.inspect_fastq_files(spark, tables)
    assert to_sorted_rows(result_df) == sort_rows(expected)
    assert not result_df.filter(col("path_ok")).isEmpty()
