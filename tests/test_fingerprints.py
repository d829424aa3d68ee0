"""Tests for byte-range digests on packed and folder volumes. All file contents are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from seqlake.sources.fingerprints import (
    fingerprint_files,
    locate_differences,
    range_digests,
)
from seqlake.sources.machine_types import BUILT_IN
from seqlake.sources.volumes import FolderVolume, PackedVolume
from tests.by_hand import read_tree
from tests.compare import to_sorted_rows
from tests.samples import make_df, to_landing_rows, write_tree

LARGE_CONTENT = random.Random(1).randbytes(600_500)
FILES = {
    "/changed": LARGE_CONTENT[:123_456] + b"!" + LARGE_CONTENT[123_457:-1] + b"!",
    "/copy": LARGE_CONTENT,
    "/cut": LARGE_CONTENT[:2000],
    "/empty": b"",
    "/large": LARGE_CONTENT,
    "/longer": LARGE_CONTENT + b"!",
}
SIZES_SCHEMA = "file_path string, size_bytes bigint"


def reference_fingerprint(content: bytes) -> tuple[int, int, str]:
    def hash_chunks(data: bytes, chunk_bytes: int) -> bytes:
        chunks = (
            data[offset : offset + chunk_bytes]
            for offset in range(0, len(data) or 1, chunk_bytes)
        )
        return "".join(hashlib.sha256(chunk).hexdigest() for chunk in chunks).encode()

    leaf_digests = hash_chunks(content, 1000)
    return (
        len(content),
        len(leaf_digests) // 64,
        hashlib.sha256(hash_chunks(leaf_digests, 512 * 64)).hexdigest(),
    )


@pytest.fixture(params=["table", "tree"])
def volume(request, spark, tmp_path):
    if request.param == "tree":
        return FolderVolume(write_tree(tmp_path, FILES))
    return PackedVolume(make_df(spark, to_landing_rows(FILES), "landing_files"))


def test_fingerprints_cover_all_bytes_when_listed_size_is_stale(spark, volume):
    sizes = {path: len(content) for path, content in FILES.items()} | {
        "/copy": 7,
        "/cut": None,
    }
    result_df = fingerprint_files(
        make_df(spark, sizes.items(), SIZES_SCHEMA), volume, range_bytes=1000
    )
    assert to_sorted_rows(result_df) == [
        (path, *reference_fingerprint(content)) for path, content in FILES.items()
    ]


def test_locates_first_differing_byte(spark, volume):
    pairs = [(path, "/large") for path in [*FILES, "/absent", "/cut"]]
    pairs = make_df(spark, pairs, "file_path string, other_path string")
    assert to_sorted_rows(
        locate_differences(pairs, volume, range_bytes=1000).drop("other_path")
    ) == [
        ("/absent", 601, 601, 0),
        ("/changed", 601, 2, 123_456),
        ("/copy", 601, 0, None),
        ("/cut", 601, 599, 2000),
        ("/empty", 601, 601, 0),
        ("/large", 601, 0, None),
        ("/longer", 601, 1, 600_500),
    ]


def test_large_file_spans_partitions_and_unreadable_file_has_null_fingerprint(
    spark, tmp_path
):
    volume = FolderVolume(write_tree(tmp_path, FILES), bytes_per_task=50_000)
    large_df, missing_df = (
        make_df(spark, [(path, len(LARGE_CONTENT))], SIZES_SCHEMA)
        for path in ("/large", "/gone")
    )
    partition_ids_df = (
        range_digests(large_df, volume, 10_000).select(spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() >= 12
    assert fingerprint_files(missing_df, volume, 10_000).first().fingerprint is None
