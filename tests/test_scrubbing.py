"""Tests for scrubbing against stored byte-range checksums and for salvage, using synthetic data."""

import random

import pytest

from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.scrubbing import RangeLedger
from seqlake.sources.volumes import FolderVolume, PackedVolume
from tests.by_hand import read_tree, md5
from tests.compare import to_sorted_rows
from tests.samples import make_df, to_landing_rows, write_tree

A, B, C, D = (
    random.Random(seed).randbytes(size)
    for seed, size in enumerate((4000, 4500, 1200, 2000))
)


def corrupt_bytes(content: bytes, *offsets: int) -> bytes:
    return bytes(byte ^ (offset in offsets) for offset, byte in enumerate(content))


def listing(spark, files: dict):
    rows = [
        (path, None if content is None else md5(content))
        for path, content in files.items()
    ]
    return make_df(spark, rows, "file_path string, listed_md5 string")


@pytest.fixture
def ledger(spark, tmp_path):
    return RangeLedger(spark, f"{tmp_path}/ledger", range_bytes=1000)


@pytest.mark.parametrize("form", ["table", "tree"])
def test_scrub_locates_corruption_without_intact_copy(spark, tmp_path, ledger, form):
    def make_volume(name: str, files: dict):
        if form == "tree":
            return FolderVolume(write_tree(tmp_path / name, files))
        return PackedVolume(make_df(spark, to_landing_rows(files), "landing_files"))

    intact = {"/bad": A, "/cut": A, "/empty": b"", "/gone": C, "/grown": A, "/rot": B}
    listing_df = listing(spark, intact | {"/never": D, "/unclear": None})
    before = intact | {"/bad": corrupt_bytes(A, 0), "/never": b"", "/unclear": A}
    ledger.enroll(listing_df, make_volume("before", before))

    after = before | {
        "/cut": A[:2000],
        "/grown": A + b"!",
        "/rot": corrupt_bytes(B, 1999, 4499),
    }
    del after["/gone"]
    assert to_sorted_rows(ledger.scrub(listing_df, make_volume("after", after))) == [
        ("/bad", "corrupt", 5, 5, 1, 0),
        ("/cut", "corrupt", 5, 5, 2, 2000),
        ("/empty", "ok", 1, 1, 0, None),
        ("/gone", "missing", 2, 0, 0, None),
        ("/grown", "corrupt", 5, 5, 1, 4000),
        ("/never", "unproven", None, 0, 0, None),
        ("/rot", "corrupt", 5, 5, 2, 1000),
        ("/unclear", "unproven", None, 0, 0, None),
    ]


def test_scrub_cycle_checks_each_range_once_and_enroll_deduplicates(
    spark, tmp_path, ledger
):
    files = {"/b": B, "/b2": B, "/c": C}
    listing_df = listing(spark, files)
    volume = FolderVolume(write_tree(tmp_path / "tree", files))
    ledger.enroll(listing_df.filter("file_path = '/b'"), volume)
    ledger.enroll(listing_df, volume)
    assert ledger.table.read().count() == 2

    write_tree(tmp_path / "tree", {"/b": corrupt_bytes(B, *range(0, 4500, 1000))})
    rows = [
        row
        for run_number in (7, 8, 9)
        for row in ledger.scrub(listing_df, volume, run_number, 3).collect()
    ]
    assert sorted(row.first_damage for row in rows if row.file_path == "/b") == [
        0,
        1000,
        2000,
    ]
    assert (
        sum(row.n_damaged for row in rows) == 5
        and sum(row.n_checked for row in rows) == 12
    )
    assert sorted(row.status for row in rows if row.file_path == "/c") == [
        "not_due",
        "ok",
        "ok",
    ]


def test_salvage_writes_only_exactly_reconstructed_files(spark, tmp_path, ledger):
    contents = {"a": A, "b": B, "c": C, "d": D}
    files = {
        f"/{name}{n}": content for name, content in contents.items() for n in (1, 2)
    }
    volume_dir = tmp_path / "tree"
    listing_df = listing(spark, files)
    volume = FolderVolume(write_tree(volume_dir, files))
    ledger.enroll(listing_df, volume)
    corrupted = {
        "/a1": corrupt_bytes(A, 5, 3999) + b"!",
        "/a2": corrupt_bytes(A, 1000) + b"!",
        "/c1": b"",
    }
    corrupted |= {
        "/b1": corrupt_bytes(B, 2000),
        "/b2": B[:2999],
        "/d1": D[:1000],
        "/d2": corrupt_bytes(D, 0),
    }
    write_tree(volume_dir, corrupted)
    trigger_path = f"/{md5(D)}"

    class SourceMutatingDestination(FolderDestination):
        def put(self, path, source):
            if path == trigger_path:
                (volume_dir / "d1").write_bytes(b"changed after the check")
            FolderDestination.put(self, path, source)

    destination = SourceMutatingDestination(f"{tmp_path}/out")
    results = ledger.salvage(
        listing_df, ledger.scrub(listing_df, volume), volume, destination
    ).collect()
    assert {row.listed_md5: (row.status, row.n_lost) for row in results} == {
        md5(A): ("salvaged", 0),
        md5(B): ("lost", 1),
        md5(C): ("has_copy", 0),
        md5(D): ("failed", 0),
    }
    assert read_tree(tmp_path / "out") == {f"/{md5(A)}": (A, False)}
