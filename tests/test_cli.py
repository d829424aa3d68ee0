"""End-to-end CLI tests for the lifecycle of a run: archive, crawl, audit and verify."""

import shutil

import pytest

from seqlake import cli
from tests.compare import to_sorted_rows
from tests.samples import RUN, fastq_name, make_df, write_lane_files, write_tree
from tests.test_upkeep import make_archive


@pytest.fixture
def seqlake(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: (cli.main(list(map(str, args))), capsys.readouterr().out)


def test_archive_single_lane(seqlake, tmp_path, monkeypatch):
    fastq_path = write_lane_files(tmp_path / RUN)
    archive_root = tmp_path / "vault"
    monkeypatch.chdir(fastq_path.parent)
    command = ("archive-lane", fastq_path.name, "../vault", "sample_sheet.csv")
    archive_dir = archive_root / f"{RUN}_L001"

    assert seqlake(*command) == (1, "rejected\tFILE_TOO_SMALL\n")
    result = seqlake(*command, "--no-has-index", "--allow-check-failures")
    assert result == (0, f"archived\t{archive_dir}\tFILE_TOO_SMALL\n")
    assert len(list(archive_dir.iterdir())) == 4


def test_archive_request_table_then_audit_and_verify(spark, seqlake, tmp_path):
    run = RUN.replace("_M", "_ZZ")
    store = tmp_path / "store"
    lane1, lane2 = (
        write_lane_files(store / run, lane, instrument="ZZ70001") for lane in (1, 2)
    )
    request = (
        1,
        None,
        str(lane1),
        str(store),
        str(lane1.with_name("sample_sheet.csv")),
        None,
        100,
    )
    make_df(spark, [request], "archive_requests").write.parquet(
        str(tmp_path / "requests")
    )
    (tmp_path / "types.tsv").write_text("ZZ\tBench-9\n")
    type_args = ("--machine-types", tmp_path / "types.tsv")
    table_args = ("--tables", tmp_path / "tables")

    assert seqlake("archive", tmp_path / "requests", *type_args) == (0, "archived\t1\n")
    assert seqlake("crawl", store, *table_args, *type_args) == (0, "")
    result = seqlake(
        "run", *table_args, "--output", tmp_path / "audit", "find_reclaimable_runs"
    )
    assert result == (0, "1 rows\n")
    audit_df = spark.read.parquet(str(tmp_path / "audit" / "result")).drop(
        "total_bytes"
    )
    assert to_sorted_rows(audit_df) == [(str(lane2.parent), 8, 4, False)]

    assert seqlake("verify", store, "--output", tmp_path / "before") == (0, "ok\t4\n")
    (store / f"{run}_L001" / fastq_name("I2")).unlink()
    assert seqlake("verify", store, "--output", tmp_path / "after") == (
        1,
        "missing\t1\nok\t3\n",
    )


def test_verify_fails_on_nonexistent_directory(seqlake, tmp_path):
    command = ("verify", tmp_path / "typo", "--output", tmp_path / "verified")
    assert seqlake(*command) == (1, "nothing found\n")
    assert seqlake(*command) == (2, "")


def test_maintain_tree_then_prove_runs(seqlake, tmp_path):
    tree = tmp_path / "tree"
    archive_dir = tmp_path / f"tree/vault/{RUN}_L001"
    shutil.copytree(write_lane_files(tree / RUN).parent, archive_dir)
    (tmp_path / "types.tsv").write_text("M\tBench-9\n")
    prove_args = (
        "prove",
        tree,
        "--machine-types",
        tmp_path / "types.tsv",
        "--min-archives",
        2,
    )

    assert seqlake(
        "maintain", tree, tmp_path / "elsewhere", "--output", tmp_path / "a"
    ) == (2, "")
    assert seqlake("maintain", tree, tree / "cold", "--output", tree / "inside") == (
        2,
        "",
    )
    result = seqlake("maintain", tree, tree / "cold", "--output", tmp_path / "a")
    assert result == (0, "intact\t2\n")
    assert seqlake(*prove_args, "--output", tmp_path / "b") == (0, "clearable\t4\n")


def test_migrate_tree(seqlake, tmp_path):
    source = tmp_path / "old"
    target = tmp_path / "new"
    files = make_archive(f"/vault/{RUN}_L001")
    migrate_args = (
        "migrate",
        "--ledger",
        tmp_path / "ledger",
        write_tree(source, files),
    )
    assert seqlake(*migrate_args, source / "inside", "--output", tmp_path / "a") == (
        2,
        "",
    )
    assert seqlake(*migrate_args, target, "--output", tmp_path / "a") == (
        0,
        f"copied\t{len(files)}\n",
    )
    assert seqlake("verify", target, "--output", tmp_path / "b") == (0, "ok\t2\n")


def test_two_corrupt_replicas_are_salvaged_and_repaired(seqlake, tmp_path):
    tree = tmp_path / "tree"
    intact_files = make_archive(f"/vault/{RUN}_L001") | make_archive(
        f"/cold/{RUN}_L001"
    )
    scrub_args = (
        "scrub",
        write_tree(tree, intact_files),
        "--ledger",
        tmp_path / "ledger",
        "--range-bytes",
        2,
    )
    assert seqlake(*scrub_args, "--output", tmp_path / "a") == (0, "ok\t4\n")

    # Simulate corruption in a different byte range of each replica.
    relative_path = f"{RUN}_L001/{fastq_name('R2')}"
    write_tree(
        tree, {f"/vault/{relative_path}": b"?wo", f"/cold/{relative_path}": b"tw?"}
    )
    result = seqlake(
        *scrub_args, "--output", tmp_path / "b", "--salvage-to", tree / "salvaged"
    )
    assert result == (1, "corrupt\t2\nok\t2\n")
    result = seqlake("maintain", tree, tree / "cold", "--output", tmp_path / "c")
    assert result == (0, "intact\t2\n")
    assert all(
        (tree / path[1:]).read_bytes() == content
        for path, content in intact_files.items()
    )
