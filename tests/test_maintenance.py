"""Tests for the maintenance cycle on files on disk. All archives and corruption are synthetic."""

import errno
import os
from pathlib import Path

import pytest

from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.patches import Patcher
from tests.by_hand import read_tree, manifest_path, md5
from tests.compare import to_sorted_rows
from tests.samples import write_tree
from tests.test_destinations import ExecutorLost, lose_executor_at

FOLDER = "/v/a_L001"
INITIAL_FILES = {
    f"{FOLDER}/b": b"old b",
    f"{FOLDER}/c": b"old c",
    f"{FOLDER}/kept": b"kept",
}
NEW_FILES = {f"{FOLDER}/{name}": f"new {name}".encode() for name in "abc"}


def read_tree_contents(root: Path) -> dict[str, bytes]:
    return {path: content for path, (content, _) in read_tree(root).items()}


@pytest.fixture
def patcher(tmp_path) -> Patcher:
    tree = write_tree(tmp_path / "tree", INITIAL_FILES)
    return Patcher(FolderDestination(tree), FolderDestination(f"{tmp_path}/kept"))


def stage(patcher: Patcher, contents: dict[str, bytes] = NEW_FILES) -> list[dict]:
    files = (
        {
            "archive_dir": FOLDER,
            "file_name": path[-1],
            "content": content,
            "read_only": True,
        }
        | {
            "md5": md5(NEW_FILES[path]),
            "old_md5": md5(INITIAL_FILES[path]) if path in INITIAL_FILES else None,
        }
        for path, content in contents.items()
    )
    return list(patcher.stage(files))


def commit(patcher: Patcher, staged: list[dict]) -> str | None:
    error = next(filter(None, (file.get("error_detail") for file in staged)), None)
    archives = [{"archive_dir": FOLDER, "files": staged, "error_detail": error}]
    return next(patcher.commit(archives))["error_detail"]


def test_modified_source_leaves_archive_unchanged(patcher, tmp_path):
    assert "source" in commit(
        patcher, stage(patcher, NEW_FILES | {f"{FOLDER}/c": b"New c"})
    )
    assert read_tree_contents(tmp_path / "tree") == INITIAL_FILES


def test_file_modified_before_commit_is_not_overwritten(patcher, tmp_path):
    staged = stage(patcher)
    concurrent_writes = {f"{FOLDER}/c": b"mended by hand"}
    write_tree(tmp_path / "tree", concurrent_writes)
    assert "changed" in commit(patcher, staged)
    assert read_tree_contents(tmp_path / "tree") == INITIAL_FILES | concurrent_writes


def test_failed_commit_is_rolled_back(patcher, tmp_path, monkeypatch):
    snapshot = read_tree(tmp_path / "tree")
    staged = stage(patcher)
    original_replace = os.replace

    def fail_on_last_file(source, target):
        if target.name == "c":
            raise OSError(errno.EIO, "made-up device error")
        original_replace(source, target)

    monkeypatch.setattr(os, "replace", fail_on_last_file)
    assert "device error" in commit(patcher, staged)
    assert read_tree(tmp_path / "tree") == snapshot


def test_rollback_preserves_file_added_by_another_job(patcher, tmp_path):
    staged = stage(patcher)
    concurrent_writes = {
        f"{FOLDER}/a": NEW_FILES[f"{FOLDER}/a"],
        f"{FOLDER}/c": b"mended by hand",
    }
    write_tree(tmp_path / "tree", concurrent_writes)
    assert "not made by this run" in commit(patcher, staged)
    assert read_tree_contents(tmp_path / "tree") == INITIAL_FILES | concurrent_writes


@pytest.mark.parametrize("fatal_call", range(4))
def test_commit_retry_recovers_from_executor_loss_at_any_point(
    patcher, tmp_path, monkeypatch, fatal_call
):
    staged = stage(patcher)
    lose_executor_at(monkeypatch, fatal_call)
    with pytest.raises(ExecutorLost):
        commit(patcher, staged)
    monkeypatch.undo()
    assert commit(patcher, staged) is commit(patcher, staged) is None
    assert read_tree_contents(tmp_path / "tree") == INITIAL_FILES | NEW_FILES
