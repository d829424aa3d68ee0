"""Tests for staging and publishing archives under task failures, retries and concurrent jobs."""

import errno
import io
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count
from threading import Barrier

import pytest

from seqlake.sinks.destinations import (
    Archive,
    ArchiveExists,
    FolderDestination,
    ObjectDestination,
    UnsupportedDestination,
    create_destination,
)
from seqlake.storage import open_content
from tests.by_hand import read_tree, md5

FOLDER = "/vault/new/run_L001"
OURS = Archive(FOLDER, "ours")
RIVAL = Archive(FOLDER, "rival")
COMPLETE_ARCHIVE = {
    "reads": b"ours",
    "sheet": b"ours",
    "run_L001.md5": b"manifest of ours",
}

parametrize_destinations = pytest.mark.parametrize(
    "kind", [FolderDestination, ObjectDestination]
)


def stage(destination, archive, name):
    return destination.stage(
        archive, name, io.BytesIO(archive.ticket.encode()), name == "reads"
    )


def publish(destination, archive):
    sizes = dict.fromkeys(["reads", "sheet"], len(archive.ticket))
    return destination.publish(archive, sizes, f"manifest of {archive.ticket}".encode())


def write(destination, archive):
    for name in ("reads", "sheet"):
        stage(destination, archive, name)
    return publish(destination, archive)


def archived(base, folder=FOLDER):
    return {
        path[1:]: content for path, (content, _) in read_tree(base / folder[1:]).items()
    }


class ExecutorLost(BaseException):
    """Simulated executor failure."""


def lose_executor_at(monkeypatch, fatal_call: int) -> None:
    """Make mutating filesystem calls raise ExecutorLost, starting at call index `fatal_call`."""
    call_counter = count()

    def inject_failure(func):
        def wrapper(*args, **kwargs):
            if next(call_counter) >= fatal_call:
                raise ExecutorLost
            return func(*args, **kwargs)

        return wrapper

    for name in ("mkdir", "rename", "replace", "rmdir", "unlink", "chmod", "fsync"):
        monkeypatch.setattr(os, name, inject_failure(getattr(os, name)))


@pytest.mark.parametrize("fatal_call", range(18))
def test_task_retry_recovers_from_executor_loss_at_any_point(
    tmp_path, monkeypatch, fatal_call
):
    destination = FolderDestination(str(tmp_path))
    tasks = [
        lambda: stage(destination, OURS, "reads"),
        lambda: stage(destination, OURS, "sheet"),
        lambda: publish(destination, OURS),
    ]
    lose_executor_at(monkeypatch, fatal_call)
    for task in tasks:
        try:
            task()
        except ExecutorLost:
            monkeypatch.undo()
            assert archived(tmp_path) in ({}, COMPLETE_ARCHIVE)
            task()
    assert archived(tmp_path) == COMPLETE_ARCHIVE
    assert (tmp_path / FOLDER[1:] / "reads").stat().st_mode & 0o777 == 0o444


@parametrize_destinations
def test_stage_and_publish_are_idempotent(tmp_path, kind):
    destination = kind(str(tmp_path))
    for _ in range(2):
        assert stage(destination, OURS, "reads") == (md5(b"ours"), 4)
    assert write(destination, OURS) == publish(destination, OURS)
    with pytest.raises(ArchiveExists):
        stage(destination, OURS, "reads")
    assert archived(tmp_path) == COMPLETE_ARCHIVE


@parametrize_destinations
def test_concurrent_task_attempts_all_succeed(tmp_path, kind):
    destination = kind(str(tmp_path))
    with ThreadPoolExecutor(4) as pool:
        for trial in range(100):
            archive = Archive(f"/vault/{trial}/run_L001", "ours")
            list(
                pool.map(
                    stage, [destination] * 4, [archive] * 4, ["reads", "sheet"] * 2
                )
            )
            list(pool.map(publish, [destination] * 4, [archive] * 4))
            assert archived(tmp_path, archive.folder) == COMPLETE_ARCHIVE


@parametrize_destinations
def test_only_one_concurrent_job_publishes_to_a_directory(tmp_path, kind):
    destination = kind(str(tmp_path))

    def try_write(archive):
        try:
            return bool(write(destination, archive))
        except ArchiveExists:
            return False

    with ThreadPoolExecutor(4) as pool:
        for trial in range(100):
            archives = [
                Archive(f"/vault/{trial}/run_L001", f"job{job}") for job in range(4)
            ]
            winners = [
                archive
                for archive, ok in zip(archives, pool.map(try_write, archives))
                if ok
            ]
            assert len(winners) == 1
            for winner in winners:
                contents = archived(tmp_path, winner.folder).values()
                assert all(
                    content.endswith(winner.ticket.encode()) for content in contents
                )


@pytest.mark.parametrize("occupy", ["mkdir", "touch"])
def test_target_created_during_staging_is_not_overwritten(tmp_path, occupy):
    destination = FolderDestination(str(tmp_path))
    target = tmp_path / FOLDER[1:]
    stage(destination, OURS, "reads")
    stage(destination, OURS, "sheet")
    getattr(target, occupy)()
    for _ in range(2):
        with pytest.raises(ArchiveExists):
            publish(destination, OURS)
        destination.abandon(OURS, discard=True)
    assert list(target.parent.rglob("*")) == [target]


def test_failed_rename_leaves_no_archive_directory(tmp_path, monkeypatch):
    target = tmp_path / FOLDER[1:]
    original_rename = os.rename

    def failing_rename(source, destination):
        if destination == target:
            raise OSError(errno.EIO, "made-up device error")
        original_rename(source, destination)

    monkeypatch.setattr(os, "rename", failing_rename)
    with pytest.raises(OSError, match="device error"):
        write(FolderDestination(str(tmp_path)), OURS)
    assert not target.exists()


def test_abandon_without_discard_keeps_staged_files(tmp_path):
    destination = FolderDestination(str(tmp_path))
    stage(destination, OURS, "reads")
    destination.abandon(OURS, discard=False)
    assert len(read_tree(tmp_path)) == 1


def test_object_destination_needs_no_rename_chmod_or_delete(tmp_path, monkeypatch):
    lose_executor_at(monkeypatch, 0)
    destination = ObjectDestination(str(tmp_path))
    stage(destination, RIVAL, "reads")
    with pytest.raises(OSError, match="lost"):
        publish(destination, RIVAL)
    with pytest.raises(ArchiveExists):
        stage(destination, OURS, "reads")
    assert archived(tmp_path) == {"reads": b"rival"}

    destination.abandon(RIVAL, discard=True)
    write(destination, OURS)
    assert archived(tmp_path) == COMPLETE_ARCHIVE


def test_object_destination_writes_to_remote_uri():
    destination = create_destination("mock:///bucket")
    assert write(destination, OURS) == {
        name: len(content) for name, content in COMPLETE_ARCHIVE.items()
    }
    for name, content in COMPLETE_ARCHIVE.items():
        with open_content(destination.location(f"{FOLDER}/{name}")) as stream:
            assert stream.read() == content


def test_unclaimed_objects_are_not_overwritten(tmp_path):
    destination = ObjectDestination(str(tmp_path))
    destination.put(f"{FOLDER}/reads", io.BytesIO(b"by hand"))
    with pytest.raises(ArchiveExists):
        stage(destination, OURS, "reads")


@parametrize_destinations
def test_put_never_overwrites_and_rejects_paths_outside_base(tmp_path, kind):
    destination = kind(str(tmp_path / "base"))
    destination.put("/a/file", io.BytesIO(b"first"))
    destination.put("/a/file", io.BytesIO(b"second"))
    for path in ("/../file", "file"):
        with pytest.raises(ValueError):
            destination.put(path, io.BytesIO(b""))
    assert read_tree(tmp_path) == {"/base/a/file": (b"first", False)}


def test_uri_scheme_determines_destination_type():
    assert type(create_destination("file:/mnt/vault")) is FolderDestination
    assert type(create_destination("/mnt/vault")) is FolderDestination
    assert type(create_destination("s3://example-bucket/vault")) is ObjectDestination


def test_folder_destination_rejects_storage_without_file_locking():
    with pytest.raises(UnsupportedDestination):
        FolderDestination("s3://example-bucket/vault")


def test_orphaned_objects_from_another_upload_block_publish():
    destination = ObjectDestination("mock:///remains")
    stage(destination, RIVAL, "index")
    destination.abandon(RIVAL, discard=True)
    with pytest.raises(OSError, match="another upload: index"):
        write(destination, OURS)
    assert not destination.has(OURS)


def test_expired_lease_can_be_taken_over(tmp_path):
    destination = ObjectDestination(str(tmp_path))
    stage(destination, RIVAL, "reads")
    with pytest.raises(ArchiveExists, match="by rival"):
        stage(destination, OURS, "reads")
    stage(ObjectDestination(str(tmp_path), lease=timedelta(0)), OURS, "reads")
    with pytest.raises(OSError, match="taken over"):
        stage(destination, RIVAL, "sheet")
    write(destination, OURS)
    assert archived(tmp_path) == COMPLETE_ARCHIVE


class BarrierDestination(ObjectDestination):
    """Destination that blocks each task until all tasks have uploaded their first ballot."""

    def __init__(self, base: str, n_tasks: int):
        super().__init__(base)
        self._barrier = Barrier(n_tasks, timeout=60)
        self._ballots = count()

    def _upload(self, path, source):
        uploaded = super()._upload(path, source)
        if ".ballots/" in path and next(self._ballots) < self._barrier.parties:
            self._barrier.wait()
        return uploaded


def test_simultaneous_claims_elect_exactly_one_job(tmp_path):
    def try_stage(task):
        try:
            return bool(stage(destination, *task))
        except ArchiveExists:
            return False

    tasks = [
        (archive, name) for archive in (OURS, RIVAL) for name in ("reads", "sheet")
    ]
    with ThreadPoolExecutor(len(tasks)) as pool:
        for trial in range(50):
            destination = BarrierDestination(f"{tmp_path}/{trial}", len(tasks))
            reads_ok, sheet_ok, other_reads_ok, other_sheet_ok = pool.map(
                try_stage, tasks
            )
            assert reads_ok == sheet_ok != other_reads_ok == other_sheet_ok
            assert publish(destination, OURS if reads_ok else RIVAL)


@pytest.mark.parametrize("ballot", ["0", "z"])
def test_stale_ballot_only_delays_election(tmp_path, ballot):
    destination = ObjectDestination(str(tmp_path), ballot_life=timedelta(seconds=0.5))
    destination.put(f"/vault/new/_claims/run_L001.claim.ballots/{ballot}", io.BytesIO())
    write(destination, OURS)
    assert archived(tmp_path) == COMPLETE_ARCHIVE
