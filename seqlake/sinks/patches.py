"""Patch archives in place, committing either all of an archive's new files or none of them.

Each new file is first staged next to its archive and verified, and the file it replaces is backed
up outside the tree and verified too. No archive is modified until staging has finished for all of
them, so a damaged file can safely be the source for another. Each step is idempotent.
"""

import os
import shutil
import stat
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from seqlake.functions import paths
from seqlake.sinks.destinations import Destination, FolderDestination
from seqlake.sinks.whole_files import READ_ONLY, write_resumably, write_whole
from seqlake.sources.contents import map_files
from seqlake.storage import (
    compute_md5_and_size,
    map_rows,
    get_io_task_count,
    open_content,
)
from seqlake.workspace import materialize

_FILE_FIELDS = ("file_name", "md5", "size_bytes", "inode", "old_state")
_STAGED_SCHEMA = (
    "archive_dir string, file_name string, md5 string, size_bytes bigint, inode string, "
    "old_state array<bigint>, error_detail string"
)
_PATCHED_SCHEMA = "archive_dir string, file_path string, size_bytes bigint, md5 string, error_detail string"


@dataclass(frozen=True)
class Patcher:
    """Patches archives in `tree`, backing up each replaced file to the same path in `keeper`.

    With `locks_reads`, all FASTQ files in a patched archive become read-only, not just new ones.
    """

    tree: FolderDestination
    keeper: Destination
    locks_reads: bool = False
    ticket: str = field(default_factory=lambda: uuid.uuid4().hex, init=False)

    def stage(self, files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            try:
                file |= self._stage(file)
            except (OSError, ValueError) as error:
                file["error_detail"] = f"{type(error).__name__}: {error}"
            yield file

    def commit(self, archives: Iterator[dict]) -> Iterator[dict]:
        for archive in archives:
            folder = archive["archive_dir"]
            files = archive.pop("files")
            archive["error_detail"] = archive["error_detail"] or self._swap_all(
                folder, files
            )
            with suppress(OSError, ValueError):
                shutil.rmtree(self._staging(folder))
            for file in files:
                yield archive | file | {"file_path": f"{folder}/{file['file_name']}"}

    def _stage(self, file: dict) -> dict:
        path = f"{file['archive_dir']}/{file['file_name']}"
        target = self.tree.mounted(path)
        staging = self._staging(file["archive_dir"])
        old_state = _stat_path(target)
        if (old_state is None) != (file["old_md5"] is None):
            raise OSError(f"{path} is not what was verified")
        staging.mkdir(exist_ok=True)
        with open_content(file["content"]) as source:
            md5, size_bytes = write_resumably(
                staging / target.name,
                source,
                staging,
                file["read_only"],
                self.tree.range_bytes,
            )
        if md5 != file["md5"]:
            raise OSError(f"the source of {path} changed after it was verified")
        if old_state:
            with open(target, "rb") as original:
                self.keeper.put(path, original)
            if _compute_md5(self.keeper.location(path)) != file["old_md5"]:
                raise OSError(f"the verified bytes of {path} could not be kept")
        inode = _get_inode(staging / target.name)
        return {"size_bytes": size_bytes, "inode": inode, "old_state": old_state}

    def _swap_all(self, folder: str, files: list[dict]) -> str | None:
        """Move the staged files into place. On failure, roll back and return the error details."""
        swapped = []
        try:
            for file in files:
                self._swap(folder, file)
                swapped.append(file)
            if self.locks_reads:
                for fastq_path in self.tree.mounted(folder).glob("*fastq.gz*"):
                    if fastq_path.is_file() and not fastq_path.is_symlink():
                        fastq_path.chmod(READ_ONLY)
        except OSError as error:
            details = [f"{type(error).__name__}: {error}"]
            for file in swapped:
                try:
                    self._undo(folder, file)
                except OSError as rollback_error:
                    details.append(
                        f"{file['file_name']} stays replaced: {rollback_error}"
                    )
            return "; ".join(details)
        return None

    def _swap(self, folder: str, file: dict) -> None:
        path = f"{folder}/{file['file_name']}"
        target = self.tree.mounted(path)
        staged = self._staging(folder) / target.name
        if _stat_path(target) == file["old_state"]:
            with suppress(FileNotFoundError):
                staged.replace(target)
                return
        # Another attempt of this task may have already moved the file into place.
        if _compute_md5(self.tree.location(path)) != file["md5"]:
            raise OSError(f"{path} changed after it was verified")

    def _undo(self, folder: str, file: dict) -> None:
        path = f"{folder}/{file['file_name']}"
        target = self.tree.mounted(path)
        if file["old_state"] is None:
            # Check the inode to avoid deleting an identical file written by another job.
            if _get_inode(target) != file["inode"]:
                raise OSError(f"{path} was not made by this run")
            target.unlink()
            return
        with open_content(self.keeper.location(path)) as backup:
            write_whole(target, backup, via=target.parent.parent)
        mode, _, mtime_ns = file["old_state"]
        target.chmod(stat.S_IMODE(mode))
        os.utime(target, ns=(mtime_ns, mtime_ns))

    def _staging(self, folder: str) -> Path:
        folder_hash, _ = compute_md5_and_size(open_content(folder.encode()))
        return self.tree.mounted(folder).with_name(f".{self.ticket}{folder_hash}.patch")


def patch_archives(files: DataFrame, patcher: Patcher) -> DataFrame:
    """Write `content` to each `file_name` in an existing `archive_dir`, verified against `md5`.

    `old_md5` is the checksum of the current file, or null if there is none. Returns each file's
    `file_path`, `size_bytes` and `md5`. If an archive could not be patched, all of its files have
    an `error_detail`.
    """
    files = files.withColumn("read_only", paths.is_fastq(col("file_name")))
    staged = materialize(map_files(files, patcher.stage, _STAGED_SCHEMA))
    archives = (
        staged.repartition(get_io_task_count(staged), "archive_dir")
        .groupBy("archive_dir")
        .agg(
            sort_array(collect_list(struct(*_FILE_FIELDS))).alias("files"),
            F.max("error_detail").alias("error_detail"),
        )
    )
    return materialize(map_rows(archives, patcher.commit, _PATCHED_SCHEMA))


def _stat_path(path: Path) -> list[int] | None:
    """Return the mode, size and modification time of a path, or None if it does not exist."""
    if not os.path.lexists(path):
        return None
    stat_result = path.stat()
    return [stat_result.st_mode, stat_result.st_size, stat_result.st_mtime_ns]


def _get_inode(path: Path) -> str:
    """Return the inode number as a string, since it may overflow a signed bigint column."""
    return str(path.lstat().st_ino)


def _compute_md5(location: str) -> str:
    with open_content(location) as stream:
        return compute_md5_and_size(stream)[0]
