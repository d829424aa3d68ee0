"""Archive destinations for file systems and object stores.

An archive is written in two phases that run in different tasks: `stage` copies one file, and
`publish` atomically commits the whole archive. Spark may run a task twice or lose it partway
through, so both phases are idempotent and can be retried from wherever the last attempt stopped.
"""

import copy
import errno
import os
import shutil
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, suppress
from datetime import timedelta
from pathlib import Path
from typing import BinaryIO, NamedTuple

from pyarrow import fs

from seqlake.functions.paths import MANIFEST_SUFFIX
from seqlake.sinks.whole_files import write_in_groups, write_resumably, write_whole
from seqlake.storage import compute_md5_and_size, mounted_path, open_content, resolve

_POLL_SECONDS = 0.01


class ArchiveExists(Exception):
    """The archive folder already exists or is claimed by another job."""


class UnsupportedDestination(ValueError):
    """The location cannot provide the guarantees of the requested destination type."""


class Archive(NamedTuple):
    """An archive folder to write. `ticket` uniquely identifies the request across all jobs."""

    folder: str
    ticket: str

    @property
    def manifest_name(self) -> str:
        return self.folder.rpartition("/")[2] + MANIFEST_SUFFIX


class Destination(ABC):
    """Base class for target storage. Paths start with a slash and are resolved under `base`."""

    def __init__(self, base: str = ""):
        self.base = base

    def location(self, path: str) -> str:
        if ".." in path.split("/") or not path.startswith("/"):
            raise ValueError(f"not a plain absolute path: {path}")
        return self.base + path

    def in_groups(
        self, rows: Iterable[dict], process_row: Callable[["Destination", dict], None]
    ) -> Iterator[tuple[dict, OSError | None]]:
        """Call `process_row(destination, row)` for each row, to batch `stage` or `prepare` writes.

        A row's writes are committed only once the row has been yielded without an error.
        """
        for row in rows:
            process_row(self, row)
            yield row, None

    def prepare(self, archive: Archive, manifest: bytes) -> None:
        """Optionally run part of `publish` in advance, without making the archive visible."""

    @abstractmethod
    def put(self, path: str, source: BinaryIO) -> None:
        """Write a standalone file outside any archive, unless the path already exists."""

    @abstractmethod
    def has(self, archive: Archive) -> bool:
        """Return whether the archive folder is permanently occupied."""

    @abstractmethod
    def stage(
        self, archive: Archive, name: str, source: BinaryIO, read_only: bool
    ) -> tuple[str, int]:
        """Copy one file of an unpublished archive and return its MD5 and size."""

    @abstractmethod
    def publish(
        self, archive: Archive, sizes: dict[str, int], manifest: bytes
    ) -> dict[str, int]:
        """Commit a staged archive and return the size of each file in it."""

    @abstractmethod
    def abandon(self, archive: Archive, discard: bool) -> None:
        """Abort an unpublished archive so that it does not block other jobs.

        `discard` means the current run staged the files, so they are safe to delete.
        """


def create_destination(base: str) -> Destination:
    """Create a destination for standalone files at any location.

    For archives, the two types offer different guarantees, so the caller must choose explicitly.
    """
    return (
        ObjectDestination(base)
        if mounted_path(base) is None
        else FolderDestination(base)
    )


class FolderDestination(Destination):
    """A POSIX file system mounted on every executor.

    Files are staged in a hidden sibling folder, which is atomically renamed to publish the archive.
    An interrupted copy resumes after its last complete range of `range_bytes`.
    """

    def __init__(self, base: str = "", range_bytes: int = 256 << 20):
        if mounted_path(base) is None:
            raise UnsupportedDestination(
                f"{base} has no file modes or folder renames. Archive to it as an object store."
            )
        super().__init__(base)
        self.range_bytes = range_bytes
        self._write = write_whole

    def in_groups(
        self, rows: Iterable[dict], process_row: Callable[[Destination, dict], None]
    ) -> Iterator[tuple[dict, OSError | None]]:
        batch_destination = copy.copy(self)

        def process_with_writer(write: Callable, row: dict) -> None:
            batch_destination._write = write
            process_row(batch_destination, row)

        return write_in_groups(rows, process_with_writer)

    def mounted(self, path: str) -> Path:
        return Path(mounted_path(self.location(path)))

    def holds(self, location: str) -> bool:
        """Return whether a location is under the base path."""
        path = mounted_path(location)
        return path is not None and Path(path).resolve().is_relative_to(
            self.mounted("/").resolve()
        )

    def has(self, archive: Archive) -> bool:
        return os.path.lexists(self.mounted(archive.folder))

    def put(self, path: str, source: BinaryIO) -> None:
        target = self.mounted(path)
        target.parent.mkdir(parents=True, exist_ok=True)
        if not target.exists():
            write_whole(target, source, via=target.parent)

    def stage(
        self, archive: Archive, name: str, source: BinaryIO, read_only: bool
    ) -> tuple[str, int]:
        target, staging, _ = self._folders(archive)
        if os.path.lexists(target):
            raise ArchiveExists(archive.folder)
        path, temp_dir = staging / name, target.parent
        with suppress(FileNotFoundError), open(path, "rb") as staged_file:
            return compute_md5_and_size(staged_file)
        # Even a redundant `mkdir` locks the parent directory, which all tasks may share.
        if not staging.is_dir():
            staging.mkdir(parents=True, exist_ok=True)
        return write_resumably(
            path, source, temp_dir, read_only, self.range_bytes, self._write
        )

    def prepare(self, archive: Archive, manifest: bytes) -> None:
        target, staging, _ = self._folders(archive)
        if staging.is_dir():
            self._write(
                staging / archive.manifest_name, open_content(manifest), target.parent
            )

    def publish(
        self, archive: Archive, sizes: dict[str, int], manifest: bytes
    ) -> dict[str, int]:
        target, staging, sealed = self._folders(archive)
        expected = sizes | {archive.manifest_name: len(manifest)}
        # A missing folder was already renamed by another attempt of this task.
        with suppress(FileNotFoundError):
            if sizes.items() <= (staged_sizes := _sizes_in(staging)).items():
                path = staging / archive.manifest_name
                if (
                    archive.manifest_name not in staged_sizes
                    or path.read_bytes() != manifest
                ):
                    write_whole(path, open_content(manifest), target.parent)
                # The sealed name tells a retry that an empty target is this job's own claim.
                staging.rename(sealed)
                self._move_into_place(archive, claim=True)
        if os.path.lexists(sealed):
            with suppress(FileNotFoundError):
                self._move_into_place(archive, claim=False)
        actual = _sizes_in(target)
        if (
            actual == expected
            and (target / archive.manifest_name).read_bytes() == manifest
        ):
            return actual
        if os.path.lexists(target):
            raise ArchiveExists(archive.folder)
        raise OSError(f"the staged files of {archive.folder} were lost")

    def abandon(self, archive: Archive, discard: bool) -> None:
        _, staging, _ = self._folders(archive)
        if discard and staging.exists():
            shutil.rmtree(staging)

    def _move_into_place(self, archive: Archive, claim: bool) -> None:
        """Rename the sealed folder to the target.

        A rename would replace another job's empty folder, so the target is claimed first.
        """
        target, staging, sealed = self._folders(archive)
        try:
            with ExitStack() as on_failure:
                if claim:
                    target.mkdir()
                    on_failure.callback(_release_claim, target)
                sealed.rename(target)
                on_failure.pop_all()
        except OSError as error:
            sealed.rename(staging)
            if error.errno in (errno.EEXIST, errno.ENOTEMPTY, errno.ENOTDIR):
                raise ArchiveExists(archive.folder) from error
            raise

    def _folders(self, archive: Archive) -> tuple[Path, Path, Path]:
        target = self.mounted(archive.folder)
        hidden = (
            target.with_name(f".{archive.ticket}.{state}")
            for state in ("staging", "sealed")
        )
        return target, *hidden


class ObjectDestination(Destination):
    """An object store or other storage without file modes or folder renames.

    Files are uploaded directly to their final keys. The manifest is written last and acts as the
    commit marker. Jobs lock archives with claim objects in `_claims/`, next to the archive folders.
    A claim is active while its object is empty. An aborting job releases it by writing content to
    it, and the next job overwrites whatever was uploaded. Each upload renews its claim; one not
    renewed within `lease` (e.g. after a job is killed) expires and can be taken over. Jobs racing
    for an unclaimed archive run a leader election with exactly one winner.

    Objects are never deleted. If a folder contains objects that are not in the plan, publishing
    fails with an error listing them.
    """

    def __init__(
        self,
        base: str = "",
        lease: timedelta = timedelta(hours=24),
        ballot_life: timedelta = timedelta(minutes=2),
    ):
        super().__init__(base)
        self.lease = lease
        self.ballot_life = ballot_life

    def has(self, archive: Archive) -> bool:
        return self._exists(f"{archive.folder}/{archive.manifest_name}")

    def put(self, path: str, source: BinaryIO) -> None:
        if not self._exists(path):
            self._upload(path, source)

    def stage(
        self, archive: Archive, name: str, source: BinaryIO, read_only: bool
    ) -> tuple[str, int]:
        self._claim(archive)
        return self._upload(f"{archive.folder}/{name}", source)

    def publish(
        self, archive: Archive, sizes: dict[str, int], manifest: bytes
    ) -> dict[str, int]:
        actual = self._sizes_in(archive.folder)
        is_claimed = self._sizes_in(self._claims_of(archive)).get(archive.ticket) == 0
        if not (is_claimed and sizes.items() <= actual.items()):
            raise OSError(f"the upload of {archive.folder} was lost or given up")
        if extra := sorted(actual.keys() - sizes.keys() - {archive.manifest_name}):
            raise OSError(
                f"{archive.folder} holds objects of another upload: {', '.join(extra)}"
            )
        if actual.get(archive.manifest_name) != len(manifest):
            self._upload(
                f"{archive.folder}/{archive.manifest_name}", open_content(manifest)
            )
        return self._sizes_in(archive.folder)

    def abandon(self, archive: Archive, discard: bool) -> None:
        claim_path = f"{self._claims_of(archive)}/{archive.ticket}"
        if self._exists(claim_path):
            self._upload(claim_path, open_content(b"released"))

    def _claim(self, archive: Archive) -> None:
        """Acquire or renew the exclusive claim on an archive. Raise if it is unavailable."""
        prefix = self._claims_of(archive)
        objects = self._sizes_in(archive.folder)
        claims = self._list(prefix)
        claim_sizes = {claim.base_name: claim.size for claim in claims}
        if archive.manifest_name in objects or (objects and not claim_sizes):
            raise ArchiveExists(archive.folder)
        if claim_sizes.get(archive.ticket):
            raise OSError(f"the claim on {archive.folder} was given up or taken over")
        for claim in claims:
            is_stale = (
                time.time() - claim.mtime.timestamp() >= self.lease.total_seconds()
            )
            if claim.size == 0 and claim.base_name != archive.ticket and is_stale:
                self._upload(f"{prefix}/{claim.base_name}", open_content(b"expired"))
        if archive.ticket in claim_sizes:
            self._upload(f"{prefix}/{archive.ticket}", open_content(b""))
        while not (holders := self._holders(archive)):
            self._stand_for(archive)
        if holders != [archive.ticket]:
            raise ArchiveExists(
                f"{archive.folder} is claimed in {prefix} by {', '.join(holders)}"
            )

    def _stand_for(self, archive: Archive) -> None:
        """Run one round of leader election, using only storage writes and listings.

        A task writes a ballot and may write its claim only if it sees no other active ballot. Of
        any two competing tasks, at least one sees the other, which ensures mutual exclusion. A task
        that sees a lower ballot ID withdraws while the lowest waits, which ensures progress. A lost
        task's ballot expires after `ballot_life`.
        """
        prefix = f"{self._claims_of(archive)}.ballots"
        ballot_id = uuid.uuid4().hex
        self._upload(f"{prefix}/{ballot_id}", open_content(b""))
        posted_at = time.monotonic()
        backoff = _POLL_SECONDS

        def list_competing_ballots() -> list[str]:
            mtimes = {b.base_name: b.mtime for b in self._list(prefix) if b.size == 0}
            # Measure ballot age with the storage clock to tolerate local clock skew.
            now = mtimes.pop(ballot_id) + timedelta(
                seconds=time.monotonic() - posted_at
            )
            return [
                ballot
                for ballot, mtime in mtimes.items()
                if now - mtime < self.ballot_life
            ]

        try:
            while (competing_ids := list_competing_ballots()) and ballot_id < min(
                competing_ids
            ):
                time.sleep(backoff)
                backoff = min(2 * backoff, 1.0)
            # After a long wait, other tasks may soon treat this ballot as expired too.
            is_fresh = (
                time.monotonic() - posted_at < self.ballot_life.total_seconds() / 2
            )
            if is_fresh and not competing_ids and not self._holders(archive):
                self._upload(
                    f"{self._claims_of(archive)}/{archive.ticket}", open_content(b"")
                )
        finally:
            self._upload(f"{prefix}/{ballot_id}", open_content(b"withdrawn"))
        if competing_ids:
            time.sleep(_POLL_SECONDS)

    def _holders(self, archive: Archive) -> list[str]:
        claims = self._list(self._claims_of(archive))
        return sorted(claim.base_name for claim in claims if claim.size == 0)

    def _claims_of(self, archive: Archive) -> str:
        parent, _, name = archive.folder.rpartition("/")
        return f"{parent}/_claims/{name}.claim"

    def _exists(self, path: str) -> bool:
        file_system, key = resolve(self.location(path))
        return file_system.get_file_info(key).type != fs.FileType.NotFound

    def _sizes_in(self, folder: str) -> dict[str, int]:
        return {info.base_name: info.size for info in self._list(folder)}

    def _list(self, folder: str) -> list[fs.FileInfo]:
        file_system, key = resolve(self.location(folder))
        # `allow_not_found` would still raise if another task creates the folder concurrently.
        try:
            return file_system.get_file_info(fs.FileSelector(key))
        except FileNotFoundError:
            return []

    def _upload(self, path: str, source: BinaryIO) -> tuple[str, int]:
        file_system, key = resolve(self.location(path))
        if file_system.type_name not in ("s3", "gcs"):
            file_system.create_dir(key.rpartition("/")[0])
        with file_system.open_output_stream(key, compression=None) as target:
            return compute_md5_and_size(source, target)


def _release_claim(claimed: Path) -> None:
    """Remove the folder that this task just created, if it is still empty."""
    with suppress(OSError):
        claimed.rmdir()


def _sizes_in(folder: Path) -> dict[str, int]:
    try:
        with os.scandir(folder) as entries:
            return {entry.name: entry.stat().st_size for entry in entries}
    except (FileNotFoundError, NotADirectoryError):
        return {}
