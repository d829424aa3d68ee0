"""Writing files on a mounted file system so that each appears whole or not at all, inside tasks."""

import ctypes
import hashlib
import os
import stat
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from itertools import chain, islice
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa

from seqlake.storage import chunks, compute_md5_and_size

READ_ONLY = 0o444

_GROUP_ROWS, _GROUP_BYTES = 4096, 64 << 20
# From so many files on, writing out their whole file system is cheaper than writing out each.
_BULK_FILES = 256
_SYNC_THREADS = 8


def write_whole(
    target: Path, source: BinaryIO, via: Path, read_only: bool = False
) -> tuple[str, int]:
    """Write a file under a name of its own in `via`, and rename it once it is safely on disk.

    Returns its MD5 and length.
    """
    partial = via / f".{uuid.uuid4().hex}.part"
    try:
        with open(partial, "xb") as copy:
            result = compute_md5_and_size(source, copy)
            _sync(copy)
        if read_only:
            partial.chmod(READ_ONLY)
        partial.rename(target)
    except BaseException:
        partial.unlink(missing_ok=True)
        raise
    return result


def write_in_groups(
    rows: Iterable[dict], work: Callable[[Callable, dict], None]
) -> Iterator[tuple[dict, OSError | None]]:
    """Call `work(write, row)` for each row, where `write` takes the place of `write_whole`.

    Waiting for the disk costs a small file far more than writing it. So the files of a bounded
    group of rows are synced together, and only then renamed. A row comes back once its files are
    in place, or with the error that kept one of them out.
    """
    rows = iter(rows)
    for first in rows:
        with closing(_WriteGroup()) as group:
            held = []
            for row in chain([first], islice(rows, _GROUP_ROWS - 1)):
                n_before = len(group.files)
                work(group.write, row)
                held.append((row, slice(n_before, len(group.files))))
                if group.n_bytes >= _GROUP_BYTES:
                    break
            errors = group.commit()
        yield from ((row, next(filter(None, errors[own]), None)) for row, own in held)


def write_resumably(
    target: Path,
    source: BinaryIO,
    via: Path,
    read_only: bool,
    range_bytes: int,
    write_short: Callable = write_whole,
) -> tuple[str, int]:
    """`write_whole`, except that an attempt which is cut off loses at most its last range.

    The unfinished copy lies in `via/.partial`. After each range it is synced and renamed, so that
    its name tells how many bytes are safe and what their MD5 is. The next attempt with the same
    target and an unchanged source reads those bytes back, which checks them and restores the state
    of the MD5, and copies only the rest. Without a `version_of` the source, no copy is resumed.
    Such a file, or one of a single range, is left to `write_short`.
    """
    version = get_file_version(source)
    if version is None or version[0] <= range_bytes:
        return write_short(target, source, via, read_only)
    stem = (
        via
        / ".partial"
        / hashlib.sha256(ascii((str(target), version)).encode()).hexdigest()
    )
    stem.parent.mkdir(exist_ok=True)
    copy = _PartialCopy.take_over(stem) or _PartialCopy.begin(stem)
    while True:
        try:
            copy.complete(source, range_bytes)
            if get_file_version(source) != version:
                raise OSError(f"the source of {target.name} changed during the copy")
            if read_only:
                copy.path.chmod(READ_ONLY)
            copy.path.rename(target)
            return copy.md5.hexdigest(), copy.length
        except OSError:
            if copy.path.exists():
                if copy.is_own:
                    copy.path.unlink()
                raise
        # A twin of this task has taken the copy over. Either may be stopped, so both must finish.
        copy = _PartialCopy.begin(stem)


def get_file_version(source: BinaryIO) -> tuple | None:
    """An open file's size and what else changes when it is rewritten, if its storage tells."""
    if isinstance(source, pa.NativeFile):
        facts = source.metadata()
        return (source.size(), *sorted(facts.items())) if facts else None
    try:
        facts = os.fstat(source.fileno())
    except OSError:
        return None
    return facts.st_size, facts.st_ino, facts.st_mtime_ns


class _WriteGroup:
    """Files that wait for their names in hidden folders, where no other task gets in their way."""

    def __init__(self):
        self.files: list[tuple[str, Path]] = []
        self.n_bytes = 0
        self._folders: dict[Path, str] = {}
        self._unnamed: set[str] = set()

    def write(
        self, target: Path, source: BinaryIO, via: Path, read_only: bool = False
    ) -> tuple[str, int]:
        if not (folder := self._folders.get(via)):
            os.mkdir(folder := f"{via}/.{uuid.uuid4().hex}.part")
            self._folders[via] = folder
        self._unnamed.add(partial := f"{folder}/{len(self._unnamed)}")
        with open(partial, "xb") as copy:
            md5, length = compute_md5_and_size(source, copy)
        if read_only:
            os.chmod(partial, READ_ONLY)
        self.files.append((partial, target))
        self.n_bytes += length
        return md5, length

    def commit(self) -> list[OSError | None]:
        """Sync and rename the files, and tell for each what went wrong."""
        if len(self.files) >= _BULK_FILES:
            _sync_filesystems(self._folders.values())
        with ThreadPoolExecutor(_SYNC_THREADS) as pool:
            errors = list(pool.map(_try_sync, (partial for partial, _ in self.files)))
        for number, (partial, target) in enumerate(self.files):
            try:
                if not errors[number]:
                    os.rename(partial, target)
                    self._unnamed.remove(partial)
            except OSError as error:
                errors[number] = error
        return errors

    def close(self) -> None:
        """Remove the group's own folders, and those of its files that got no name."""
        for partial in self._unnamed:
            with suppress(OSError):
                os.unlink(partial)
        for folder in self._folders.values():
            with suppress(OSError):
                os.rmdir(folder)


class _PartialCopy:
    """A file named `<stem>.<length>.<md5>.<attempt>`. Renaming it is what makes it one's own."""

    def __init__(self, stem: Path, is_own: bool):
        self._stem = stem
        self._attempt = uuid.uuid4().hex
        self.is_own = is_own
        self.md5 = hashlib.md5(usedforsecurity=False)
        self.length = 0
        self.path = self._name()

    @classmethod
    def begin(cls, stem: Path) -> "_PartialCopy":
        copy = cls(stem, is_own=True)
        copy.path.touch(exist_ok=False)
        return copy

    @classmethod
    def take_over(cls, stem: Path) -> "_PartialCopy | None":
        """The longest earlier copy that still has the bytes which its name promises."""
        earlier = (
            (path.name.split("."), path) for path in stem.parent.glob(f"{stem.name}.*")
        )
        for (_, length, md5, _), path in sorted(
            earlier, key=lambda found: -int(found[0][1])
        ):
            copy = cls(stem, is_own=False)
            with suppress(FileNotFoundError), open(path, "rb") as kept:
                for chunk in chunks(kept, int(length)):
                    copy._count(chunk)
                if copy.md5.hexdigest() == md5:
                    copy.path = path.rename(copy._name())
                    copy.path.chmod(copy.path.stat().st_mode | stat.S_IWUSR)
                    return copy
        return None

    def complete(self, source: BinaryIO, range_bytes: int) -> None:
        source.seek(self.length)
        with open(self.path, "r+b") as file:
            file.seek(self.length)
            while True:
                range_end = self.length + range_bytes
                for chunk in chunks(source, range_bytes):
                    file.write(chunk)
                    self._count(chunk)
                _sync(file)
                self.path = self.path.rename(self._name())
                if self.length < range_end:
                    return

    def _count(self, chunk: bytes) -> None:
        self.md5.update(chunk)
        self.length += len(chunk)

    def _name(self) -> Path:
        return self._stem.with_suffix(
            f".{self.length}.{self.md5.hexdigest()}.{self._attempt}"
        )


def _sync(file: BinaryIO) -> None:
    file.flush()
    os.fsync(file.fileno())


def _try_sync(path: str) -> OSError | None:
    try:
        _call_with_descriptor(path, os.fsync)
    except OSError as error:
        return error
    return None


def _sync_filesystems(folders: Iterable[str]) -> None:
    """Have the folders' file systems write what they have buffered, in a few large requests.

    This only saves time, where the system offers it. Each file's own sync says whether it is safe.
    """
    with suppress(OSError, AttributeError):
        for folder in {os.stat(folder).st_dev: folder for folder in folders}.values():
            _call_with_descriptor(folder, ctypes.CDLL(None).syncfs)


def _call_with_descriptor(path: str, call: Callable[[int], object]) -> None:
    descriptor = os.open(path, os.O_RDONLY)
    try:
        call(descriptor)
    finally:
        os.close(descriptor)
