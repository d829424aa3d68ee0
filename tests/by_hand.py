"""Plain Python reference implementations of the landing volume jobs, computed file by file."""

import gzip
import hashlib
import io
import re
import zlib
from collections import defaultdict
from contextlib import suppress
from functools import cache, cached_property
from pathlib import Path

import pyarrow as pa

from seqlake.plans import sql
from tests import compare, samples

GZIP_ERRORS = (OSError, EOFError, zlib.error)
DAMAGE_STATUSES = ("corrupt", "missing")


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def first_line(content: bytes) -> tuple[str | None, str | None]:
    """Return (first line, error code) for gzipped content."""
    reader = gzip.GzipFile(fileobj=io.BytesIO(content))
    line = b""
    try:
        while (byte := reader.read1(1)) not in (b"", b"\r", b"\n"):
            line += byte
        return (line.decode(), None) if line or byte else (None, "EMPTY_FILE")
    except (*GZIP_ERRORS, UnicodeDecodeError):
        return None, "UNREADABLE_FILE"


def read_full_text(content: bytes) -> tuple[str, str | None]:
    """Return the integrity status and, if it is 'ok', the decompressed text."""
    if content and content[:2] != b"\x1f\x8b":
        return "not_gzip", None
    try:
        text = gzip.decompress(content).decode()
    except GZIP_ERRORS:
        return "damaged", None
    except UnicodeDecodeError:
        return "not_text", None
    return ("ok", text) if text else ("empty", None)


def split_lines(text: str) -> list[str]:
    return [line.removesuffix("\r") for line in text.removesuffix("\n").split("\n")]


def parse_records(text: str) -> list[tuple]:
    lines = split_lines(text)
    padded = lines + [None] * 3
    return [
        (start // 4 + 1, *padded[start : start + 4])
        for start in range(0, len(lines), 4)
    ]


def read_tree(folder: Path) -> dict[str, tuple[bytes, bool]]:
    """Return the content and read-only flag of each file under a folder, including hidden files."""
    return {
        f"/{file.relative_to(folder)}": (
            file.read_bytes(),
            not file.stat().st_mode & 0o222,
        )
        for file in folder.rglob("*")
        if file.is_file()
    }


@cache
def landing(tables_dir: str) -> "Landing":
    return Landing(tables_dir)


class Landing:
    """The landing volume, exposed as the main store's views so the store's SQL can be reused."""

    def __init__(
        self, tables_dir: str, requests: str = "SELECT * FROM landing_requests"
    ):
        self._connection = compare.connect(tables_dir)
        entries = self._connection.sql(
            "SELECT file_path, is_file, file_bytes FROM landing_files"
        )
        entries = [
            (path, is_file, content or b"")
            for path, is_file, content in entries.fetchall()
        ]
        self.files = {path: content for path, is_file, content in entries if is_file}
        self.folders = [path for path, is_file, _ in entries if not is_file]
        self.fastq = {
            p: c for p, c in self.files.items() if "fastq.gz" in p.rpartition("/")[2]
        }
        header_rows = []
        for path, content in self.files.items():
            line, error = first_line(content)
            header_rows.append(
                (path, line, error if error == "UNREADABLE_FILE" else None)
            )
        listing = [(path, is_file, len(content)) for path, is_file, content in entries]
        for name, rows in {"store_files": listing, "fastq_heads": header_rows}.items():
            self._connection.from_arrow(
                samples.make_arrow_table(rows, name)
            ).create_view(name)
        self._connection.sql(f"CREATE OR REPLACE VIEW archive_requests AS {requests}")

    def query(self, name: str) -> pa.Table:
        return self._connection.sql(sql.render_sql(name)).to_arrow_table()

    @cached_property
    def ready(self) -> dict[int, tuple[str, dict[str, tuple[bytes, bool]]]]:
        """The destination folder and planned files of each ready request, keyed by request ID."""
        archives, manifests = {}, {}
        for request_id, ordinal, source, folder, name in compare.to_sorted_rows(
            self.query("plan_archive")
        ):
            _, files = archives.setdefault(request_id, (folder, {}))
            files[f"{folder}/{name}"] = (self.files[source], ordinal < 4)
            if ordinal < 4:
                manifests[request_id] = (
                    manifests.get(request_id, "")
                    + f"{name}\t{md5(self.files[source])}\n"
                )
            files[manifest_path(folder)] = (manifests[request_id].encode(), False)
        return archives

    @cached_property
    def archived(self) -> dict[int, tuple[str, dict[str, tuple[bytes, bool]]]]:
        conflicts = set(self.query("find_archive_conflicts")["request_id"].to_pylist())
        return {
            request_id: plan
            for request_id, plan in self.ready.items()
            if request_id not in conflicts
        }

    @cached_property
    def archived_files(self) -> dict[str, tuple[bytes, bool]]:
        return {
            path: file
            for _, files in self.archived.values()
            for path, file in files.items()
        }

    @cached_property
    def results(self) -> list[tuple]:
        rows = []
        for request_id, _, error, warnings in compare.to_sorted_rows(
            self.query("validate_read_sets")
        ):
            if request_id in self.archived:
                folder, files = self.archived[request_id]
                n_bytes = sum(len(content) for content, _ in files.values())
                rows.append(
                    (
                        request_id,
                        "archived",
                        None,
                        warnings,
                        folder,
                        len(files),
                        n_bytes,
                    )
                )
            else:
                error = error or "ARCHIVE_EXISTS"
                rows.append((request_id, "rejected", error, warnings, None, None, None))
        return rows


def manifest_path(folder: str) -> str:
    return f"{folder}/{folder.rpartition('/')[2]}.md5"


def verify_archives(
    files: dict[str, bytes],
) -> dict[str, dict[str, tuple[str, set[str]]]]:
    """Return each file's status and manifest digests, keyed by archive folder and file name."""
    files_by_folder = defaultdict(dict)
    archives = defaultdict(dict)
    for path, content in files.items():
        folder, _, name = path.rpartition("/")
        files_by_folder[folder][name] = content
    for folder, contents in files_by_folder.items():
        if not is_archive(folder):
            continue
        expected_digests = {name: set() for name in contents if "fastq.gz" in name}
        with suppress(UnicodeDecodeError):
            manifest_text = files.get(manifest_path(folder), b"").decode()
            for line in split_lines(manifest_text):
                if match := re.fullmatch("([^\t/]+)\t([0-9a-fA-F]{32})", line):
                    expected_digests.setdefault(match[1], set()).add(match[2].lower())
        for name, digests in expected_digests.items():
            status = (
                "missing"
                if name not in contents
                else "corrupt" if digests else "unlisted"
            )
            is_ok = name in contents and digests == {md5(contents[name])}
            archives[folder][name] = ("ok" if is_ok else status, digests)
    return dict(archives)


def is_archive(folder: str) -> bool:
    return bool(re.search(r"_L[0-9]{3}\Z", folder))


class ReferenceMaintenanceCycle:
    """Simulate one cycle of repair, manifest backfill and replication on a copy of `files`."""

    def __init__(self, files: dict[str, bytes], folders: list[str], dest_dir: str):
        self.files, self._folders = dict(files), folders
        self._repaired = self._repair()
        self._manifests = self._complete_manifests()
        self._replicas = self._replicate(dest_dir)

    @property
    def results(self) -> list[tuple]:
        rows = []
        for folder, checks in sorted(verify_archives(self.files).items()):
            n_ok = sum(status == "ok" for status, _ in checks.values())
            stage_statuses = self._manifests.get(folder), self._replicas.get(
                folder.rpartition("/")[2]
            )
            manifest = self.files.get(manifest_path(folder))
            n_bytes = sum(map(len, self._held(folder).values()))
            counts = n_ok, len(checks) - n_ok, self._repaired.get(folder, 0)
            digest = None if manifest is None else md5(manifest)
            rows.append((folder, *counts, *stage_statuses, n_bytes, digest))
        return rows

    def _held(self, folder: str) -> dict[str, bytes]:
        entries = (
            (path.rpartition("/"), content) for path, content in self.files.items()
        )
        return {
            name: content for (parent, _, name), content in entries if parent == folder
        }

    def _repair(self) -> dict[str, int]:
        content_by_digest = {frozenset([md5(c)]): c for c in self.files.values()}
        counts = {}
        for folder, checks in verify_archives(self.files).items():
            damaged = {
                n: frozenset(v[1]) for n, v in checks.items() if v[0] in DAMAGE_STATUSES
            }
            if all(digests in content_by_digest for digests in damaged.values()):
                self.files |= {
                    f"{folder}/{name}": content_by_digest[key]
                    for name, key in damaged.items()
                }
                counts[folder] = len(damaged)
        return counts

    def _complete_manifests(self) -> dict[str, str]:
        statuses = {}
        for folder, checks in verify_archives(self.files).items():
            unlisted = [
                name for name, (status, _) in checks.items() if status == "unlisted"
            ]
            if not unlisted:
                continue
            contents, manifest_name = (
                self._held(folder),
                manifest_path(folder).rpartition("/")[2],
            )
            expected_names = [
                f"Undetermined_S0{folder[-5:]}_{role}_001.fastq.gz"
                for role in samples.ROLES
            ]
            has_r1, has_r2, has_i1, has_i2 = (
                name in contents for name in expected_names
            )
            has_sample_sheet = any(
                "fastq.gz" not in name and name != manifest_name for name in contents
            )
            failure_conditions = {
                "damaged": any(
                    status in DAMAGE_STATUSES for status, _ in checks.values()
                ),
                "stray": any(
                    "fastq.gz" in name and name not in expected_names
                    for name in contents
                ),
                "incomplete": not (
                    has_r1 and has_r2 and has_i1 == has_i2 and has_sample_sheet
                ),
                "unproven": not all(
                    self._has_original(folder, name) for name in unlisted
                ),
            }
            statuses[folder] = next(
                filter(failure_conditions.get, failure_conditions), "written"
            )
            if statuses[folder] == "written":
                lines = (
                    f"{name}\t{md5(contents[name])}\n"
                    for name in expected_names
                    if name in contents
                )
                self.files[manifest_path(folder)] = "".join(lines).encode()
        return statuses

    def _has_original(self, folder: str, name: str) -> bool:
        run = folder.rpartition("/")[2][:-5]
        source_names = (name, name.replace(f"{folder[-4:]}_", ""))
        archived_content = self.files[f"{folder}/{name}"]
        matches = (
            path.rpartition("/")
            for path, content in self.files.items()
            if content == archived_content
        )
        return any(
            n in source_names and run in parent.split("/") and not is_archive(parent)
            for parent, _, n in matches
        )

    def _replicate(self, dest_dir: str) -> dict[str, str]:
        archives = verify_archives(self.files)
        statuses = {}
        intact = {
            f: v for f, v in archives.items() if all(s == "ok" for s, _ in v.values())
        }
        originals = sorted(
            folder for folder in archives if folder.rpartition("/")[0] != dest_dir
        )
        for name in {folder.rpartition("/")[2] for folder in originals}:
            sources = [f for f in originals if f in intact and f.endswith(f"/{name}")]
            replica = f"{dest_dir}/{name}"
            if not sources:
                statuses[name] = "no_intact_source"
            elif intact.get(replica) == intact[sources[0]]:
                statuses[name] = "in_sync"
            elif any(
                f"{path}/".startswith(f"{replica}/")
                for path in [*self.files, *self._folders]
            ):
                statuses[name] = "conflict"
            else:
                statuses[name] = "copied"
                self.files |= {
                    f"{replica}/{n}": c for n, c in self._held(sources[0]).items()
                }
        return statuses
