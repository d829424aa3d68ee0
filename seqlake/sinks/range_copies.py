"""Copy files by byte range, so that each copy is parallel across tasks and resumable.

The SHA-256 of each range is known in advance. A task reads and verifies a range before writing it
to a hidden staging file next to the target. Every attempt writes the same verified bytes, so task
retries and speculative execution are safe. The staging file also serves as a checkpoint: a later
run verifies its ranges and copies the rest. It is renamed to the target once it is complete.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from seqlake.operators.skew import skew_safe_lookup
from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.whole_files import READ_ONLY
from seqlake.sources.contents import map_files, read_with_retry
from seqlake.sources.volumes import FolderVolume, Volume
from seqlake.storage import map_rows, get_io_task_count, open_content
from seqlake.workspace import Scratch, materialize

COPIED = "copied"
PRESENT = "present"
CONFLICT = "conflict"
LOST = "lost"
FAILED = "failed"

_RESUMED, _BORROWED = "resumed", "borrowed"
_RANGE_KEYS = ["target_path", "target_start"]
_RANGE_SOURCES_SCHEMA = "digest string, file_path string, start bigint"
_OUTCOMES_SCHEMA = (
    "target_path string, target_start bigint, outcome string, error_detail string"
)
_RESULTS_SCHEMA = (
    "file_path string, status string, n_ranges bigint, n_resumed bigint, n_borrowed bigint, "
    "n_lost bigint, error_detail string"
)


def copy_by_ranges(
    files: DataFrame,
    fallback_files: DataFrame,
    volume: Volume,
    destination: FolderDestination,
    range_bytes: int,
) -> DataFrame:
    """Copy each `file_path` to the destination, verified against its `total_bytes` and `digests`.

    `files` must be materialized and include a `read_only` flag. A corrupt or missing source range
    is recovered from any intact copy in `fallback_files`, which describes files the same way.

    The `status` is 'copied', 'failed', or 'lost' if `n_lost` ranges have no intact copy. Existing
    destination files are verified, never overwritten, and reported as 'present' or 'conflict'. Each
    task holds one range in memory at a time. Concurrent jobs on one destination are not supported.
    """
    with Scratch(files.sparkSession) as scratch:

        def process_ranges(df: DataFrame, source: Volume, work: Callable) -> DataFrame:
            task = partial(_map_ranges, work, destination)
            return scratch.keep(
                map_files(source.with_content(df), task, _OUTCOMES_SCHEMA)
            )

        target_columns = {"target_path": col("file_path"), "target_start": col("start")}
        ranges = _explode_ranges(files, range_bytes).withColumns(target_columns)
        outcomes = process_ranges(
            ranges, FolderVolume(destination.base), _inspect_range
        )
        pending = scratch.keep(ranges.join(outcomes, _RANGE_KEYS, "anti"))
        outcomes = outcomes.union(
            process_ranges(pending, volume, partial(_copy_range, COPIED))
        )

        missing = scratch.keep(
            pending.join(outcomes, _RANGE_KEYS, "anti").drop("file_path", "start")
        )
        if not missing.isEmpty():
            sources = scratch.keep(
                _find_verified_sources(
                    missing, _explode_ranges(fallback_files, range_bytes), volume
                )
            )
            recoverable = skew_safe_lookup(missing, sources, ["digest"], "inner")
            outcomes = outcomes.union(
                process_ranges(recoverable, volume, partial(_copy_range, _BORROWED))
            )

        summary = _summarize_outcomes(files, outcomes, range_bytes).repartition(
            get_io_task_count(files)
        )
        return materialize(
            map_rows(summary, partial(_publish, destination), _RESULTS_SCHEMA)
        )


def _n_ranges(range_bytes: int) -> Column:
    """Return a file's range count. An empty file has one range; no other range is empty."""
    return greatest(
        expr(f"(total_bytes + {range_bytes - 1}) div {range_bytes}"), lit(1)
    )


def _explode_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    digests = F.slice("digests", 1, _n_ranges(range_bytes).cast("int"))
    start = col("number").cast("bigint") * range_bytes
    size = least(col("total_bytes") - start, lit(range_bytes))
    return (
        files.select("*", posexplode(digests).alias("number", "digest"))
        .withColumns({"start": start, "size_bytes": size})
        .drop("digests", "number")
    )


def _find_verified_sources(
    missing: DataFrame, fallbacks: DataFrame, volume: Volume
) -> DataFrame:
    """Return the first verified source for each missing `digest`, reading each candidate once."""
    matches = skew_safe_lookup(
        fallbacks, missing.select("digest").distinct(), ["digest"], "semi"
    )

    def filter_intact(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row for row in rows if _read_verified_range(row["content"], row) is not None
        )

    intact = map_files(
        volume.with_content(matches), filter_intact, _RANGE_SOURCES_SCHEMA
    )
    first_source = F.min(struct("file_path", "start")).alias("first")
    return intact.groupBy("digest").agg(first_source).select("digest", "first.*")


def _summarize_outcomes(
    files: DataFrame, outcomes: DataFrame, range_bytes: int
) -> DataFrame:
    outcome_kinds = PRESENT, CONFLICT, _RESUMED, _BORROWED
    counts = outcomes.groupBy(col("target_path").alias("file_path")).agg(
        count("*").alias("n_done"),
        F.min("error_detail").alias("error_detail"),
        *(
            count_if(col("outcome") == kind).alias(f"n_{kind}")
            for kind in outcome_kinds
        ),
    )
    status = (
        when(col("n_conflict") > 0, CONFLICT)
        .when(col("error_detail").isNotNull(), FAILED)
        .when(col("n_lost") > 0, LOST)
        .when(col("n_present") > 0, PRESENT)
        .otherwise(COPIED)
    )
    n_ranges = _n_ranges(range_bytes)
    return (
        files.drop("digests")
        .join(counts, "file_path", "left")
        .fillna(0)
        .withColumns({"n_ranges": n_ranges, "n_lost": n_ranges - col("n_done")})
        .withColumn("status", status)
    )


def _map_ranges(
    work: Callable, destination: FolderDestination, ranges: Iterator[dict]
) -> Iterator[dict]:
    """Apply `work` to each range and yield any outcome. An error fails only that range's file."""
    for row in ranges:
        range_key = {name: row[name] for name in _RANGE_KEYS}
        try:
            target = destination.mounted(row["target_path"])
            if outcome := work(target, _staging_path(target, row["total_bytes"]), row):
                yield range_key | {"outcome": outcome}
        except (OSError, ValueError) as error:
            yield range_key | {"outcome": FAILED, "error_detail": str(error)}


def _inspect_range(target: Path, hidden: Path, row: dict) -> str | None:
    if not os.path.lexists(target):
        return None if _read_verified_range(str(hidden), row) is None else _RESUMED
    size_matches = target.stat().st_size == row["total_bytes"]
    return (
        PRESENT
        if size_matches and _read_verified_range(str(target), row) is not None
        else CONFLICT
    )


def _copy_range(outcome: str, target: Path, hidden: Path, row: dict) -> str | None:
    if (data := _read_verified_range(row["content"], row)) is None:
        return None
    target.parent.mkdir(parents=True, exist_ok=True)
    with open(os.open(hidden, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
        file.seek(row["target_start"])
        file.write(data)
        file.flush()
        os.fsync(file.fileno())
    return outcome


def _publish(destination: FolderDestination, files: Iterator[dict]) -> Iterator[dict]:
    """Rename complete staging files to their targets.

    Permissions are set last so that staging files stay writable if a run is interrupted.
    """
    for file in files:
        try:
            target = destination.mounted(file["file_path"])
            if file["status"] == COPIED and not os.path.lexists(target):
                # A missing staging file was already renamed by another attempt of this task.
                with suppress(FileNotFoundError):
                    _staging_path(target, file["total_bytes"]).rename(target)
            if file["status"] in (COPIED, PRESENT):
                if target.stat().st_size != file["total_bytes"]:
                    raise OSError(f"{file['file_path']} was changed by another job")
                if file["read_only"]:
                    target.chmod(READ_ONLY)
        except (OSError, ValueError) as error:
            file |= {"status": FAILED, "error_detail": str(error)}
        yield file


def _staging_path(target: Path, total_bytes: int) -> Path:
    name_hash = hashlib.sha256(os.fsencode(target.name)).hexdigest()
    return target.with_name(f".{name_hash}.{total_bytes}.ranges")


def _read_verified_range(content: bytes | str | None, row: dict) -> bytes | None:
    """Return the bytes of a range, or None on a read error or digest mismatch."""

    def read_range(content: bytes | str | None) -> bytes:
        with open_content(content) as source:
            source.seek(row["start"])
            return source.read(row["size_bytes"])

    try:
        data = read_with_retry(read_range, content)
    except OSError:
        return None
    return data if hashlib.sha256(data).hexdigest() == row["digest"] else None
