"""Scrub archives by verifying byte ranges against checksums recorded from intact files.

Verifying a manifest MD5 requires a single task to read the entire file, and a mismatch does not
identify the corrupt bytes. Each distinct content is therefore read in full only once, and its
per-range checksums are stored in a ledger. Later runs can split a file across tasks, verify a
subset of ranges, locate corruption without a replica, and rebuild a file from replicas that are
corrupt in different ranges.
"""

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from seqlake.functions import paths
from seqlake.operators.manifests import get_listed_files
from seqlake.operators.skew import skew_safe_lookup
from seqlake.operators.verification import filter_archived_files
from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.tables import BatchTable
from seqlake.sources.contents import map_files, read_texts, read_with_retry
from seqlake.sources.fingerprints import RANGE_BYTES, hash_parts
from seqlake.sources.volumes import FolderVolume, Volume
from seqlake.storage import chunks, map_rows, get_io_task_count, open_content
from seqlake.workspace import Scratch, materialize

OK, NOT_DUE, CORRUPT = "ok", "not_due", "corrupt"

_LEDGER_SCHEMA = "listed_md5 string, total_bytes bigint, digests array<string>"
_SALVAGED_SCHEMA = "listed_md5 string, status string, n_lost bigint, salvaged_path string, error_detail string"


def get_manifest_entries(volume: Volume, listing_df: DataFrame) -> DataFrame:
    """Return the `file_path` and `listed_md5` of each file listed in an archive manifest."""
    manifests_df = filter_archived_files(
        listing_df.filter(col("is_file") & paths.is_manifest(col("file_path")))
    )
    entries_df = get_listed_files(read_texts(volume.with_content(manifests_df)))
    return materialize(entries_df.select("file_path", "listed_md5"))


class RangeLedger:
    """Per-range SHA-256 checksums of verified file contents, keyed by MD5.

    The last range is always shorter than `range_bytes`, possibly empty, so appended data is
    detected. Replicas share one entry. The methods expect materialized DataFrames, such as the
    result of `get_manifest_entries`.
    """

    def __init__(self, spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES):
        self.range_bytes = range_bytes
        self.table = BatchTable(
            spark, f"{path}/ranges_of_{range_bytes}", _LEDGER_SCHEMA
        )

    def enroll(self, manifest_df: DataFrame, volume: Volume) -> None:
        """Record range checksums for each new MD5, using a file whose content matches it.

        One replica is read per MD5. The others are read only if it fails verification.
        """
        with Scratch(manifest_df.sparkSession) as scratch:
            new_df = scratch.keep(self.table.unseen(manifest_df.dropna(), "listed_md5"))
            new_df = scratch.keep(
                new_df.join(volume.find(new_df).drop("content"), "file_path")
            )
            primary_df = new_df.groupBy("listed_md5").agg(
                F.min("file_path").alias("file_path")
            )
            for how in ("semi", "anti"):
                replicas_df = self.table.unseen(
                    new_df.join(primary_df, "file_path", how), "listed_md5"
                )
                if not (replicas_df := scratch.keep(replicas_df)).isEmpty():
                    self.table.add(self._entries(replicas_df, volume), uuid.uuid4().hex)

    def scrub(
        self, manifest_df: DataFrame, volume: Volume, shard: int = 0, n_shards: int = 1
    ) -> DataFrame:
        """Verify every `n_shards`-th range. Any `n_shards` consecutive shards cover all bytes.

        Each file's status is 'missing', 'unproven' (its content was never verified intact),
        'corrupt', 'unreadable', 'not_due' (no ranges in this shard) or 'ok'. Of its `n_ranges`,
        `n_checked` were read and `n_damaged` failed verification. `first_damage` is the byte offset
        of the first corrupt range.
        """
        if n_shards < 1:
            raise ValueError("There must be at least one turn.")
        files_df = self._with_entries(manifest_df, volume)
        is_damaged = ~col("is_intact")
        results = self._check(files_df, volume, shard, n_shards).groupBy("file_path")
        results = results.agg(
            count("*").alias("n_due"),
            count("is_intact").alias("n_checked"),
            count_if(is_damaged).alias("n_damaged"),
            F.min(when(is_damaged, col("part_start"))).alias("first_damage"),
        )
        status = (
            when(col("is_present").isNull(), "missing")
            .when(col("n_ranges").isNull(), "unproven")
            .when(col("n_due").isNull(), NOT_DUE)
            .when(col("n_damaged") > 0, CORRUPT)
            .when(col("n_checked") < col("n_due"), "unreadable")
            .otherwise(OK)
        )
        count_cols = ["n_checked", "n_damaged"]
        return (
            files_df.join(results, "file_path", "left")
            .select(
                "file_path",
                status.alias("status"),
                "n_ranges",
                *count_cols,
                "first_damage",
            )
            .fillna(0, count_cols)
        )

    def salvage(
        self,
        manifest_df: DataFrame,
        scrub_results_df: DataFrame,
        volume: FolderVolume,
        destination: FolderDestination,
    ) -> DataFrame:
        """Rebuild corrupt or unreadable files from the intact ranges of their replicas.

        Returns a `status` per affected MD5: 'has_copy' if a fully intact replica exists, 'lost' if
        `n_lost` ranges are not intact in any replica, and otherwise 'salvaged' or 'failed'. A
        rebuilt file is written to `/<MD5>` in the destination only if its MD5 matches. Archives are
        never modified; if the destination is within their tree, the next repair finds the new file.
        """
        failed_df = scrub_results_df.filter(col("status").isin(CORRUPT, "unreadable"))
        md5s_df = (
            manifest_df.join(failed_df, "file_path", "semi")
            .select("listed_md5")
            .distinct()
        )
        replicas_df = self._with_entries(
            skew_safe_lookup(manifest_df, md5s_df, ["listed_md5"], "semi"), volume
        )
        ranges_df = materialize(
            self._check(replicas_df, volume).fillna(False, "is_intact")
        )

        replica_status_df = ranges_df.groupBy("listed_md5", "file_path").agg(
            F.min("is_intact").alias("whole")
        )
        has_copy_df = replica_status_df.groupBy("listed_md5").agg(
            F.max("whole").alias("has_copy")
        )
        location = when(col("is_intact"), concat(lit(volume.base), "file_path"))
        sorted_ranges = sort_array(
            collect_list(struct("part_start", "size_bytes", "location"))
        )
        plans_df = materialize(
            ranges_df.filter("size_bytes > 0")
            .groupBy("listed_md5", "part_start", "size_bytes")
            .agg(F.min(location).alias("location"))
            .groupBy("listed_md5")
            .agg(
                sorted_ranges.alias("pieces"),
                count_if(isnull("location")).alias("n_lost"),
            )
            .join(has_copy_df, "listed_md5", "right")
            .fillna(0, "n_lost")
        )
        repartitioned_df = plans_df.repartition(get_io_task_count(plans_df))
        return materialize(
            map_rows(
                repartitioned_df, partial(_salvage_files, destination), _SALVAGED_SCHEMA
            )
        )

    def _entries(self, files: DataFrame, volume: Volume) -> DataFrame:
        hash_files = partial(_hash_intact_files, self.range_bytes)
        intact_df = map_files(
            volume.with_content(files),
            hash_files,
            f"file_path string, {_LEDGER_SCHEMA}",
        )
        entry = min_by(struct("total_bytes", "digests"), "file_path").alias("entry")
        return (
            intact_df.groupBy("listed_md5").agg(entry).select("listed_md5", "entry.*")
        )

    def _with_entries(self, manifest_df: DataFrame, volume: Volume) -> DataFrame:
        ledger_df = self.table.read().withColumn(
            "n_ranges", F.size("digests").cast("bigint")
        )
        present_df = volume.find(manifest_df).select(
            "file_path", lit(True).alias("is_present")
        )
        files_df = manifest_df.join(present_df, "file_path", "left")
        return materialize(skew_safe_lookup(files_df, ledger_df, ["listed_md5"]))

    def _check(
        self, files: DataFrame, volume: Volume, shard: int = 0, n_shards: int = 1
    ) -> DataFrame:
        """Verify each range in the shard. `is_intact` is null for unreadable ranges."""
        offset = col("number").cast("bigint") * self.range_bytes
        expected_df = (
            files.filter("is_present")
            .select("*", posexplode("digests").alias("number", "expected"))
            .filter((crc32("file_path") + col("number")) % n_shards == shard % n_shards)
            .select(
                "file_path",
                "listed_md5",
                "expected",
                offset.alias("part_start"),
                (offset + self.range_bytes).alias("part_end"),
                least(col("total_bytes") - offset, lit(self.range_bytes)).alias(
                    "size_bytes"
                ),
            )
        )
        actual_df = hash_parts(
            expected_df.drop("listed_md5", "expected"), volume, self.range_bytes
        )
        joined_df = expected_df.join(actual_df, ["file_path", "part_start"], "left")
        is_intact = (col("digest") == col("expected")).alias("is_intact")
        return joined_df.select(
            "file_path", "listed_md5", "part_start", "size_bytes", is_intact
        )


def _hash_intact_files(range_bytes: int, files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        try:
            checksums = read_with_retry(
                partial(_compute_digests, range_bytes=range_bytes), file["content"]
            )
        except OSError:
            continue
        if checksums["md5"] == file["listed_md5"]:
            yield checksums | {name: file[name] for name in ("file_path", "listed_md5")}


def _compute_digests(content: bytes | str, range_bytes: int) -> dict:
    """Compute the file MD5 and per-range SHA-256 in one pass, so both cover the same bytes."""
    md5 = hashlib.md5(usedforsecurity=False)
    digests = []
    bytes_read = 0
    with open_content(content) as source:
        while bytes_read == len(digests) * range_bytes:
            sha256 = hashlib.sha256()
            for chunk in chunks(source, range_bytes):
                md5.update(chunk)
                sha256.update(chunk)
                bytes_read += len(chunk)
            digests.append(sha256.hexdigest())
    return {"md5": md5.hexdigest(), "total_bytes": bytes_read, "digests": digests}


def _salvage_files(
    destination: FolderDestination, plans: Iterator[dict]
) -> Iterator[dict]:
    for plan in plans:
        if plan["has_copy"] or plan["n_lost"]:
            yield plan | {"status": "has_copy" if plan["has_copy"] else "lost"}
            continue
        path = f"/{plan['listed_md5']}"
        try:
            destination.put(
                path, _ConcatenatedRangeStream(plan["pieces"] or [], plan["listed_md5"])
            )
            yield plan | {"status": "salvaged", "salvaged_path": path}
        except OSError as error:
            yield plan | {"status": "failed", "error_detail": str(error)}


class _ConcatenatedRangeStream:
    """A stream of byte ranges from multiple files that raises at EOF on an MD5 mismatch."""

    def __init__(self, parts: list[dict], md5: str):
        self._chunks = self._checked_chunks(parts, md5)

    def read(self, size: int) -> bytes:
        return next(self._chunks, b"")

    @staticmethod
    def _checked_chunks(parts: list[dict], expected_md5: str) -> Iterator[bytes]:
        md5 = hashlib.md5(usedforsecurity=False)
        for part in parts:
            with open_content(part["location"]) as source:
                source.seek(part["part_start"])
                for chunk in chunks(source, part["size_bytes"]):
                    md5.update(chunk)
                    yield chunk
        if md5.hexdigest() != expected_md5:
            raise OSError("a copy changed after its ranges were checked")
