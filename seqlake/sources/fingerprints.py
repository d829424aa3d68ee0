"""Compare files of any size and locate their differences using byte-range hashes.

MD5 cannot be parallelized and is vulnerable to collision attacks. Instead, each byte range gets its
own SHA-256 digest so that multiple tasks can hash one file, and a Merkle tree combines the digests
into the file's fingerprint. Manifests still use MD5.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)

from seqlake.operators.skew import skew_safe_lookup
from seqlake.sources.contents import map_files, read_with_retry
from seqlake.sources.volumes import Volume
from seqlake.storage import chunks, open_content
from seqlake.workspace import materialize

RANGE_BYTES = 64 << 20

_FAN_OUT = 512
_DIGESTS_SCHEMA = (
    "file_path string, part_start bigint, start bigint, n_bytes bigint, digest string"
)
_PAIR_KEYS = ["file_path", "other_path"]


def range_digests(
    files: DataFrame, volume: Volume, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return `start`, `n_bytes` and `digest` for every byte range of each distinct `file_path`.

    If `size_bytes` is provided, a file's ranges are distributed across tasks, and the last task
    reads to the actual EOF. An empty file has one range, and an unreadable range has a null digest.
    """
    size = col("size_bytes") if "size_bytes" in files.columns else lit(0)
    offsets = sequence(
        lit(0).cast("bigint"), greatest(size - 1, lit(0)), lit(range_bytes)
    )
    remaining_bytes = size - col("part_start")
    parts = files.withColumn("part_start", explode(offsets)).select(
        "file_path",
        "part_start",
        when(remaining_bytes > range_bytes, col("part_start") + range_bytes).alias(
            "part_end"
        ),
        least(remaining_bytes, lit(range_bytes)).alias("size_bytes"),
    )
    return hash_parts(parts, volume, range_bytes)


def fingerprint_files(
    files: DataFrame, volume: Volume, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Compute each file's `size_bytes`, `n_ranges` and `fingerprint` (null if unreadable).

    Each intermediate node is the SHA-256 of up to 512 hex range digests, and the fingerprint is the
    SHA-256 of those nodes. Fingerprints are only comparable if they use the same `range_bytes`.
    """
    sorted_digests = sort_array(collect_list(struct("start", "digest")))["digest"]
    has_all_digests = F.count("digest") == F.count("*")
    parent_aggs = (
        F.min("start").alias("start"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_ranges").alias("n_ranges"),
        when(has_all_digests, sha2(array_join(sorted_digests, ""), 256)).alias(
            "digest"
        ),
    )
    return (
        range_digests(files, volume, range_bytes)
        .withColumn("n_ranges", lit(1))
        .groupBy("file_path", expr(f"start div {range_bytes * _FAN_OUT}"))
        .agg(*parent_aggs)
        .groupBy("file_path")
        .agg(*parent_aggs)
        .selectExpr(
            "file_path", "n_bytes as size_bytes", "n_ranges", "digest as fingerprint"
        )
    )


def fingerprint_candidates(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    volume: Volume,
    range_bytes: int = RANGE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Filter each DataFrame to files with a candidate match in the other and add `fingerprint`.

    Candidates match on `join_keys`, and on `size_bytes` if both DataFrames have it. Only candidates
    are opened, each is hashed once, and semi joins avoid generating every matching pair.
    """
    size_cols = (
        ["size_bytes"]
        if all("size_bytes" in df.columns for df in (left, right))
        else []
    )
    join_keys = [*join_keys, *size_cols]
    left = materialize(
        skew_safe_lookup(left, right.select(join_keys).distinct(), join_keys, "semi")
    )
    right = materialize(
        skew_safe_lookup(right, left.select(join_keys).distinct(), join_keys, "semi")
    )
    files = left.select("file_path", *size_cols).union(
        right.select("file_path", *size_cols)
    )
    fingerprints = fingerprint_files(
        files.dropDuplicates(["file_path"]), volume, range_bytes
    )
    fingerprints = materialize(fingerprints.select("file_path", "fingerprint").dropna())
    return tuple(
        skew_safe_lookup(df, fingerprints, ["file_path"], "inner")
        for df in (left, right)
    )


def locate_differences(
    pairs: DataFrame, volume: Volume, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Report how much and where each distinct (`file_path`, `other_path`) pair differs.

    `n_ranges` counts the ranges of the longer file, and `n_differing` those not verified as equal.
    `first_difference` is the offset of the first byte not verified as equal, or null if the files
    match. It is found by repeatedly subdividing and rehashing only the first differing range.
    """
    pairs = materialize(pairs.select(_PAIR_KEYS).distinct())
    pair_files = pairs.select(*_PAIR_KEYS, explode(array(*_PAIR_KEYS)).alias("side"))
    files = materialize(
        volume.find(pair_files.select(col("side").alias("file_path"))).drop("content")
    )
    digests = range_digests(files, volume, range_bytes).drop("part_start")
    summary = current_diffs = materialize(
        _compare_digests(pair_files, digests, ["side"])
    )
    while range_bytes > 1:
        pair_files = current_diffs.dropna().select(
            *_PAIR_KEYS,
            explode(array(*_PAIR_KEYS)).alias("side"),
            col("first_difference").alias("part_start"),
        )
        range_cols = {
            "part_end": col("part_start") + range_bytes,
            "size_bytes": lit(range_bytes),
        }
        parts = (
            pair_files.selectExpr("side as file_path", "part_start")
            .distinct()
            .withColumns(range_cols)
        )
        range_bytes = -(-range_bytes // _FAN_OUT)
        digests = hash_parts(parts, volume, range_bytes)
        current_diffs = materialize(
            _compare_digests(pair_files, digests, ["side", "part_start"])
        )
    diff_offsets = current_diffs.select(*_PAIR_KEYS, "first_difference")
    return summary.drop("first_difference").join(diff_offsets, _PAIR_KEYS, "left")


def hash_parts(parts: DataFrame, volume: Volume, range_bytes: int) -> DataFrame:
    """Hash each byte range from `part_start` to `part_end`, or to EOF if `part_end` is null."""

    def hash_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            hash_ranges = partial(
                _pieces, start=row["part_start"], end=row["part_end"], step=range_bytes
            )
            try:
                digest_rows = read_with_retry(hash_ranges, row["content"])
            except OSError:
                digest_rows = [{"start": row["part_start"]}]
            part_key = {"file_path": row["file_path"], "part_start": row["part_start"]}
            yield from (part_key | digest_row for digest_row in digest_rows)

    return map_files(volume.with_content(parts), hash_rows, _DIGESTS_SCHEMA)


def _compare_digests(
    pair_files: DataFrame, digests: DataFrame, join_keys: list[str]
) -> DataFrame:
    is_equal = (F.count("digest") == 2) & (F.min("digest") == F.max("digest"))
    diff_offset = when(~col("is_equal"), coalesce("start", lit(0)))
    return (
        pair_files.join(
            digests.withColumnRenamed("file_path", "side"), join_keys, "left"
        )
        .groupBy(*_PAIR_KEYS, "start")
        .agg(is_equal.alias("is_equal"))
        .groupBy(_PAIR_KEYS)
        .agg(
            F.count("start").alias("n_ranges"),
            F.count(when(~col("is_equal"), col("start"))).alias("n_differing"),
            F.min(diff_offset).alias("first_difference"),
        )
    )


def _pieces(content: bytes | str, start: int, end: int | None, step: int) -> list[dict]:
    digest_rows = []
    with open_content(content) as stream:
        stream.seek(start)
        for offset in count(start, step) if end is None else range(start, end, step):
            digest, n_bytes = _sha256(stream, step)
            if n_bytes or not digest_rows:
                digest_rows.append(
                    {"start": offset, "n_bytes": n_bytes, "digest": digest}
                )
            if n_bytes < step:
                break
    return digest_rows


def _sha256(stream: BinaryIO, max_bytes: int) -> tuple[str, int]:
    sha256, length = hashlib.sha256(), 0
    for chunk in chunks(stream, max_bytes):
        sha256.update(chunk)
        length += len(chunk)
    return sha256.hexdigest(), length
