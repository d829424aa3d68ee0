"""Verification of archives against their manifests, using the file listing or checksums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from seqlake.functions import paths
from seqlake.operators.manifests import get_listed_files
from seqlake.operators.skew import skew_safe_lookup


def filter_archived_files(files: DataFrame) -> DataFrame:
    """Return the rows whose `file_path` is directly inside an archive folder."""
    return files.filter(paths.is_in_archive(col("file_path")))


def reconcile_manifests(listing: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return 'missing', 'contradictory' or 'unlisted' archived files without reading FASTQ data."""
    problem = (
        when(~col("present"), "missing")
        .when(_is_unlisted(), "unlisted")
        .when(col("listed_md5").isNull(), "contradictory")
    )
    return (
        _join_manifest_entries(listing.filter("is_file").select("file_path"), manifests)
        .select("archive_dir", "file_name", problem.alias("problem"), "n_lines")
        .filter(col("problem").isNotNull())
    )


def verify_archives(checksums: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the `status` of each archived file: 'ok', 'corrupt', 'missing' or 'unlisted'.

    `checksums` holds the current `md5` of every regular file in the archive folders. A file with
    a null `md5` is reported as 'unreadable', which does not imply that it is corrupt.
    """
    status = (
        when(~col("present"), "missing")
        .when(_is_unlisted(), "unlisted")
        .when(col("md5").isNull(), "unreadable")
        .when(col("md5") == col("listed_md5"), "ok")
        .otherwise("corrupt")
    )
    return _join_manifest_entries(checksums, manifests).select(
        "archive_dir",
        "file_name",
        status.alias("status"),
        col("md5").alias("actual_md5"),
        "listed_md5",
        "size_bytes",
    )


def find_repair_sources(verified: DataFrame, checksums: DataFrame) -> DataFrame:
    """For each corrupt or missing file, find copies in any location that match its expected MD5."""
    sources = checksums.groupBy(col("md5").alias("listed_md5")).agg(
        count("*").alias("n_sources"), F.min("file_path").alias("source_path")
    )
    files_to_repair = verified.filter(col("status").isin("corrupt", "missing"))
    return skew_safe_lookup(files_to_repair, sources, ["listed_md5"]).select(
        "archive_dir",
        "file_name",
        "status",
        col("listed_md5").alias("wanted_md5"),
        coalesce("n_sources", lit(0)).alias("n_sources"),
        "source_path",
    )


def _is_unlisted() -> Column:
    return col("n_lines") == 0


def _join_manifest_entries(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Full-join archived files to manifests, with one row per listed file or unlisted FASTQ."""
    path = col("file_path")
    return (
        filter_archived_files(files)
        .withColumn("present", lit(True))
        .join(get_listed_files(filter_archived_files(manifests)), "file_path", "full")
        .fillna({"present": False, "n_lines": 0})
        .filter(~_is_unlisted() | paths.is_fastq(path))
        .withColumns(
            {"archive_dir": paths.dirname(path), "file_name": paths.basename(path)}
        )
    )
