"""Jobs that read files on the landing volume: inspection, checksums, verification and restore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqlake.functions import paths
from seqlake.operators import catalog, checks, verification
from seqlake.plans.site import Site
from seqlake.sinks import files
from seqlake.sinks.destinations import create_destination
from seqlake.sources import contents, fingerprints
from seqlake.workspace import Scratch, materialize, resolve_output_dir, write_table

# Files on the landing volume are much smaller than those in the main store.
LANDING_MIN_FILE_SIZE = 100
LANDING_RANGE_BYTES = 4096


def scan_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the first line of every FASTQ file, flagging empty and unreadable ones."""
    heads = contents.scan_headers(_load_fastq_files(spark, tables_dir))
    return heads.select(
        "file_path", "first_line", catalog.head_error().alias("error_code")
    )


def inspect_fastq_files(
    spark: SparkSession, tables_dir: str, min_file_size: int = LANDING_MIN_FILE_SIZE
) -> DataFrame:
    """Open every FASTQ file and report its identity, archive name and per-file checks."""
    heads = contents.scan_headers(_load_fastq_files(spark, tables_dir))
    return checks.inspect_files(
        heads, Site(spark, tables_dir).machine_types, min_file_size
    )


def checksum_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the MD5 checksum of every file's raw bytes."""
    return contents.checksum_files(
        Site(spark, tables_dir).landing.entries.filter("is_file")
    )


def fingerprint_files(
    spark: SparkSession, tables_dir: str, range_bytes: int = LANDING_RANGE_BYTES
) -> DataFrame:
    """Compute a collision-resistant fingerprint per file: a SHA-256 hash tree over byte ranges."""
    volume = Site(spark, tables_dir).landing
    return fingerprints.fingerprint_files(
        volume.table.filter("is_file"), volume, range_bytes
    )


def check_gzip_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully decompress every FASTQ file to detect corruption beyond the first line."""
    return contents.check_gzip_integrity(_load_fastq_files(spark, tables_dir))


def unpack_fastq_records(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load intact FASTQ files into the `records` table and list the others in `quarantine`."""
    output_dir = resolve_output_dir(spark, output_dir, "records")
    with Scratch(spark) as scratch:
        blocks = scratch.keep(
            contents.inflate_intact(_load_fastq_files(spark, tables_dir))
        )
        invalid_files = blocks.filter(col("status") != "ok").select(
            "file_path", "status"
        )
        write_table(invalid_files, f"{output_dir}/quarantine")
        return write_table(contents.split_records(blocks), f"{output_dir}/records")


def verify_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the checksum of every archived file and compare it with its manifest."""
    verified = _verify_site_archives(Site(spark, tables_dir))
    return verified.select("archive_dir", "file_name", "status", "actual_md5")


def find_repair_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each corrupt or missing archived file, find an intact copy elsewhere on the volume."""
    site = Site(spark, tables_dir)
    checksums = materialize(checksum_files(spark, tables_dir))
    return verification.find_repair_sources(
        _verify_site_archives(site, checksums), checksums
    )


def restore_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore verified archived files to run folders under `<output_dir>/restored`."""
    site = Site(spark, tables_dir)
    destination = create_destination(resolve_output_dir(spark, output_dir, "restore"))
    return files.restore_archives(
        _verify_site_archives(site), site.landing, destination
    ).drop("error_detail")


def _load_fastq_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.filter_fastq_files(Site(spark, tables_dir).landing.entries)


def _verify_site_archives(site: Site, checksums: DataFrame | None = None) -> DataFrame:
    archived = verification.filter_archived_files(
        site.landing.entries.filter("is_file")
    )
    manifests = contents.read_texts(
        archived.filter(paths.is_manifest(col("file_path")))
    )
    if checksums is None:
        checksums = contents.checksum_files(archived)
    return verification.verify_archives(checksums, manifests)
