"""Record-level jobs over the unpacked FASTQ lanes."""

from pyspark.sql import DataFrame, SparkSession

from seqlake.operators import barcodes, records
from seqlake.plans.site import Site
from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.fastq import split_by_lane
from seqlake.workspace import resolve_output_dir, stage_lifetime, write_table


def check_record_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find malformed records anywhere in a file."""
    return records.check_record_format(Site(spark, tables_dir).reads)


def check_all_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every header in a file with the first one to detect mixed runs or lanes."""
    return records.check_all_headers(Site(spark, tables_dir).reads)


def check_mate_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that R2 and index files contain the same reads as their R1 file, in the same order."""
    return records.check_mate_sync(Site(spark, tables_dir).reads)


def find_repeated_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find R1 files with duplicate reads, either within the file or across files."""
    return records.find_repeated_reads(Site(spark, tables_dir).reads)


def lane_read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count reads and bases per lane, a more reliable measure of yield than file size."""
    return records.lane_read_counts(Site(spark, tables_dir).reads)


def top_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ten most frequent barcodes per lane."""
    return barcodes.top_barcodes(Site(spark, tables_dir).reads)


def approx_distinct_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct barcode count per lane, per instrument and overall."""
    return barcodes.approx_distinct_barcodes(Site(spark, tables_dir).reads)


def group_barcode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster misread barcode variants to count the true barcodes in each lane."""
    return barcodes.group_barcode_variants(Site(spark, tables_dir).reads)


def split_fastq_by_lane(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records as gzipped FASTQ files, one per source file, run and lane.

    The `outputs` table records each file's `path` under `<output_dir>/files` and any
    `error_detail`. The `quarantine` table lists source files with no lane in any header.
    """
    output_dir = resolve_output_dir(spark, output_dir, "split")
    destination = FolderDestination(f"{output_dir}/files")
    with stage_lifetime(spark):
        outputs, unlabelled_files = split_by_lane(
            Site(spark, tables_dir).reads, destination
        )
        write_table(unlabelled_files, f"{output_dir}/quarantine")
        return write_table(outputs, f"{output_dir}/outputs").drop(
            "path", "error_detail"
        )
