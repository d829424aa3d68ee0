"""Jobs that build a catalog from the store's listing and FASTQ headers, and run per-file checks."""

import warnings
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from seqlake.functions import headers
from seqlake.operators import catalog, checks
from seqlake.plans.site import Site
from seqlake.sinks.stored_catalog import StoredCatalog
from seqlake.sources import machine_types
from seqlake.workspace import resolve_output_dir, write_table

# Default start of the second batch for incremental jobs that run in two batches.
SECOND_BATCH_FROM = datetime(2025, 10, 1, tzinfo=timezone.utc)


def load_machine_types(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean every download of the machine-type list and warn about unusable revisions.

    Writes all revisions to the `machine_type_history` table and the latest to `machine_types`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "machine-types")
    downloads = Site(spark, tables_dir).table("machine_type_files")
    history = write_table(
        machine_types.clean_downloads(downloads), f"{output_dir}/machine_type_history"
    )
    unusable_revision = when(col("is_fallback"), col("revision"))
    current, last_unusable = history.agg(
        F.max("revision"), F.max(unusable_revision)
    ).first()
    if last_unusable is not None and last_unusable == current:
        machine_types.warn_of_fallback(f"revision {current} is unusable")
    elif last_unusable is not None:
        message = f"The history has built-in rows for revision {last_unusable}, which is unusable."
        warnings.warn(
            f"{message} Revision {current} is in use.", RuntimeWarning, stacklevel=2
        )
    if current is None:
        machine_types.warn_of_fallback("the list was never downloaded")
        lookup_table = machine_types.explode_built_in_types(spark.range(1)).drop("id")
    else:
        lookup_table = history.filter(col("revision") == current).drop("revision")
    write_table(lookup_table, f"{output_dir}/machine_types")
    return history


def parse_run_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the registry's run names into date, instrument, number, flowcell and machine type."""
    site = Site(spark, tables_dir)
    return catalog.parse_run_names(
        site.table("run_registrations"), site.machine_types
    ).select(
        "registration_id",
        "run_date",
        *(
            col(f"folder_{name}").alias(name)
            for name in (*headers.RUN_FIELDS, "machine_type")
        ),
        col("run_error").alias("error_code"),
    )


def parse_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the first line of every FASTQ file into its eight fields."""
    return catalog.parse_headers(Site(spark, tables_dir).heads).select(
        "file_path", *catalog.HEADER_COLUMNS, col("header_error").alias("error_code")
    )


def attach_machine_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the machine type of the instrument in each file's header."""
    site = Site(spark, tables_dir)
    enriched = catalog.attach_machine_type(
        catalog.parse_headers(site.heads), site.machine_types
    )
    instrument_code = headers.instrument_code(col("instrument")).alias(
        "instrument_code"
    )
    return enriched.select("file_path", "instrument", instrument_code, "machine_type")


def locate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the outermost run folder in the path of each FASTQ file."""
    site = Site(spark, tables_dir)
    return catalog.locate_runs(
        catalog.filter_fastq_files(site.listing), site.machine_types
    ).select(
        "file_path", "run_name", "run_dir", col("locate_error").alias("error_code")
    )


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the lane and role from each FASTQ file name."""
    site = Site(spark, tables_dir)
    files = catalog.with_heads(catalog.filter_fastq_files(site.listing), site.heads)
    return catalog.classify_files(catalog.parse_headers(files)).select(
        "file_path", "name_lane", "file_role", col("name_error").alias("error_code")
    )


def build_catalog(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalog of all FASTQ files in the store.

    Writes all rows to the `catalog` table. Rows with an error are also written to `quarantine`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "catalog")
    files = write_table(Site(spark, tables_dir).catalog, f"{output_dir}/catalog")
    write_table(files.filter(col("error_code").isNotNull()), f"{output_dir}/quarantine")
    return files


def merge_catalog_changes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    second_batch_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Write the initial catalog and merge the change feed into it in two batches."""
    site = Site(spark, tables_dir)
    stored_catalog = StoredCatalog(
        spark, resolve_output_dir(spark, output_dir, "catalog")
    )
    stored_catalog.start_from(site.catalog)
    in_first_batch = col("received_at") < lit(second_batch_from)
    for batch_id, batch_filter in enumerate((in_first_batch, ~in_first_batch)):
        stored_catalog.merge(
            site.events.filter(batch_filter), site.machine_types, batch_id
        )
    return stored_catalog.read().select(
        "file_path", "size_bytes", "header_label", "run_name", "error_code", "event_id"
    )


def machine_type_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files whose catalog entry differs between the previous and latest machine-type lists."""
    site = Site(spark, tables_dir)
    previous = machine_types.load_from_downloads(
        site.table("machine_type_files"), revisions_back=1
    )
    return catalog.compute_change_impact(
        site.listing, site.heads, previous, site.machine_types
    )


def check_path_vs_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the header of every usable file with its run folder and name."""
    return checks.check_path_vs_header(Site(spark, tables_dir).catalog)


def report_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each header field that does not match its file's path, with both values."""
    return checks.report_mismatches(Site(spark, tables_dir).catalog)


def check_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files whose header has no barcode, which suggests they were generated incorrectly."""
    return checks.check_barcodes(catalog.parse_headers(Site(spark, tables_dir).heads))
