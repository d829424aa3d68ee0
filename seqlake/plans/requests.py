"""Jobs that validate, plan and report on the main store's requests without copying files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from seqlake.operators import archive_plan, read_sets, request_history, validation
from seqlake.plans.cataloguing import SECOND_BATCH_FROM
from seqlake.plans.site import Site
from seqlake.sources.clustered import CLUSTERED_STORE, ClusteredStore
from seqlake.workspace import resolve_output_dir, write_table


def expand_read_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the expected files for each request: R1, R2 and optionally I1 and I2."""
    members = Site(spark, tables_dir).members
    return members.select("request_id", "ordinal", "member_role", "file_path")


def resolve_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every expected file in the store to report all missing and invalid files at once."""
    site = Site(spark, tables_dir)
    resolved = read_sets.resolve_members(
        site.members, site.listing, site.heads, site.machine_types
    )
    return resolved.select(
        "request_id", "ordinal", "file_path", "size_bytes", "header_label", "error_code"
    )


def check_file_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each request's existing files against its minimum file size."""
    site = Site(spark, tables_dir)
    return read_sets.check_file_sizes(site.members, site.listing)


def check_same_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the run in each companion file's header matches that of its R1 file."""
    site = Site(spark, tables_dir)
    return read_sets.check_same_run(site.members, site.heads)


def check_sample_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each request's sample sheet is a regular file."""
    site = Site(spark, tables_dir)
    return (
        read_sets.check_sample_sheets(site.requests, site.listing)
        .select("request_id", "sample_sheet", "sheet_ok", "sheet_bytes")
        .withColumnRenamed("sheet_bytes", "size_bytes")
    )


def validate_read_sets(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run all requests and return the status, first error and warnings for each.

    Writes the full validation results, including the failing read set members, to the `verdicts`
    table. Rejected requests are also written to `quarantine`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "verdicts")
    validation_results = write_table(
        Site(spark, tables_dir).verdicts, f"{output_dir}/verdicts"
    )
    write_table(
        validation.filter_rejected(validation_results), f"{output_dir}/quarantine"
    )
    return validation_results.select("request_id", "status", "error_code", "warnings")


def plan_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the source and destination of every file that the valid requests would copy."""
    return archive_plan.plan_archive(Site(spark, tables_dir).verdicts).select(
        "request_id", "ordinal", "source_path", "archive_dir", "dest_name"
    )


def find_archive_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find valid requests whose archive directory exists or is assigned to an earlier request."""
    return archive_plan.find_archive_conflicts(
        *Site(spark, tables_dir).verdicts_and_listing()
    )


def preview_archive_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the validation result, archive directory and any conflict for each request.

    Reads only the relevant parts of the store. If the input tables do not include a store
    clustered by directory, one is written to `output_dir`.
    """
    site = Site(spark, tables_dir)
    return _preview_requests(
        site if site.clustered else _build_clustered_site(site, output_dir)
    )


def revalidate_requests(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    second_batch_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Apply the change feed in two batches, then preview every request against the updated store.

    Lanes added since the listing snapshot pass, while lanes that were deleted or overwritten with
    different content fail. The clustered store and its changes are written to `output_dir`.
    """
    site = _build_clustered_site(Site(spark, tables_dir), output_dir)
    is_first_batch = col("received_at") < lit(second_batch_from)
    for batch_id, batch_filter in enumerate((is_first_batch, ~is_first_batch)):
        site.clustered.record(site.events.filter(batch_filter), batch_id)
    return _preview_requests(site)


def balance_copy_batches(
    spark: SparkSession, tables_dir: str, n_batches: int = 16
) -> DataFrame:
    """Split the archivable lanes into batches of roughly equal size in bytes."""
    validation_results, listing = Site(spark, tables_dir).verdicts_and_listing()
    return archive_plan.balance_copy_batches(validation_results, listing, n_batches)


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize rejection reasons by destination and month."""
    return request_history.rejection_summary(
        *Site(spark, tables_dir).verdicts_and_listing()
    )


def audit_waived_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find requests that passed after a rejection, and the checks relaxed between attempts."""
    return request_history.audit_waived_checks(Site(spark, tables_dir).verdicts)


def request_file_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct the state of each request's R1 file as of its submission time."""
    site = Site(spark, tables_dir)
    return request_history.request_file_state(site.requests, site.listing, site.events)


def _build_clustered_site(site: Site, output_dir: str | None) -> Site:
    store_dir = resolve_output_dir(site.spark, output_dir, "store")
    ClusteredStore.write(site.listing, site.heads, f"{store_dir}/{CLUSTERED_STORE}")
    return Site(site.spark, site.tables_dir, store_dir)


def _preview_requests(site: Site) -> DataFrame:
    validation_results, listing = site.verdicts_and_listing()
    conflicts = archive_plan.find_archive_conflicts(validation_results, listing).drop(
        "archive_dir"
    )
    n_files = when(col("error_code").isNull(), size("member_bytes") + 1).cast("bigint")
    return validation_results.select(
        "request_id",
        "status",
        "error_code",
        "warnings",
        "archive_dir",
        n_files.alias("n_files"),
    ).join(conflicts, "request_id", "left")
