"""Jobs that process archive requests for the landing volume.

Archives are written under `<output_dir>/files`; paths in the results omit this prefix. Archives
already on the volume are treated as existing and are never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from seqlake.functions import paths
from seqlake.operators import archive_plan, manifests
from seqlake.operators.skew import skew_safe_lookup
from seqlake.plans.cataloguing import SECOND_BATCH_FROM
from seqlake.plans.site import Site
from seqlake.sinks.archive import ArchiveJob, validate_from_source
from seqlake.sinks.destinations import (
    Destination,
    FolderDestination,
    ObjectDestination,
    create_destination,
)
from seqlake.sinks.files import write_manifests
from seqlake.sinks.ledger import Ledger
from seqlake.sources.contents import checksum_files
from seqlake.workspace import materialize, resolve_output_dir

OUTCOME_COLUMNS = ("request_id", "status", "error_code", "warnings", "archive_dir")


def archive_runs(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every request and archive each valid lane with its sample sheet and manifest.

    Progress and results are stored in `<output_dir>/job`. Rerun the job with the same
    `output_dir` to resume it.
    """
    output_dir = resolve_output_dir(spark, output_dir, "archive")
    destination = FolderDestination(f"{output_dir}/files")
    results = _run_archive_job(
        Site(spark, tables_dir), destination, f"{output_dir}/job"
    )
    return results.select(*OUTCOME_COLUMNS, "n_files", "total_bytes")


def archive_runs_to_object_store(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the valid lanes without file modes or renames, as `s3://` or `gs://` requires.

    Each archive is complete once the object at its `manifest_path` exists.
    """
    output_dir = resolve_output_dir(spark, output_dir, "archive")
    destination = ObjectDestination(f"{output_dir}/files")
    results = _run_archive_job(
        Site(spark, tables_dir), destination, f"{output_dir}/job"
    )
    manifest_path = paths.get_manifest_path(col("archive_dir")).alias("manifest_path")
    return results.select(*OUTCOME_COLUMNS, "n_files", "total_bytes", manifest_path)


def archive_runs_incremental(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    second_batch_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Archive the requests in two batches, merging each into `<output_dir>/ledger`."""
    output_dir = resolve_output_dir(spark, output_dir, "archive")
    site = Site(spark, tables_dir)
    destination = FolderDestination(f"{output_dir}/files")
    ledger = Ledger(spark, f"{output_dir}/ledger")
    in_first_batch = col("submitted_at") < lit(second_batch_from)
    for batch_id, batch_filter in enumerate((in_first_batch, ~in_first_batch)):
        requests = site.table("landing_requests").filter(batch_filter)
        ledger.merge(
            _run_archive_job(
                site, destination, f"{output_dir}/batches/{batch_id}", requests
            ),
            batch_id,
        )
    return ledger.read()


def explain_archive_faults(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the files that caused each rejection and warning of `archive_runs` on `output_dir`."""
    output_dir = resolve_output_dir(spark, output_dir, "archive")
    destination = FolderDestination(f"{output_dir}/files")
    results = _run_archive_job(
        Site(spark, tables_dir), destination, f"{output_dir}/job"
    )
    return results.select("request_id", inline("faults"))


def build_manifests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write only the manifests of the archives that `archive_runs` would create."""
    output_dir = resolve_output_dir(spark, output_dir, "manifests")
    site = Site(spark, tables_dir)
    verdicts = validate_from_source(
        site.landing, site.table("landing_requests"), site.machine_types
    )
    collision_free = verdicts.filter(~archive_plan.sheet_clashes())
    admitted = archive_plan.filter_admitted_requests(collision_free, site.landing.table)
    members = materialize(
        archive_plan.plan_archive(admitted)
        .filter(col("ordinal") != archive_plan.SHEET_ORDINAL)
        .selectExpr(
            "request_id",
            "archive_dir",
            "ordinal",
            "dest_name",
            "source_path as file_path",
        )
    )
    checksums = skew_safe_lookup(
        members, site.landing.find(members, checksum_files), ["file_path"]
    )
    manifest_contents = materialize(manifests.build_manifests(checksums))
    write_manifests(manifest_contents, create_destination(f"{output_dir}/files"))
    return manifest_contents


def _run_archive_job(
    site: Site,
    destination: Destination,
    job_dir: str,
    requests: DataFrame | None = None,
) -> DataFrame:
    if requests is None:
        requests = site.table("landing_requests")
    job = ArchiveJob(site.spark, site.landing, destination, job_dir)
    return job.run(requests, site.machine_types, taken=site.landing.table)
