"""Jobs that audit the main store and its archives from metadata, without reading FASTQ data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from seqlake import codes
from seqlake.operators import (
    archive_audit,
    coverage,
    flowcell_model,
    manifests,
    provenance,
    validation,
    verification,
)
from seqlake.operators.skew import skew_safe_lookup
from seqlake.plans.site import Site
from seqlake.workspace import materialize, resolve_output_dir, write_table

log = logging.getLogger(__name__)


def load_manifests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every manifest line.

    Writes valid lines to the `checksums` table, and malformed lines with their raw text to
    `quarantine`.
    """
    output_dir = resolve_output_dir(spark, output_dir, "checksums")
    lines = manifests.parse_manifests(Site(spark, tables_dir).manifests)
    has_error = col("error_code").isNotNull()
    valid = write_table(
        lines.filter(~has_error).drop("error_code", "line"), f"{output_dir}/checksums"
    )
    invalid = write_table(
        lines.filter(has_error).drop("file_name", "md5"), f"{output_dir}/quarantine"
    )
    return valid.unionByName(invalid.drop("line"), allowMissingColumns=True)


def reconcile_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare manifests with the listing to find missing, unlisted and contradictory entries."""
    site = Site(spark, tables_dir)
    return verification.reconcile_manifests(site.listing, site.manifests)


def audit_archive_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that every archive folder has its required files and read-only FASTQ copies."""
    return archive_audit.audit_archive_layout(Site(spark, tables_dir).listing)


def check_archived_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the headers of archived files match the run and lane in their folder name."""
    site = Site(spark, tables_dir)
    return archive_audit.check_archived_headers(
        site.listing, site.heads, site.machine_types
    )


def find_duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find content that is archived more than once and the storage used by the duplicates."""
    site = Site(spark, tables_dir)
    return archive_audit.find_duplicate_content(site.listing, site.manifests)


def group_linked_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group archives that share content, so they can be reviewed together before deleting any."""
    return archive_audit.group_linked_archives(Site(spark, tables_dir).manifests)


def sample_archives_for_audit(
    spark: SparkSession, tables_dir: str, seed: str = "audit-1:"
) -> DataFrame:
    """Sample 5% of each destination's archives. Use a different `seed` for each audit."""
    return archive_audit.sample_archives(Site(spark, tables_dir).listing, seed)


def find_unarchived_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find lanes with no complete archive in any destination, and whether they were requested."""
    site = Site(spark, tables_dir)
    return coverage.find_unarchived_lanes(site.catalog, site.listing, site.requests)


def propose_archive_requests(
    spark: SparkSession, tables_dir: str, dest_dir: str = "/archive/main"
) -> DataFrame:
    """Draft and dry-run a request for each unarchived lane that has no existing request."""
    site = Site(spark, tables_dir)
    lanes = coverage.find_unarchived_lanes(site.catalog, site.listing, site.requests)
    unrequested = lanes.filter(col("n_requests") == 0).select(
        "archive_name", "forward_reads"
    )
    drafts = materialize(coverage.propose_requests(unrequested, site.listing, dest_dir))
    verdicts = validation.validate_read_sets(
        drafts, site.listing, site.heads, site.machine_types
    )
    existing = site.listing.selectExpr(
        "file_path as archive_dir", "true as is_taken"
    ).distinct()
    dir_exists = col("is_taken")
    return skew_safe_lookup(verdicts, existing, ["archive_dir"]).select(
        *drafts.columns,
        when(dir_exists, validation.REJECTED).otherwise(col("status")).alias("status"),
        when(dir_exists, codes.ARCHIVE_EXISTS)
        .otherwise(col("error_code"))
        .alias("error_code"),
        "warnings",
    )


def find_incomplete_read_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find lanes with missing files, including lanes without R1, which cannot be requested."""
    site = Site(spark, tables_dir)
    return coverage.find_incomplete_read_sets(site.listing, site.machine_types)


def find_stale_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find archived files that no longer match their source. Those sources must not be deleted."""
    site = Site(spark, tables_dir)
    return coverage.find_stale_archives(site.listing, site.heads, site.machine_types)


def find_reclaimable_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which run folders can be deleted because all their FASTQ files are archived."""
    site = Site(spark, tables_dir)
    return coverage.find_reclaimable_runs(
        site.listing, site.heads, site.manifests, site.machine_types
    )


def reconcile_registered_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each run is registered, present in the store and archived."""
    site = Site(spark, tables_dir)
    return coverage.reconcile_registered_runs(
        site.table("run_registrations"), site.listing, site.machine_types
    )


def run_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find gaps in each instrument's run numbers: runs missing from both store and archive."""
    site = Site(spark, tables_dir)
    return coverage.run_number_gaps(site.listing, site.machine_types)


def archive_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the days from a run to its first archive, per machine type and year."""
    site = Site(spark, tables_dir)
    return coverage.archive_delay(site.listing, site.machine_types)


def find_reused_flowcells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find flowcells in the headers of multiple runs, which suggests restarts or mislabelling."""
    return provenance.find_reused_flowcells(Site(spark, tables_dir).heads)


def find_misfiled_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the correct run folder for each file whose header refers to a different run."""
    site = Site(spark, tables_dir)
    return provenance.find_misfiled_homes(
        site.catalog, site.listing, site.machine_types
    )


def group_mixed_up_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group runs connected by misfiled files, so that each group can be fixed together."""
    return provenance.group_mixed_up_runs(Site(spark, tables_dir).catalog)


def profile_instrument_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the store's instrument codes, with the details needed to register unknown ones."""
    site = Site(spark, tables_dir)
    return provenance.profile_instrument_codes(
        site.listing, site.heads, site.machine_types
    )


def predict_machine_type(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a machine-type classifier on flowcell ids and predict on the held-out examples.

    Writes the tables `model`, `predictions` and `accuracy`, and logs the overall accuracy.
    """
    output_dir = resolve_output_dir(spark, output_dir, "flowcell-model")
    site = Site(spark, tables_dir)
    examples = materialize(
        flowcell_model.build_flowcell_examples(site.heads, site.machine_types)
    )
    model = write_table(flowcell_model.train(examples), f"{output_dir}/model")
    held_out = examples.filter("held_out").drop("held_out")
    predictions = write_table(
        flowcell_model.predict(model, held_out), f"{output_dir}/predictions"
    )
    accuracy = write_table(
        flowcell_model.accuracy(predictions), f"{output_dir}/accuracy"
    )
    if overall := accuracy.filter(col("known_type").isNull()).first():
        log.info(
            "Accuracy on %d held-out flowcells: %.3f",
            overall.n_examples,
            overall.accuracy,
        )
    return predictions
