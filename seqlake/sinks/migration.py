"""Migrate all archives to new storage, verifying and repairing them during the copy.

Replication uses one task per file and requires an intact archive. Migration must also handle
damaged archives and cannot let large files become stragglers. It therefore copies byte ranges and
checks them against ledger digests validated by the manifests. The source is never modified. Content
missing from the ledger is first read in full, one task per file, to verify its MD5.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from seqlake.functions import paths
from seqlake.operators.manifests import filter_matching_folder
from seqlake.operators.skew import skew_safe_lookup
from seqlake.operators.verification import filter_archived_files
from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.range_copies import COPIED, PRESENT, copy_by_ranges
from seqlake.sinks.scrubbing import RangeLedger, get_manifest_entries
from seqlake.sources.fingerprints import range_digests
from seqlake.sources.volumes import Volume
from seqlake.workspace import materialize

UNPROVEN, HELD = "unproven", "held"


def migrate_archives(
    volume: Volume,
    listing: DataFrame,
    ledger: RangeLedger,
    destination: FolderDestination,
) -> DataFrame:
    """Copy the archives in a volume's listing to the same paths in the destination.

    Returns a `copy_by_ranges` result row for each file in an archive or its manifest. A listed file
    is written read-only with content matching the manifest, even if the source is corrupt or
    missing, as long as each range is intact in some copy. It is skipped as 'unproven' if its
    content is not in the ledger. Unlisted files are copied as is. Subfolders are ignored.

    The manifest is copied last and is 'held' until all other files in its archive are in place, so
    it marks the archive as complete. Rerun the job to resume it or to pick up new archives.
    """
    archived = filter_archived_files(listing.filter("is_file"))
    manifests = filter_matching_folder(archived).select("file_path")
    listed = materialize(
        get_manifest_entries(volume, listing).join(manifests, "file_path", "anti")
    )
    ledger.enroll(listed, volume)

    expected = skew_safe_lookup(listed, ledger.table.read(), ["listed_md5"]).drop(
        "listed_md5"
    )
    unlisted = materialize(archived.join(listed, "file_path", "anti"))
    computed = _compute_current_digests(unlisted, volume, ledger.range_bytes)
    files = materialize(
        expected.withColumn("read_only", lit(True))
        .unionByName(computed.withColumn("read_only", paths.is_fastq(col("file_path"))))
        .withColumn("folder", paths.dirname(col("file_path")))
    )
    verifiable = files.filter("digests is not null")

    def copy_files(df: DataFrame) -> DataFrame:
        return copy_by_ranges(
            materialize(df), verifiable, volume, destination, ledger.range_bytes
        )

    data_results = copy_files(verifiable.join(manifests, "file_path", "anti"))
    migrated = data_results.filter(col("status").isin(COPIED, PRESENT)).select(
        "file_path"
    )
    incomplete = files.join(migrated.union(manifests), "file_path", "anti").select(
        "folder"
    )
    manifest_results = copy_files(
        skew_safe_lookup(
            filter_matching_folder(verifiable),
            incomplete.distinct(),
            ["folder"],
            "anti",
        )
    )

    skip_status = when(col("digests").isNull(), UNPROVEN).otherwise(HELD)
    results = files.join(data_results.union(manifest_results), "file_path", "left")
    return results.withColumn("status", coalesce("status", skip_status)).select(
        data_results.columns
    )


def _compute_current_digests(
    files: DataFrame, volume: Volume, range_bytes: int
) -> DataFrame:
    """Compute each file's current `total_bytes` and `digests`. Digests are null if unreadable."""
    sorted_digests = sort_array(collect_list(struct("start", "digest")))["digest"]
    digests = when(count("digest") == count("*"), sorted_digests).alias("digests")
    ranges = range_digests(files, volume, range_bytes)
    return ranges.groupBy("file_path").agg(
        F.sum("n_bytes").alias("total_bytes"), digests
    )
