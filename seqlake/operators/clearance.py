"""Verify that a run folder's reads are safely archived, a prerequisite for deleting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from seqlake.functions import paths
from seqlake.operators import catalog
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup
from seqlake.sources.fingerprints import RANGE_BYTES, fingerprint_candidates
from seqlake.sources.inventory import Inventory
from seqlake.workspace import materialize

CLEARABLE = "clearable"


def verify_runs_archived(
    inventory: Inventory,
    machine_types: MachineTypes,
    min_archives: int = 1,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Count the archives holding each FASTQ file in a run folder and report if it can be deleted.

    A copy is a byte-identical FASTQ file, under any name, in an intact archive of the same run.
    `copy_path` is the first copy by path, and `fingerprint` is the hash both files had when
    compared. `status` is 'unproven' if `n_archives` is below `min_archives`, 'held' if another file
    in the same `run_dir` is unproven, and 'clearable' otherwise. Nothing is deleted.
    """
    if min_archives < 1:
        raise ValueError("At least one archive must hold a file.")
    archive_dir = col("archive_dir")
    files = catalog.locate_runs(
        catalog.filter_fastq_files(inventory.outside_archives), machine_types
    )
    sources = materialize(files.filter("run_dir is not null"))
    damaged_archives = (
        inventory.verified.filter("status != 'ok'").select(archive_dir).distinct()
    )
    copies = skew_safe_lookup(
        inventory.verified, damaged_archives, ["archive_dir"], "anti"
    ).select(
        archive_dir,
        paths.join_path(archive_dir, col("file_name")).alias("file_path"),
        paths.archived_run_name(archive_dir).alias("run_name"),
        "size_bytes",
    )
    copies = copies.filter(paths.is_fastq(col("file_path")))
    hashed_sources, copies = fingerprint_candidates(
        sources, copies, ["run_name"], inventory.volume, range_bytes
    )
    archive_counts = copies.groupBy("run_name", "fingerprint").agg(
        count_distinct(archive_dir).alias("n_archives"),
        F.min("file_path").alias("copy_path"),
    )
    matched = skew_safe_lookup(
        hashed_sources, archive_counts, ["run_name", "fingerprint"], "inner"
    )
    matched = matched.select("file_path", "n_archives", "copy_path", "fingerprint")
    file_stats = materialize(
        sources.join(matched, "file_path", "left").fillna({"n_archives": 0})
    )
    run_stats = file_stats.groupBy("run_dir").agg(F.min("n_archives").alias("fewest"))
    status = (
        when(col("n_archives") < min_archives, "unproven")
        .when(col("fewest") < min_archives, "held")
        .otherwise(CLEARABLE)
    )
    return skew_safe_lookup(file_stats, run_stats, ["run_dir"]).select(
        "file_path",
        "run_dir",
        "size_bytes",
        "n_archives",
        "copy_path",
        status.alias("status"),
        "fingerprint",
    )
