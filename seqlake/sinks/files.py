"""Sinks for standalone files: restored FASTQ files and manifests written before a copy."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from seqlake.functions import paths
from seqlake.sinks.destinations import Destination
from seqlake.sources.contents import map_files
from seqlake.sources.volumes import Volume
from seqlake.storage import compute_md5_and_size, get_io_task_count, open_content
from seqlake.workspace import materialize


def write_files(files: DataFrame, destination: Destination) -> DataFrame:
    """Write each `content` to its `target_path` without overwriting existing files.

    Returns a materialized DataFrame with the `md5` read back from each target, or an
    `error_detail`.
    """

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            try:
                with open_content(row["content"]) as source:
                    destination.put(row["target_path"], source)
                with open_content(
                    destination.location(row["target_path"])
                ) as written_file:
                    row["md5"], _ = compute_md5_and_size(written_file)
            except (OSError, ValueError) as error:
                row["error_detail"] = str(error)
            yield row

    schema = "target_path string, md5 string, error_detail string"
    return materialize(
        map_files(files.select("target_path", "content"), write_partition, schema)
    )


def write_manifests(manifests: DataFrame, destination: Destination) -> None:
    """Write each `body` to its `manifest_path`. Raise `OSError` if any write fails."""
    files = manifests.repartition(get_io_task_count(manifests)).select(
        col("manifest_path").alias("target_path"),
        col("body").cast("binary").alias("content"),
    )
    written = write_files(files, destination)
    if failure := written.filter(col("md5").isNull()).first():
        raise OSError(f"Cannot write {failure.target_path}: {failure.error_detail}")


def restore_archives(
    verified: DataFrame,
    source: Volume,
    destination: Destination,
    restore_dir: str = "/restored",
) -> DataFrame:
    """Restore archived files to `<restore_dir>/<run name>/`, using only verified copies.

    `verified` is the output of `verify_archives`. A target's status is 'restored' if its read-back
    checksum matches the manifest, 'no_good_copy' if no archive has an intact copy, and 'failed'
    otherwise.
    """
    archive_dir = col("archive_dir")
    name = col("file_name")
    target_path = concat_ws(
        "/", lit(restore_dir), paths.archived_run_name(archive_dir), name
    )
    valid_copy = when(
        col("status") == "ok",
        struct(
            archive_dir.alias("source_dir"),
            paths.join_path(archive_dir, name).alias("file_path"),
            "size_bytes",
            "listed_md5",
        ),
    )
    targets = materialize(
        verified.groupBy(target_path.alias("target_path"))
        .agg(count(valid_copy).alias("n_good"), F.min(valid_copy).alias("chosen"))
        .select("target_path", "n_good", "chosen.*")
    )
    written = write_files(
        source.with_content(targets.filter(col("n_good") > 0)), destination
    )
    status = (
        when(col("n_good") == 0, "no_good_copy")
        .when(col("md5") == col("listed_md5"), "restored")
        .otherwise("failed")
    )
    return targets.join(written, "target_path", "left").select(
        "target_path",
        status.alias("status"),
        "n_good",
        "source_dir",
        "md5",
        "error_detail",
    )
