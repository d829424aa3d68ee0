"""Archive coverage and latency reports for sequencing runs and lanes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    length,
    lit,
    min_by,
    struct,
    when,
    year,
)

from seqlake.functions import dates, file_names, paths, text
from seqlake.operators import catalog, manifests
from seqlake.operators.frames import with_columns_once
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup, with_preceding_aggregates
from seqlake.operators.verification import filter_archived_files

# Longer run numbers can overflow a bigint, and no instrument produces them.
_MAX_RUN_NUMBER_DIGITS = 18

# Join keys that match a source file to its copies in any destination: archive name and file name.
_COPY_KEYS = ["archive_name", "dest_name"]


def find_finished_archives(listing: DataFrame) -> DataFrame:
    """Return each `archive_name` with a manifest in any destination and its earliest manifest time."""
    path = col("file_path")
    folder = paths.dirname(path)
    return (
        listing.filter(col("is_file") & paths.is_manifest(path) & folder.contains("/"))
        .groupBy(paths.basename(folder).alias("archive_name"))
        .agg(F.min("modified_at").alias("archived_at"))
    )


def find_unarchived_lanes(
    files: DataFrame, listing: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return lanes in the catalog `files` with no finished archive, each with its largest R1 file."""
    sources = catalog.filter_usable(files).filter(
        (col("file_role") == "R1") & col("lane").isNotNull()
    )
    request_counts = requests.groupBy(col("forward_reads").alias("file_path")).count()
    largest_first = struct(-col("size_bytes"), "file_path")
    return (
        sources.join(request_counts, "file_path", "left")
        .groupBy(paths.archive_name(col("run_name"), col("lane")).alias("archive_name"))
        .agg(
            min_by("file_path", largest_first).alias("forward_reads"),
            F.max("size_bytes").alias("size_bytes"),
            count("*").alias("n_sources"),
            coalesce(F.sum("count"), lit(0)).alias("n_requests"),
        )
        .join(find_finished_archives(listing), "archive_name", "anti")
    )


def propose_requests(lanes: DataFrame, listing: DataFrame, dest_dir: str) -> DataFrame:
    """Build an archive request for each lane, identified by its `forward_reads` path.

    A lane has index reads if either index file exists. Its sample sheet is the file with the
    default name in the same folder, falling back to the first CSV file there.
    """
    path = col("file_path")
    forward_reads = col("forward_reads")
    files = listing.filter("is_file")
    sheet_priority = struct(paths.basename(path) != file_names.SAMPLE_SHEET, path)
    sheets = (
        files.filter(path.rlike(r"(?i)\.csv\z"))
        .groupBy(paths.dirname(path).alias("folder"))
        .agg(min_by(path, sheet_priority).alias("sample_sheet"))
    )
    has_index = (col("I1") | col("I2")).alias("has_index")
    enriched_lanes = lanes.join(
        _group_read_sets(listing).select(forward_reads, has_index), "forward_reads"
    )
    default_sheet = paths.replace_basename(forward_reads, lit(file_names.SAMPLE_SHEET))
    lanes_with_folder = enriched_lanes.withColumn(
        "folder", paths.dirname(forward_reads)
    )
    return skew_safe_lookup(lanes_with_folder, sheets, ["folder"]).select(
        *enriched_lanes.columns,
        coalesce("sample_sheet", default_sheet).alias("sample_sheet"),
        lit(dest_dir).alias("dest_dir"),
    )


def find_incomplete_read_sets(
    listing: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Return read sets in run folders that are missing R1, R2 or one of their two index files.

    Temporary and backup files such as `.part` or `.bak` are ignored.
    """
    path = col("file_path")
    is_canonical = file_names.is_canonical_name(paths.basename(path))
    source_files = listing.filter(is_canonical & ~paths.is_in_archive(path))
    run_files = catalog.locate_runs(source_files, machine_types).filter(
        col("run_dir").isNotNull()
    )
    r1, r2, i1, i2 = map(col, file_names.ROLES)
    missing_roles = text.join_matching_names(
        {"R1": ~r1, "R2": ~r2, "I1": i2 & ~i1, "I2": i1 & ~i2}
    )
    return (
        _group_read_sets(run_files)
        .select(
            "forward_reads",
            missing_roles.alias("missing_roles"),
            "n_files",
            "total_bytes",
        )
        .filter(col("missing_roles") != "")
    )


def find_stale_archives(
    listing: DataFrame, heads: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Return archived FASTQ files whose latest source differs in size or is newer than the copy."""
    path, source = col("file_path"), col("source")
    latest_sources = (
        catalog.filter_usable(_get_source_files(listing, heads, machine_types))
        .groupBy(*_COPY_KEYS)
        .agg(F.max(struct("modified_at", path, "size_bytes")).alias("source"))
    )
    copies = _with_copy_keys(filter_archived_files(catalog.filter_fastq_files(listing)))
    reason = when(source.size_bytes != col("size_bytes"), "size_differs").when(
        source.modified_at > col("modified_at"), "source_newer"
    )
    return (
        skew_safe_lookup(copies, latest_sources, _COPY_KEYS, "inner")
        .select(path, source.file_path.alias("source_path"), reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def find_reclaimable_runs(
    listing: DataFrame,
    heads: DataFrame,
    manifest_files: DataFrame,
    machine_types: MachineTypes,
) -> DataFrame:
    """Count FASTQ files per run folder that have a same-size archive copy listed in a manifest."""
    join_keys = [*_COPY_KEYS, "size_bytes"]
    candidates = _with_copy_keys(listing.filter("is_file")).filter(
        col("archive_name").contains("_L")
    )
    listed_paths = manifests.get_listed_paths(
        manifests.filter_matching_folder(manifest_files)
    )
    copies = (
        catalog.lookup_in_store(candidates, listed_paths, "semi")
        .select(*join_keys, lit(True).alias("has_copy"))
        .distinct()
    )
    return (
        skew_safe_lookup(
            _get_source_files(listing, heads, machine_types), copies, join_keys
        )
        .groupBy("run_dir")
        .agg(
            count("*").alias("n_files"),
            count_if(col("has_copy") & col("error_code").isNull()).alias("n_safe"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .withColumn("reclaimable", col("n_safe") == col("n_files"))
    )


def reconcile_registered_runs(
    registrations: DataFrame, listing: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Count the registrations, source files and archives for each valid run name."""
    run_records = _count_run_and_archive_files(listing, machine_types).unionByName(
        registrations.select("run_name", "registered_at"), allowMissingColumns=True
    )
    n_source_files = when(~col("is_archive"), col("n_files")).otherwise(0)
    totals = run_records.groupBy("run_name").agg(
        count("registered_at").alias("n_registrations"),
        F.sum(n_source_files).alias("n_source_files"),
        count_if("is_archive").alias("n_archives"),
        F.min("registered_at").alias("first_registered_at"),
    )
    return catalog.filter_valid_runs(totals, machine_types).select(*totals.columns)


def run_number_gaps(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Return the ranges of missing run numbers between each instrument's observed runs."""
    run_number = col("folder_run_number")
    runs = (
        catalog.filter_valid_runs(
            _count_run_and_archive_files(listing, machine_types), machine_types
        )
        .filter(length(run_number) <= _MAX_RUN_NUMBER_DIGITS)
        .select(
            col("folder_instrument").alias("instrument"), run_number.try_cast("bigint")
        )
        .toDF("instrument", "number")
        .distinct()
    )
    return (
        with_preceding_aggregates(
            runs, "instrument", ["number"], previous=(F.max, col("number"))
        )
        .select(
            "instrument",
            (col("previous") + 1).alias("first_missing"),
            (col("number") - 1).alias("last_missing"),
            (col("number") - col("previous") - 1).alias("n_missing"),
        )
        .filter(col("n_missing") > 0)
    )


def archive_delay(listing: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum days from run date to first archive.

    Lanes are pre-aggregated by delay, so the window processes one row per day rather than per lane.
    """
    lanes = find_finished_archives(filter_archived_files(listing)).withColumn(
        "run_name", paths.archived_run_name(col("archive_name"))
    )
    run_day = col("run_day")
    histogram = (
        catalog.parse_run_names(lanes, machine_types)
        .withColumn("run_day", dates.try_parse_date(col("run_date")))
        .filter(run_day.isNotNull())
        .groupBy(
            col("folder_machine_type").alias("machine_type"),
            year(run_day).alias("run_year"),
            datediff(dates.utc_date(col("archived_at")), run_day).alias("days"),
        )
        .count()
    )
    window = Window.partitionBy("machine_type", "run_year")

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(col("n_up_to") * 100 >= col("n_lanes") * percent, col("days"))
        )

    return (
        histogram.withColumns(
            {
                "n_lanes": F.sum("count").over(window),
                "n_up_to": F.sum("count").over(window.orderBy("days")),
            }
        )
        .groupBy("machine_type", "run_year", "n_lanes")
        .agg(
            compute_percentile(50).alias("median_days"),
            compute_percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def _get_source_files(
    listing: DataFrame, heads: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Return catalog rows for FASTQ files in run folders, with `archive_name` and `dest_name`."""
    path = col("file_path")
    lane = col("name_lane")
    files = catalog.filter_fastq_files(listing).filter(~paths.is_in_archive(path))
    return (
        catalog.with_catalog_columns(catalog.with_heads(files, heads), machine_types)
        .filter(col("run_dir").isNotNull())
        .withColumn("archive_name", paths.archive_name(col("run_name"), lane))
        .withColumn("dest_name", file_names.archived_name(paths.basename(path), lane))
    )


def _with_copy_keys(files: DataFrame) -> DataFrame:
    path = col("file_path")
    key_cols = {
        "archive_name": paths.basename(paths.dirname(path)),
        "dest_name": paths.basename(path),
    }
    return files.withColumns(key_cols)


def _group_read_sets(listing: DataFrame) -> DataFrame:
    """Return one row per read set, keyed by its R1 path, with a presence flag for each role."""
    path = col("file_path")
    files_with_role = with_columns_once(
        catalog.filter_fastq_files(listing),
        role=file_names.extract_role(file_names.extract_tag(paths.basename(path))),
    )
    return (
        files_with_role.filter(col("role") != "")
        .groupBy(file_names.forward_reads_path(path).alias("forward_reads"))
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            *(bool_or(col("role") == role).alias(role) for role in file_names.ROLES),
        )
    )


def _count_run_and_archive_files(
    listing: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Count FASTQ files per archive folder and, for files outside archives, per `run_name`."""
    folder = paths.dirname(col("file_path"))
    archive_dir = col("archive_dir")
    return (
        catalog.locate_runs(catalog.filter_fastq_files(listing), machine_types)
        .withColumn("archive_dir", when(paths.is_archive_dir(folder), folder))
        .withColumn(
            "run_name", coalesce(paths.archived_run_name(archive_dir), "run_name")
        )
        .groupBy("run_name", archive_dir)
        .agg(count("*").alias("n_files"))
        .select("run_name", archive_dir.isNotNull().alias("is_archive"), "n_files")
    )
