"""Provenance checks for misfiled files, reused flowcells and unknown instruments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    regexp_extract,
)

from seqlake.functions import headers, run_names, text
from seqlake.operators import catalog
from seqlake.operators.components import connected_components
from seqlake.operators.frames import with_columns_once
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup
from seqlake.workspace import materialize

# Matches a path component in run name format, regardless of instrument.
_ANY_RUN_NAME = r"(?:^|/)([0-9]++_[^_/]*+_[0-9]++_[^_/]*+)(?:/|\z)"


def get_flowcell_headers(heads: DataFrame) -> DataFrame:
    """Return parsed headers that are complete and have a non-empty flowcell id."""
    is_complete = col("header_label").isNotNull() & col("index_reads").isNotNull()
    return catalog.parse_headers(heads).filter(is_complete & (col("flowcell_id") != ""))


def filter_misfiled(files: DataFrame) -> DataFrame:
    """Return usable catalog rows whose header and folder identify different runs."""
    run_mismatch = array(*headers.RUN_FIELDS) != array(*catalog.FOLDER_RUN_COLUMNS)
    return catalog.filter_usable(files).filter(
        col("header_label").isNotNull() & run_mismatch
    )


def find_reused_flowcells(heads: DataFrame) -> DataFrame:
    """Return one row per run for each flowcell that appears in the headers of multiple runs."""
    runs = (
        get_flowcell_headers(heads)
        .groupBy("flowcell_id", "instrument", "run_number")
        .agg(count("*").alias("n_files"), F.min("file_path").alias("first_path"))
    )
    runs = materialize(runs)
    reused = (
        runs.groupBy("flowcell_id").agg(count("*").alias("n_runs")).filter("n_runs > 1")
    )
    return skew_safe_lookup(runs, reused, ["flowcell_id"], "inner")


def find_misfiled_homes(
    files: DataFrame, listing: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Look up the run folders matching the header of each misfiled file in the catalog `files`."""
    run_dirs = (
        catalog.locate_runs(catalog.filter_fastq_files(listing), machine_types)
        .select("run_dir", "run_name")
        .distinct()
    )
    run_keys = (col(f"folder_{field}").alias(field) for field in headers.RUN_FIELDS)
    dirs_by_run = (
        catalog.filter_valid_runs(run_dirs, machine_types)
        .groupBy(*run_keys)
        .agg(count("*").alias("n_homes"), F.min("run_dir").alias("home_dir"))
    )
    return skew_safe_lookup(
        filter_misfiled(files), dirs_by_run, headers.RUN_FIELDS
    ).select(
        "file_path",
        "header_label",
        coalesce("n_homes", lit(0)).alias("n_homes"),
        "home_dir",
    )


def group_mixed_up_runs(files: DataFrame) -> DataFrame:
    """Group runs into connected components, using the catalog's misfiled files as edges."""
    edges = materialize(
        filter_misfiled(files)
        .groupBy(
            concat_ws("_", *headers.RUN_FIELDS).alias("a"),
            concat_ws("_", *catalog.FOLDER_RUN_COLUMNS).alias("b"),
        )
        .count()
    )
    run_groups = connected_components(edges).toDF("run_label", "group_label")
    misfiled_counts = edges.groupBy(col("b").alias("run_label")).agg(
        F.sum("count").alias("n_strays")
    )
    group_stats = (
        run_groups.join(misfiled_counts, "run_label", "left")
        .groupBy("group_label")
        .agg(count("*").alias("n_runs"), F.sum("n_strays").alias("n_misfiled"))
    )
    return skew_safe_lookup(run_groups, group_stats, ["group_label"]).select(
        "run_label", "group_label", "n_runs", "n_misfiled"
    )


def profile_instrument_codes(
    listing: DataFrame, heads: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Profile each instrument code in the store's folder names and flag whether it is known.

    `n_whole` counts files whose header matches the folder's flowcell id exactly, and `n_prefixed`
    those that match once its first character is dropped. These show how to parse a new code.
    """
    parts = run_names.split_run_name(col("run_name"))
    instrument = get(parts, 1)
    folder_flowcell = get(parts, 3)
    run_files = with_columns_once(
        catalog.filter_fastq_files(listing),
        run_name=regexp_extract("file_path", _ANY_RUN_NAME, 1),
    ).filter(col("run_name") != "")
    header_flowcell = col("flowcell_id")
    count_exprs = {
        "n_files": count("*"),
        "n_whole": count_if(header_flowcell == folder_flowcell),
        "n_prefixed": count_if(
            header_flowcell == text.drop_first_character(folder_flowcell)
        ),
    }
    code_stats = (
        catalog.parse_headers(catalog.with_heads(run_files, heads))
        .groupBy("run_name")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn("instrument", instrument)
        .groupBy(headers.instrument_code(col("instrument")).alias("instrument_code"))
        .agg(
            count_distinct("instrument").alias("n_instruments"),
            count("*").alias("n_runs"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )
    return machine_types.with_type(
        code_stats, col("instrument_code"), "machine_type"
    ).select(
        "instrument_code",
        col("machine_type").isNotNull().alias("is_known"),
        "n_instruments",
        "n_runs",
        *count_exprs,
    )
