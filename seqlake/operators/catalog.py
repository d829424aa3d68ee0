"""Build a catalog of metadata parsed from each FASTQ file's header, run folder and file name.

Each step adds its own columns and its own error column, so an error in one source does not discard
metadata from the others. `with_catalog_columns` runs all steps and keeps the first error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    split,
    struct,
    when,
)

from seqlake import codes
from seqlake.functions import file_names, headers, paths, run_names, text
from seqlake.operators.frames import with_columns_once
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup

HEADER_COLUMNS = (*headers.LANE_FIELDS, *headers.READ_FIELDS, "header_label")
FOLDER_RUN_COLUMNS = tuple(f"folder_{field}" for field in headers.RUN_FIELDS)
CATALOG_COLUMNS = (
    "file_path",
    "size_bytes",
    *HEADER_COLUMNS,
    "machine_type",
    "run_name",
    "run_date",
    *FOLDER_RUN_COLUMNS,
    "folder_machine_type",
    "name_lane",
    "file_role",
    "error_code",
)


def filter_fastq_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to regular files with a gzipped FASTQ extension."""
    return listing.filter(col("is_file") & paths.is_fastq(col("file_path")))


def lookup_in_store(
    files: DataFrame, metadata: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `files` to a store-wide `metadata` table on `file_path`.

    The table is never broadcast: it grows with the store, and its paths compress so well that its
    on-disk size is misleading. The shuffle also distributes downstream parsing across all cores.
    """
    return skew_safe_lookup(files, metadata.hint("merge"), ["file_path"], how)


def with_heads(files: DataFrame, heads: DataFrame) -> DataFrame:
    """Add `first_line` and `read_error`. Files missing from `heads` are treated as unreadable."""
    scanned = heads.select(
        "file_path", "first_line", "read_error", lit(True).alias("_opened")
    )
    read_error = when(col("_opened"), col("read_error")).otherwise("never opened")
    return (
        lookup_in_store(files, scanned)
        .withColumn("read_error", read_error)
        .drop("_opened")
    )


def head_error() -> Column:
    """Return the error code for a file with no usable `first_line`, otherwise null."""
    return when(col("read_error").isNotNull(), codes.UNREADABLE_FILE).when(
        col("first_line").isNull(), codes.EMPTY_FILE
    )


def parse_headers(rows: DataFrame, line_column: str = "first_line") -> DataFrame:
    """Add the eight header fields, `header_label` (the lane identifier) and `header_error`."""
    halves = col("_halves")
    second_half = when(halves.isNotNull(), coalesce(get(halves, 1), lit("")))
    split_df = with_columns_once(
        with_columns_once(rows, _halves=headers.split_header(col(line_column))),
        _lane=split(get(halves, 0), ":", 5),
        _read=split(second_half, ":", 5),
    )
    fields = {
        name: get("_lane", index) for index, name in enumerate(headers.LANE_FIELDS)
    }
    label = when(fields["lane"].isNotNull(), concat_ws("_", *fields.values()))
    fields |= {
        name: get("_read", index) for index, name in enumerate(headers.READ_FIELDS)
    }
    fields |= {
        "header_label": label,
        "header_error": when(halves.isNull(), codes.BAD_HEADER),
    }
    return split_df.withColumns(fields).drop("_halves", "_lane", "_read")


def attach_machine_type(rows: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Add the `machine_type` of each row's `instrument`, null if its code is unknown."""
    return machine_types.with_type(rows, col("instrument"), "machine_type")


def locate_runs(files: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Add `run_dir` and `run_name`, the outermost run folder in `file_path`, or `locate_error`."""
    run_dir = col("run_dir")
    has_run_dir = run_dir != ""
    return machine_types.with_run_dir(files).withColumns(
        {
            "run_dir": when(has_run_dir, run_dir),
            "run_name": when(has_run_dir, paths.basename(run_dir)),
            "locate_error": when(~has_run_dir, codes.RUN_NOT_FOUND),
        }
    )


def parse_run_names(rows: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Parse `run_name` into `run_date` and the `folder_` columns, without reading any files.

    An invalid name sets `run_error` and leaves all other new columns null.
    """
    parts = col("_parts")
    date, instrument, run_number, flowcell = (get(parts, index) for index in range(4))
    split_df = with_columns_once(rows, _parts=run_names.split_run_name(col("run_name")))
    validated = with_columns_once(
        machine_types.with_type(split_df, instrument, "_type"),
        run_error=run_names.first_error(parts, col("_type")),
    )
    fields = {
        "run_date": run_names.format_iso_date(date),
        "folder_instrument": instrument,
        "folder_run_number": text.strip_leading_zeros(run_number),
        "folder_flowcell_id": run_names.flowcell_id(flowcell, instrument),
        "folder_machine_type": col("_type"),
    }
    is_valid = col("run_error").isNull()
    parsed = validated.withColumns(
        {name: when(is_valid, expr) for name, expr in fields.items()}
    )
    return parsed.drop("_parts", "_type")


def filter_valid_runs(rows: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Return rows with a valid `run_name`, including the parsed columns."""
    return parse_run_names(rows, machine_types).filter(col("run_error").isNull())


def classify_files(files: DataFrame) -> DataFrame:
    """Add `name_lane`, `file_role` and `name_error`, using the header lane if the name has none."""
    tagged = with_columns_once(
        files, _tag=file_names.extract_tag(paths.basename(col("file_path")))
    )
    tag = col("_tag")
    has_tag = tag != ""
    lane_digit = file_names.extract_lane(tag)
    lane = when(lane_digit != "", lane_digit).when(has_tag, col("lane"))
    role = when(has_tag, file_names.extract_role(tag))
    error = when(~has_tag, codes.BAD_FILE_NAME).when(lane.isNull(), codes.SHORT_HEADER)
    return tagged.withColumns(
        {"name_lane": lane, "file_role": role, "name_error": error}
    ).drop(tag)


def with_catalog_columns(files: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Add all catalog columns to rows that have `file_path`, `first_line` and `read_error`."""
    return _apply_machine_types(classify_files(parse_headers(files)), machine_types)


def build_catalog(
    listing: DataFrame, heads: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Build one catalog row per listed FASTQ file, using one join on path and then projections."""
    files = with_heads(
        filter_fastq_files(listing).select("file_path", "size_bytes"), heads
    )
    return with_catalog_columns(files, machine_types).select(*CATALOG_COLUMNS)


def filter_usable(catalog: DataFrame) -> DataFrame:
    """Return the catalog rows without an error."""
    return catalog.filter(col("error_code").isNull())


def compute_change_impact(
    listing: DataFrame,
    heads: DataFrame,
    old_types: MachineTypes,
    new_types: MachineTypes,
) -> DataFrame:
    """Return the files whose run, machine type or error differs between two machine-type lists.

    Both lists are applied to the same rows, which avoids a second scan and a self-join.
    """
    diff_columns = ("run_name", "machine_type", "error_code")
    files = classify_files(
        parse_headers(with_heads(filter_fastq_files(listing), heads))
    )
    sides = {"old": old_types, "new": new_types}
    for side, machine_types in sides.items():
        result_struct = struct(*diff_columns).alias(side)
        files = _apply_machine_types(files, machine_types).select(
            *files.columns, result_struct
        )
    return files.filter(col("old") != col("new")).select(
        "file_path",
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in diff_columns
            for side in sides
        ),
    )


def _apply_machine_types(files: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Run the steps that depend on `machine_types` and set `error_code` to the first error."""
    files_with_runs = locate_runs(
        attach_machine_type(files, machine_types), machine_types
    )
    error = coalesce(
        head_error(), "header_error", "locate_error", "run_error", "name_error"
    )
    return parse_run_names(files_with_runs, machine_types).withColumn(
        "error_code", error
    )
