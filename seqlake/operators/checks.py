"""Per-file validation: check that the header matches the path and contains a barcode."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from seqlake import codes
from seqlake.functions import headers, paths, text
from seqlake.operators.catalog import with_catalog_columns, filter_usable
from seqlake.operators.machine_types import MachineTypes

# A compressed FASTQ file must be larger than this many bytes, unless a request overrides it.
DEFAULT_MIN_FILE_SIZE = 500_000_000

_FLAG_NAMES = {
    "run_number": "run_ok",
    "instrument": "instrument_ok",
    "flowcell_id": "flowcell_ok",
    "lane": "lane_ok",
    "read_no": "read_ok",
}


def expected_values_from_path() -> dict[str, Column]:
    """Map each header field of a catalog row to its expected value, derived from the file path."""
    return {
        "run_number": col("folder_run_number"),
        "instrument": col("folder_instrument"),
        "flowcell_id": col("folder_flowcell_id"),
        "lane": col("name_lane"),
        "read_no": text.drop_first_character(col("file_role")),
    }


def build_match_conditions(expected: dict[str, Column]) -> dict[str, Column]:
    """Build a condition per column that checks it is non-null and equals its expected value."""
    return {
        name: coalesce(col(name) == value, lit(False))
        for name, value in expected.items()
    }


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def path_matches_header() -> Column:
    return all_of(build_match_conditions(expected_values_from_path()).values())


def mismatched_fields(expected: dict[str, Column]) -> Column:
    """Return the comma-separated names of the columns that differ from their expected values."""
    return text.join_matching_names(
        {name: ~matches for name, matches in build_match_conditions(expected).items()}
    )


def check_path_vs_header(catalog: DataFrame) -> DataFrame:
    """Flag which of five header fields match each usable file's run folder and file name."""
    flags = build_match_conditions(expected_values_from_path())
    return filter_usable(catalog).select(
        "file_path",
        all_of(flags.values()).alias("all_ok"),
        *(matches.alias(_FLAG_NAMES[name]) for name, matches in flags.items()),
        "flowcell_id",
        "folder_flowcell_id",
    )


def report_mismatches(catalog: DataFrame) -> DataFrame:
    """Return one row per usable file and mismatched field, with the header and path values."""
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col(name).alias("header_value"),
            value.alias("path_value"),
        )
        for name, value in expected_values_from_path().items()
    ]
    return (
        filter_usable(catalog)
        .select("file_path", inline(array(*comparisons)))
        .filter(~col("header_value").eqNullSafe(col("path_value")))
    )


def barcode_outcome() -> Column:
    """Classify a header's barcode field as missing, too short or valid."""
    barcode = col("index_reads")
    return (
        when(barcode.isNull(), codes.NO_INDEX_FIELD)
        .when(headers.has_barcode(barcode), "OK")
        .otherwise(codes.NO_BARCODE)
    )


def check_barcodes(parsed_headers: DataFrame) -> DataFrame:
    """Return the barcode and its validation `outcome` for each well-formed header."""
    return parsed_headers.filter(col("header_error").isNull()).select(
        "file_path", "index_reads", barcode_outcome().alias("outcome")
    )


def inspect_files(
    heads: DataFrame,
    machine_types: MachineTypes,
    min_file_size: int = DEFAULT_MIN_FILE_SIZE,
) -> DataFrame:
    """Return each file's metadata, archive name and check results, or only its error if it has one.

    `heads` is the output of `scan_headers` for the files.
    """
    result_columns = {
        "header_label": col("header_label"),
        "machine_type": col("machine_type"),
        "run_date": col("run_date"),
        "archive_name": paths.archive_name(col("run_name"), col("lane")),
        "path_ok": path_matches_header(),
        "size_ok": col("size_bytes") > min_file_size,
        "has_barcode": headers.has_barcode(col("index_reads")),
    }
    is_usable = col("error_code").isNull()
    return with_catalog_columns(heads, machine_types).select(
        "file_path",
        "error_code",
        *(when(is_usable, expr).alias(name) for name, expr in result_columns.items()),
    )
