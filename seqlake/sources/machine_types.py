"""Load the mapping from instrument code to machine type from downloaded TSV files."""

import warnings
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    current_timestamp,
    desc,
    explode,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    translate,
    try_validate_utf8,
    when,
)

from seqlake.functions import text
from seqlake.operators.machine_types import InlineTypes, JoinedTypes, MachineTypes

# Fallback mapping from instrument code to machine type, used when no valid download is available.
BUILT_IN = InlineTypes(
    {
        "A": "Illumina-NovaSeq",
        "D": "Illumina-HiSeq",
        "LH": "Illumina-NovaSeqX",
        "M": "Illumina-MiSeq",
        "NB": "Illumina-MiniSeq",
        "SH": "Illumina-MiSeq",
        "VH": "Illumina-NextSeq",
    }
)

# Matches the first cell of a header row.
_HEADER_PATTERN = r"(?i)^(?:instrument_code|code)\z"

# Mappings with up to this many rows are inlined in the query plan. Larger ones use a join.
MAX_INLINE_ROWS = 256

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?[^\t\r\n]*+'
_ROW = rf"({_CELL})(?:\t({_CELL}))?(?:\t{_CELL})*+(?:\r\n|\r|\n|\z)"


def clean_downloads(downloads: DataFrame) -> DataFrame:
    """Parse each download's `body` into one row per `revision` and instrument code.

    Duplicate codes keep the last row. A download with no valid rows falls back to the built-in
    mapping, flagged with `is_fallback`; the two mappings are never merged.
    """
    mappings = _deduplicate_by_code(_parse_valid_rows(downloads))
    invalid_revisions = downloads.select("revision").join(mappings, "revision", "anti")
    return mappings.withColumn("is_fallback", lit(False)).unionByName(
        explode_built_in_types(invalid_revisions)
    )


def explode_built_in_types(df: DataFrame) -> DataFrame:
    """Explode rows by built-in code, adding `instrument_code`, `machine_type` and `is_fallback`."""
    entry = explode(BUILT_IN.as_map()).alias("instrument_code", "machine_type")
    return df.select("*", entry, lit(True).alias("is_fallback"))


def load_from_downloads(downloads: DataFrame, revisions_back: int = 0) -> MachineTypes:
    """Load the mapping from the latest revision, or from `revisions_back` revisions earlier.

    Warns and returns the built-in mapping if that download is missing or has no valid rows.
    """
    download = downloads.orderBy(desc("revision")).offset(revisions_back).limit(1)
    valid_rows = _parse_valid_rows(download)
    collected_rows = valid_rows.take(MAX_INLINE_ROWS + 1)
    if len(collected_rows) > MAX_INLINE_ROWS:
        return JoinedTypes(_deduplicate_by_code(valid_rows).drop("revision"))
    if not collected_rows:
        warn_of_fallback("the machine-type list is absent or has no usable row")
        return BUILT_IN
    collected_rows.sort(key=lambda row: row.row_no)
    return InlineTypes(
        {row.instrument_code: row.machine_type for row in collected_rows}
    )


def load_from_file(spark: SparkSession, path: str) -> MachineTypes:
    """Load the mapping from a TSV file. Warns and returns the built-in mapping if it is unusable."""
    return load_from_downloads(read_download(spark, path))


def read_download(
    spark: SparkSession, path: str | None, revision: int = 1
) -> DataFrame:
    """Read a file as a single download row. `body` is null if the file is missing or not UTF-8."""
    file_df = spark.range(1).select(lit(None).cast("string").alias("value"))
    if path is not None:
        with suppress(AnalysisException):
            file_df = spark.read.text(path, wholetext=True)
    return file_df.select(
        lit(revision).cast("bigint").alias("revision"),
        current_timestamp().alias("fetched_at"),
        try_validate_utf8("value").alias("body"),
    )


def warn_of_fallback(reason: str) -> None:
    warnings.warn(
        f"Using the built-in machine types: {reason}.", RuntimeWarning, stacklevel=3
    )


def _parse_valid_rows(downloads: DataFrame) -> DataFrame:
    code_cells, type_cells = (
        regexp_extract_all("body", lit(_ROW), group) for group in (1, 2)
    )
    cells = arrays_zip(code_cells.alias("first"), type_cells.alias("second"))
    code = _unquote(col("cells.first"))
    machine_type = _unquote(col("cells.second"))
    return (
        downloads.select("revision", posexplode(cells).alias("row_no", "cells"))
        .filter((col("row_no") > 0) | ~code.rlike(_HEADER_PATTERN))
        .select(
            "revision",
            "row_no",
            text.strip(code).alias("instrument_code"),
            text.strip(machine_type).alias("machine_type"),
        )
        .filter((col("instrument_code") != "") & (col("machine_type") != ""))
    )


def _unquote(cell: Column) -> Column:
    quoted, suffix = (
        regexp_extract(cell, f'(?s)^"({_QUOTED_TEXT})"?(.*)', i) for i in (1, 2)
    )
    unescaped = translate(replace(quoted, lit('""'), lit('"')), "\r\n", "")
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def _deduplicate_by_code(df: DataFrame) -> DataFrame:
    return df.groupBy("revision", "instrument_code").agg(
        max_by("machine_type", "row_no").alias("machine_type")
    )
