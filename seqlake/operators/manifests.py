"""MD5 manifests: one line per archived FASTQ file, with its name, a tab and its digest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
)

from seqlake import codes
from seqlake.functions import paths, text
from seqlake.operators.archive_plan import SHEET_ORDINAL
from seqlake.operators.frames import with_columns_once

EMPTY_FILE_MD5 = "d41d8cd98f00b204e9800998ecf8427e"

_WELL_FORMED_LINE = r"^[^\t/]++\t[0-9a-fA-F]{32}\z"


def manifest_body() -> Column:
    """Aggregate a request's planned files and their `md5` values into its manifest text.

    Lines are sorted by member ordinal. The sample sheet is excluded.
    """
    line = concat("dest_name", lit("\t"), "md5", lit("\n")).alias("line")
    entry = when(col("ordinal") != SHEET_ORDINAL, struct("ordinal", line))
    return array_join(sort_array(collect_list(entry))["line"], "")


def build_manifests(hashed_plan: DataFrame) -> DataFrame:
    """Build the path and text of each request's manifest from its planned files and their `md5`."""
    manifest_path = paths.get_manifest_path(col("archive_dir")).alias("manifest_path")
    return hashed_plan.groupBy("request_id", manifest_path).agg(
        manifest_body().alias("body")
    )


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Parse each non-empty `line` of `body` into `file_name` and `md5`, or flag it as BAD_LINE."""
    line = col("line")
    well_formed = col("well_formed")
    lines = (
        manifests.select("file_path", posexplode(text.split_lines(col("body"))))
        .toDF("manifest_path", "offset", "line")
        .filter(line != "")
    )
    return with_columns_once(lines, well_formed=line.rlike(_WELL_FORMED_LINE)).select(
        "manifest_path",
        (col("offset") + 1).alias("line_no"),
        when(well_formed, substring_index(line, "\t", 1)).alias("file_name"),
        when(well_formed, lower(substring_index(line, "\t", -1))).alias("md5"),
        when(~well_formed, codes.BAD_LINE).alias("error_code"),
        line,
    )


def filter_matching_folder(manifests: DataFrame) -> DataFrame:
    """Keep manifests named after their parent folder, as only those are authoritative for it."""
    return manifests.filter(paths.is_manifest(col("file_path")))


def get_listed_paths(manifests: DataFrame) -> DataFrame:
    """Return the `archive_dir`, `file_path` and `md5` of every well-formed manifest line."""
    folder = paths.dirname(col("manifest_path"))
    file_path = paths.join_path(folder, col("file_name"))
    return (
        parse_manifests(manifests)
        .filter(col("error_code").isNull())
        .select(folder.alias("archive_dir"), file_path.alias("file_path"), "md5")
    )


def get_listed_files(manifests: DataFrame) -> DataFrame:
    """Return one row per `file_path` listed in its folder's manifest.

    `n_lines` counts the file's manifest entries. `listed_md5` is null if their checksums conflict.
    """
    consistent_md5 = when(F.min("md5") == F.max("md5"), F.min("md5"))
    return (
        get_listed_paths(filter_matching_folder(manifests))
        .groupBy("file_path")
        .agg(count("*").alias("n_lines"), consistent_md5.alias("listed_md5"))
    )
