"""Path helpers and naming conventions for archive folders and their manifests.

An archive contains one lane: `<destination>/<run name>_L<lane>/`. Its manifest is the file
`<folder name>.md5` inside that folder.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    substring_index,
    when,
)

MANIFEST_SUFFIX = ".md5"


def basename(path: Column) -> Column:
    """Return the text after the last '/'."""
    return substring_index(path, "/", -1)


def dirname(path: Column) -> Column:
    """Return the text before the last '/', or '' if there is none."""
    return _drop_last_bytes(path, octet_length(basename(path)) + 1)


def replace_basename(path: Column, name: Column) -> Column:
    return concat(_drop_last_bytes(path, octet_length(basename(path))), name)


def join_path(folder: Column, name: Column) -> Column:
    return concat(folder, lit("/"), name)


def strip_trailing_slashes(path: Column) -> Column:
    return regexp_replace(path, r"/++\z", "")


def is_fastq(path: Column) -> Column:
    """Check for a gzipped FASTQ file name, including suffixed ones such as `.fastq.gz.bak`."""
    return basename(path).contains("fastq.gz")


def pad_lane(lane: Column) -> Column:
    """Zero-pad the lane to three characters. Longer values are not truncated."""
    return when(length(lane) < 3, lpad(lane, 3, "0")).otherwise(lane)


def archive_name(run_name: Column, lane: Column) -> Column:
    return concat(run_name, lit("_L"), pad_lane(lane))


def is_archive_dir(folder: Column) -> Column:
    return basename(folder).rlike(r"_L[0-9]{3}\z")


def is_in_archive(path: Column) -> Column:
    """Check whether the path is a direct child of an archive folder."""
    return substring_index(path, "/", -2).rlike("_L[0-9]{3}/")


def archived_run_name(archive_dir: Column) -> Column:
    """Extract the run name from an archive folder path."""
    name = basename(archive_dir)
    return left(name, length(name) - len("_L001"))


def get_manifest_path(folder: Column) -> Column:
    return join_path(folder, concat(basename(folder), lit(MANIFEST_SUFFIX)))


def is_manifest(path: Column) -> Column:
    """Check whether the path is the manifest of its parent folder."""
    return path.endswith(MANIFEST_SUFFIX) & (path == get_manifest_path(dirname(path)))


def _drop_last_bytes(path: Column, n_bytes: Column) -> Column:
    """Drop the last `n_bytes`. Several times faster than slicing by character on long paths."""
    return left(path.cast("binary"), octet_length(path) - n_bytes).cast("string")
