"""Archive requests and their read sets.

A request identifies one lane by its R1 file (`forward_reads`). The members of its read set are that
file and its companions in the same folder: R2 and, if the run has index reads, I1 and I2.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, struct, when

from seqlake import codes
from seqlake.functions import file_names, headers, paths
from seqlake.operators import catalog
from seqlake.operators.checks import DEFAULT_MIN_FILE_SIZE
from seqlake.operators.machine_types import MachineTypes

PATH_COLUMNS = ("forward_reads", "dest_dir", "sample_sheet")

# Maps each request option to its data type and default value.
OPTIONS = {
    "has_index": ("boolean", True),
    "min_file_size": ("bigint", DEFAULT_MIN_FILE_SIZE),
    "allow_check_failures": ("boolean", False),
}


def with_defaults(requests: DataFrame) -> DataFrame:
    """Apply defaults to null or missing options and strip trailing '/' from `dest_dir`."""
    input_cols = set(requests.columns)
    options = {
        name: coalesce(
            col(name) if name in input_cols else lit(None), lit(default)
        ).cast(dtype)
        for name, (dtype, default) in OPTIONS.items()
    }
    dest_dir = paths.strip_trailing_slashes(col("dest_dir"))
    return requests.withColumns(options | {"dest_dir": dest_dir})


def member_count() -> Column:
    return when(col("has_index"), 4).otherwise(2)


def has_companions(header_lane: Column) -> Column:
    """Check whether a request's file has an R1 file name and a lane in its header."""
    return header_lane.isNotNull() & file_names.is_forward_reads(col("forward_reads"))


def get_expected_files(lanes: DataFrame) -> DataFrame:
    """Return one row per expected FASTQ file, using only the `forward_reads` path and `has_index`."""
    sibling_path = file_names.sibling_path(col("forward_reads"), col("member_role"))
    return _explode_roles(lanes, member_count()).withColumn("file_path", sibling_path)


def get_requested_paths(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each `file_path` needed to validate the requests, with `extra_cols`. Keeps duplicates."""
    fastq_paths = get_expected_files(with_defaults(requests)).select(
        "file_path", *extra_cols
    )
    return fastq_paths.union(requests.select("sample_sheet", *extra_cols))


def expand_read_sets(requests: DataFrame, heads: DataFrame) -> DataFrame:
    """Explode each request into one row per member, with `ordinal`, `member_role` and `file_path`.

    Each row also has the request's columns, plus `r1_run` and `r1_label` from the R1 header. If the
    lane in the file name differs from the header, companion paths cannot be derived reliably. Each
    companion then falls back to the R1 path, which validation rejects as unpairable.
    """
    forward_reads = col("forward_reads")
    lane = col("lane")
    requests = with_defaults(requests)
    requests_with_header = _with_header(
        requests.withColumn("file_path", forward_reads), heads
    )
    n_members = when(has_companions(lane), member_count()).otherwise(1)
    sibling_path = file_names.sibling_path(forward_reads, col("member_role"))
    path = when(file_names.matches_lane(forward_reads, lane), sibling_path).otherwise(
        forward_reads
    )
    return _explode_roles(requests_with_header, n_members).select(
        *requests.columns,
        "ordinal",
        "member_role",
        path.alias("file_path"),
        struct(*headers.RUN_FIELDS).alias("r1_run"),
        col("header_label").alias("r1_label"),
    )


def resolve_members(
    members: DataFrame,
    listing: DataFrame,
    heads: DataFrame,
    machine_types: MachineTypes,
) -> DataFrame:
    """Add catalog columns for each member's file, flagging nonexistent files as MISSING_FILE.

    Only the members are parsed, not the whole store.
    """
    exists = col("size_bytes").isNotNull()
    member_files = catalog.with_heads(_with_size(members, listing), heads)
    return catalog.with_catalog_columns(
        member_files.withColumn("first_line", when(exists, col("first_line"))),
        machine_types,
    ).withColumn(
        "error_code", when(exists, col("error_code")).otherwise(codes.MISSING_FILE)
    )


def size_ok(size_bytes: Column) -> Column:
    """Check whether a file is strictly larger than its request's `min_file_size`."""
    return size_bytes > col("min_file_size")


def check_file_sizes(members: DataFrame, listing: DataFrame) -> DataFrame:
    """Check each existing member file against its request's minimum size."""
    return _with_size(members, listing, "inner").select(
        "request_id",
        "ordinal",
        "file_path",
        "size_bytes",
        "min_file_size",
        size_ok(col("size_bytes")).alias("size_ok"),
    )


def check_same_run(members: DataFrame, heads: DataFrame) -> DataFrame:
    """Check whether each companion's header has the same run as its R1 file, ignoring the lane."""
    same_run = struct(*headers.RUN_FIELDS) == col("r1_run")
    return (
        _with_header(members.filter(col("ordinal") > 0), heads)
        .filter(col("header_label").isNotNull())
        .select(
            "request_id",
            "ordinal",
            "header_label",
            "r1_label",
            same_run.alias("same_run"),
        )
    )


def check_sample_sheets(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Add `sheet_ok` and `sheet_bytes`. Any regular file passes, even if it is empty."""
    sheets = requests.withColumn("file_path", col("sample_sheet"))
    size = col("size_bytes")
    return _with_size(sheets, listing).select(
        *requests.columns, size.isNotNull().alias("sheet_ok"), size.alias("sheet_bytes")
    )


def _with_size(files: DataFrame, listing: DataFrame, how: str = "left") -> DataFrame:
    sizes = listing.filter("is_file").select("file_path", "size_bytes")
    return catalog.lookup_in_store(files, sizes, how)


def _with_header(files: DataFrame, heads: DataFrame) -> DataFrame:
    first_lines = heads.select("file_path", "first_line")
    return catalog.parse_headers(catalog.lookup_in_store(files, first_lines))


def _explode_roles(df: DataFrame, n_roles: Column) -> DataFrame:
    roles = F.slice(lit(list(file_names.ROLES)), 1, n_roles)
    return df.select("*", posexplode(roles).alias("ordinal", "member_role"))
