"""Record-level checks on decompressed FASTQ files, for errors the first line alone cannot reveal.

The input is keyed by `folder`, `file_name` and `record_no`, and may contain duplicate rows. Bases
and quality scores are never shuffled, and rows are pre-aggregated before any shuffle by file or
lane, so a very large file is distributed across the cluster without skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    left,
    length,
    lit,
    min_by,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
)

from seqlake import codes
from seqlake.functions import file_names, headers
from seqlake.operators.catalog import parse_headers
from seqlake.operators.skew import skew_safe_lookup
from seqlake.workspace import materialize

FILE_KEYS = ["folder", "file_name"]


def forward_reads(reads: DataFrame) -> DataFrame:
    return reads.filter(col("file_name").endswith(file_names.role_ending("R1")))


def get_labelled_forward_reads(reads: DataFrame) -> DataFrame:
    """Return R1 records whose header has a lane, along with the parsed header fields."""
    parsed_reads = parse_headers(forward_reads(reads), "header_line")
    return parsed_reads.filter(col("lane").isNotNull())


def count_records(reads: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return partial counts of distinct records per file and `group_cols`, for the caller to sum.

    Each row covers a bucket of up to 64 adjacent records, with their count `n_records` and minimum
    `record_no`. Every record sets one bit in a bitmask, which deduplicates rows and allows map-side
    aggregation, whereas a plain `distinct` would shuffle every record.
    """
    record_bit = expr("shiftleft(1L, cast(record_no & 63 AS int))")
    return (
        reads.groupBy(*FILE_KEYS, shiftright("record_no", 6), *group_cols)
        .agg(
            bit_count(bit_or(record_bit)).cast("bigint").alias("n_records"),
            F.min("record_no").alias("record_no"),
        )
        .select(*FILE_KEYS, *group_cols, "n_records", "record_no")
    )


def check_record_format(reads: DataFrame) -> DataFrame:
    """Return one row per malformed record, with the error code of its first failed check."""
    header, bases, separator, qualities = (
        col(name) for name in ("header_line", "bases", "plus_line", "qualities")
    )
    is_incomplete = (
        header.isNull() | bases.isNull() | separator.isNull() | qualities.isNull()
    )
    error_code = (
        when(is_incomplete, codes.INCOMPLETE)
        .when(~headers.is_header(header), codes.BAD_HEADER)
        .when(~separator.startswith("+"), codes.BAD_SEPARATOR)
        .when(length(bases) != length(qualities), codes.LENGTH_MISMATCH)
        .when(~bases.rlike(r"^[ACGTNacgtn]*+\z"), codes.BAD_BASE)
        .when(~qualities.rlike(r"^[!-~]*+\z"), codes.BAD_QUALITY)
    )
    return (
        reads.select(*FILE_KEYS, "record_no", error_code.alias("error_code"))
        .filter(col("error_code").isNotNull())
        .distinct()
    )


def check_all_headers(reads: DataFrame) -> DataFrame:
    """Count headers per file whose run or lane differs from the file's first well-formed header."""
    parsed_reads = parse_headers(reads, "header_line")
    lanes_per_file = materialize(
        count_records(parsed_reads, headers.LANE_FIELDS)
        .groupBy(*FILE_KEYS, *headers.LANE_FIELDS)
        .agg(
            F.sum("n_records").alias("n_records"), F.min("record_no").alias("record_no")
        )
    )
    run = array(*headers.RUN_FIELDS)
    lane = col("lane")
    is_parsed = lane.isNotNull()
    baselines = (
        lanes_per_file.filter(is_parsed)
        .groupBy(*FILE_KEYS)
        .agg(
            min_by(run, "record_no").alias("first_run"),
            min_by(lane, "record_no").alias("first_lane"),
        )
        .withColumn("header_label", concat_ws("_", "first_run", "first_lane"))
    )
    run_mismatch = is_parsed & (run != col("first_run"))
    lane_mismatch = ~run_mismatch & (lane != col("first_lane"))
    return (
        skew_safe_lookup(lanes_per_file, baselines, FILE_KEYS)
        .groupBy(*FILE_KEYS, "header_label")
        .agg(
            F.sum("n_records").alias("n_records"),
            _count_records_where(~is_parsed).alias("n_unparsed"),
            _count_records_where(run_mismatch).alias("n_other_run"),
            _count_records_where(lane_mismatch).alias("n_other_lane"),
            F.min(when(run_mismatch | lane_mismatch, col("record_no"))).alias(
                "first_other_record"
            ),
        )
    )


def check_mate_sync(reads: DataFrame) -> DataFrame:
    """Check whether each R1 file and its mates have the same read ids at the same positions.

    R2 is always reported, an index file only if it exists. A single shuffle aligns all four files
    by position and also deduplicates rows.
    """
    file_name = col("file_name")
    suffix_length = len(file_names.role_ending("R1"))
    # Read ids start with '@', so '' is a safe sentinel for a missing id. Null means no record.
    read_ids = reads.select(
        "folder",
        left(file_name, length(file_name) - suffix_length).alias("stem"),
        right(file_name, lit(suffix_length)).alias("ending"),
        "record_no",
        coalesce(headers.read_id(col("header_line")), lit("")).alias("read_id"),
    ).filter(col("ending").isin(*map(file_names.role_ending, file_names.ROLES)))
    ids_by_position = read_ids.groupBy("record_no", "folder", "stem").agg(
        *(
            F.max(
                when(col("ending") == file_names.role_ending(role), col("read_id"))
            ).alias(role)
            for role in file_names.ROLES
        )
    )
    comparisons = array(*map(_mate_comparison, file_names.COMPANION_ROLES))
    return (
        ids_by_position.groupBy("folder", "stem")
        .agg(comparisons.alias("comparisons"))
        .select(
            "folder",
            concat("stem", lit(file_names.role_ending("R1"))).alias("r1_name"),
            inline("comparisons"),
        )
        .filter(col("n_paired") + col("n_r1_only") > 0)
        .filter((col("mate_role") == "R2") | (col("n_paired") + col("n_mate_only") > 0))
    )


def find_repeated_reads(reads: DataFrame) -> DataFrame:
    """Return R1 files that contain duplicate reads or share reads with another R1 file.

    Shared ids are counted as all ids minus those unique to one file. This avoids collecting the
    files for each id and joining back to them, no matter how many files contain it.
    """
    header = col("header_line")
    records = forward_reads(reads).filter(headers.is_header(header))
    ids_by_file = records.select(
        headers.read_id(header).alias("read_id"), *FILE_KEYS
    ).distinct()
    # Group by the hash first so that Spark sorts integers instead of ids with a common prefix.
    unshared_ids = (
        ids_by_file.groupBy(xxhash64("read_id"), "read_id")
        .agg(
            count("*").alias("n_files"),
            *(F.min(name).alias(name) for name in FILE_KEYS),
        )
        .filter(col("n_files") == 1)
    )
    partial_counts = (
        count_records(records, [])
        .unionByName(
            ids_by_file.select(*FILE_KEYS, lit(1).alias("n_ids")),
            allowMissingColumns=True,
        )
        .unionByName(
            unshared_ids.select(*FILE_KEYS, lit(1).alias("n_own")),
            allowMissingColumns=True,
        )
    )
    n_ids = F.sum("n_ids")
    return (
        partial_counts.groupBy(*FILE_KEYS)
        .agg(
            n_ids.alias("n_ids"),
            (F.sum("n_records") - n_ids).alias("n_extra"),
            (n_ids - count("n_own")).alias("n_shared"),
        )
        .filter((col("n_extra") > 0) | (col("n_shared") > 0))
    )


def lane_read_counts(reads: DataFrame) -> DataFrame:
    """Count total reads, filtered reads, control reads, barcoded reads and bases per lane."""
    flag_cols = {
        "n_filtered": col("is_filtered") == "Y",
        "n_control": col("control_number").rlike(r"^0*+[0-9]++\z"),
        "n_barcoded": headers.has_barcode(col("index_reads")),
    }
    derived_cols = flag_cols | {"read_length": coalesce(length("bases"), lit(0))}
    records = get_labelled_forward_reads(reads).withColumns(derived_cols)
    return (
        count_records(records, ["header_label", *derived_cols])
        .groupBy("header_label")
        .agg(
            F.sum("n_records").alias("n_reads"),
            *(_count_records_where(col(name)).alias(name) for name in flag_cols),
            F.sum(col("n_records") * col("read_length")).alias("n_bases"),
        )
    )


def _count_records_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n_records")).otherwise(0))


def _mate_comparison(role: str) -> Column:
    """Build aggregates comparing R1 to `role`, given a row per position and an id column per role."""
    r1_id, mate_id = col("R1"), col(role)
    is_paired = r1_id.isNotNull() & mate_id.isNotNull()
    id_mismatch = is_paired & ((r1_id != mate_id) | (r1_id == ""))
    is_unpaired = r1_id.isNull() != mate_id.isNull()
    return struct(
        lit(role).alias("mate_role"),
        count_if(is_paired).alias("n_paired"),
        count_if(is_unpaired & mate_id.isNull()).alias("n_r1_only"),
        count_if(is_unpaired & r1_id.isNull()).alias("n_mate_only"),
        count_if(id_mismatch).alias("n_different"),
        F.min(when(is_unpaired | id_mismatch, col("record_no"))).alias("first_problem"),
    )
