"""Validation of archive requests.

Each request is checked against a fixed sequence of rules. The first rule that rejects it sets the
error code, and warnings from earlier rules are retained.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from seqlake import codes
from seqlake.functions import file_names, headers, paths
from seqlake.operators import checks, read_sets
from seqlake.operators.frames import with_columns_once
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup

READY = "ready"
REJECTED = "rejected"

# These codes are reported for every member that fails the check; other codes only for the first.
_MEMBER_CHECK_CODES = (
    codes.PATH_HEADER_MISMATCH,
    codes.FILE_TOO_SMALL,
    codes.NO_INDEX_FIELD,
    codes.NO_BARCODE,
    codes.MIXED_RUNS,
)


class ValidationRule(NamedTuple):
    code: str | Column
    fails: Column
    rejects: bool | Column = True


def _build_validation_rules() -> list[ValidationRule]:
    """Return the rules in order. `r1` describes a request's R1 file and `members` its read set."""
    r1 = col("r1")
    members = col("members")
    forward_reads = col("forward_reads")
    member_error = coalesce(
        *(get(members, ordinal).error_code for ordinal in (1, 2, 3))
    )
    is_strict = ~col("allow_check_failures")
    return [
        ValidationRule(r1.error_code, r1.error_code.isNotNull()),
        ValidationRule(codes.SHORT_HEADER, ~r1.has_lane),
        ValidationRule(codes.NOT_R1, ~file_names.is_forward_reads(forward_reads)),
        ValidationRule(member_error, member_error.isNotNull()),
        ValidationRule(codes.SHORT_HEADER, array_contains(members.has_lane, False)),
        ValidationRule(
            codes.PATH_HEADER_MISMATCH,
            array_contains(members.path_ok, False),
            is_strict,
        ),
        ValidationRule(
            codes.FILE_TOO_SMALL,
            ~read_sets.size_ok(array_min(members.size_bytes)),
            is_strict,
        ),
        ValidationRule(
            codes.NO_INDEX_FIELD, array_contains(members.barcode, codes.NO_INDEX_FIELD)
        ),
        ValidationRule(
            codes.NO_BARCODE, array_contains(members.barcode, codes.NO_BARCODE), False
        ),
        ValidationRule(
            codes.MIXED_RUNS, size(array_distinct(members.run)) > 1, is_strict
        ),
        ValidationRule(codes.MISSING_SAMPLE_SHEET, ~col("sheet_ok")),
        ValidationRule(
            codes.UNPAIRABLE, ~file_names.matches_lane(forward_reads, r1.lane)
        ),
    ]


def validate_read_sets(
    requests: DataFrame,
    listing: DataFrame,
    heads: DataFrame,
    machine_types: MachineTypes,
) -> DataFrame:
    """Return one verdict per request, without opening or writing files or checking for archives.

    A verdict contains the request's columns, with defaults applied, plus:

    - `status`, `error_code` and `warnings` (comma-separated codes);
    - `mismatched_labels`, `size_results`, and the per-file results in `members`, used by `faults`;
    - `archive_dir`, `lane`, `member_bytes` and `sheet_bytes`, used to plan the copy.

    Each lane's files are looked up and parsed once, regardless of how many requests reference it.
    """
    requests = read_sets.with_defaults(requests)
    lanes = _inspect_lanes(requests, listing, heads, machine_types)
    enriched = skew_safe_lookup(
        read_sets.check_sample_sheets(requests, listing), lanes, ["forward_reads"]
    )
    validated = _apply_validation_rules(_with_members(enriched))

    r1 = col("r1")
    members = col("members")
    is_valid = col("error_code").isNull()
    archive_dir = paths.join_path(
        col("dest_dir"), paths.archive_name(r1.run_name, r1.lane)
    )
    return validated.select(
        *requests.columns,
        when(is_valid, READY).otherwise(REJECTED).alias("status"),
        "error_code",
        "warnings",
        array_compact(members.mismatched_label).alias("mismatched_labels"),
        transform(members.size_bytes, read_sets.size_ok).alias("size_results"),
        when(is_valid, archive_dir).alias("archive_dir"),
        r1.lane.alias("lane"),
        members.size_bytes.alias("member_bytes"),
        "sheet_bytes",
        "members",
    )


def faults() -> Column:
    """Return an array of a request's warnings and errors, one entry per code and offending path.

    Requires the verdict columns plus `planned_dir` and `sheet_clashes`.
    """
    members = col("members")
    forward_reads = col("forward_reads")

    def build_faults_for_code(code: Column) -> Column:
        def fails_check(member: Column) -> Column:
            return (
                when(code == codes.PATH_HEADER_MISMATCH, ~member.path_ok)
                .when(
                    code == codes.FILE_TOO_SMALL, ~read_sets.size_ok(member.size_bytes)
                )
                .when(code == codes.MIXED_RUNS, member.run != members[0].run)
                .otherwise(member.barcode == code)
            )

        def build_fault(member: Column) -> Column:
            role = get(lit(list(file_names.ROLES)), member.ordinal)
            label = concat_ws("_", split(member.run, ":"), member.lane)
            has_label = code.isin(codes.PATH_HEADER_MISMATCH, codes.MIXED_RUNS)
            is_too_small = code == codes.FILE_TOO_SMALL
            return struct(
                code.alias("fault_code"),
                coalesce(
                    request_path, file_names.sibling_path(forward_reads, role)
                ).alias("file_path"),
                (~code.eqNullSafe(col("error_code"))).alias("is_warning"),
                when(has_label, label).alias("header_label"),
                when(is_too_small, member.size_bytes).alias("size_bytes"),
                when(is_too_small, col("min_file_size")).alias("min_file_size"),
            )

        # Some codes are reported against a request-level path, regardless of the member results.
        request_path = (
            when(code.isin(codes.NOT_R1, codes.UNPAIRABLE), forward_reads)
            .when(code == codes.MISSING_SAMPLE_SHEET, col("sample_sheet"))
            .when(
                (code == codes.WRITE_FAILED) & col("sheet_clashes"), col("sample_sheet")
            )
            .when(
                code.isin(codes.ARCHIVE_EXISTS, codes.WRITE_FAILED), col("planned_dir")
            )
        )
        members_by_severity = concat(
            F.filter(members, lambda member: member.error_code.isNotNull()),
            F.filter(members, lambda member: ~member.has_lane),
            members,
        )
        failing = when(code.isin(*_MEMBER_CHECK_CODES), F.filter(members, fails_check))
        return transform(
            failing.otherwise(F.slice(members_by_severity, 1, 1)), build_fault
        )

    fault_codes = array_remove(split(concat_ws(",", "warnings", "error_code"), ","), "")
    return array_distinct(flatten(transform(fault_codes, build_faults_for_code)))


def ready(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(col("error_code").isNull())


def filter_rejected(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(col("error_code").isNotNull())


def _inspect_lanes(
    requests: DataFrame,
    listing: DataFrame,
    heads: DataFrame,
    machine_types: MachineTypes,
) -> DataFrame:
    """Collect check results for each requested R1 file and up to three siblings into `files`."""
    lanes = requests.groupBy("forward_reads").agg(
        bool_or("has_index").alias("has_index")
    )
    expected_files = read_sets.get_expected_files(lanes)
    files = read_sets.resolve_members(expected_files, listing, heads, machine_types)
    is_mismatched = col("error_code").isNull() & ~col("path_ok")
    check_results = struct(
        "ordinal",
        "size_bytes",
        "error_code",
        "path_ok",
        "lane",
        col("lane").isNotNull().alias("has_lane"),
        checks.barcode_outcome().alias("barcode"),
        concat_ws(":", *headers.RUN_FIELDS).alias("run"),
        when(col("ordinal") == 0, col("run_name")).alias("run_name"),
        when(is_mismatched, col("header_label")).alias("mismatched_label"),
    )
    return (
        files.withColumn("path_ok", checks.path_matches_header())
        .select("forward_reads", check_results.alias("findings"))
        .groupBy("forward_reads")
        .agg(sort_array(collect_list("findings")).alias("files"))
    )


def _with_members(requests: DataFrame) -> DataFrame:
    """Add `r1` and `members` from the lane's `files`, selecting members like `expand_read_sets`."""
    forward_reads = col("forward_reads")
    r1 = col("files")[0]
    count = when(read_sets.has_companions(r1.lane), read_sets.member_count()).otherwise(
        1
    )
    members = when(
        file_names.matches_lane(forward_reads, r1.lane), F.slice("files", 1, count)
    )
    return with_columns_once(
        requests, r1=r1, members=members.otherwise(array_repeat(r1, count))
    )


def _apply_validation_rules(requests: DataFrame) -> DataFrame:
    rules = _build_validation_rules()
    rejection_indexes = (
        when(rule.fails & rule.rejects, i) for i, rule in enumerate(rules)
    )
    evaluated = with_columns_once(
        requests,
        failed=array(*(when(rule.fails, rule.code) for rule in rules)),
        n_passed=coalesce(*rejection_indexes, lit(len(rules))),
    )
    return evaluated.withColumns(
        {
            "error_code": get("failed", "n_passed"),
            "warnings": array_join(F.slice("failed", 1, "n_passed"), ","),
        }
    )
