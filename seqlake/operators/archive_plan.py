"""Build a copy plan from validation verdicts and resolve conflicts over archive folders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    count,
    desc,
    get,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from seqlake.functions import file_names, paths
from seqlake.operators import validation
from seqlake.operators.skew import skew_safe_lookup, with_preceding_aggregates
from seqlake.workspace import materialize

SHEET_ORDINAL = len(file_names.ROLES)


def plan_archive(verdicts: DataFrame) -> DataFrame:
    """Explode each ready request into one row per file to copy: FASTQs, then the sample sheet.

    Adds `ordinal`, `source_path`, `size_bytes` and `dest_name` to the verdict's columns.
    """
    sizes = array_append("member_bytes", col("sheet_bytes"))
    is_sheet = col("ordinal") == F.size("member_bytes")
    sheet_path = col("sample_sheet")
    role = get(lit(list(file_names.ROLES)), "ordinal")
    fastq_path = file_names.sibling_path(col("forward_reads"), role)
    archived_name = file_names.archived_name(paths.basename(fastq_path), col("lane"))
    return (
        validation.ready(verdicts)
        .select("*", posexplode(sizes).alias("ordinal", "size_bytes"))
        .withColumns(
            {
                "ordinal": when(is_sheet, SHEET_ORDINAL).otherwise(col("ordinal")),
                "source_path": when(is_sheet, sheet_path).otherwise(fastq_path),
                "dest_name": when(is_sheet, paths.basename(sheet_path)).otherwise(
                    archived_name
                ),
            }
        )
    )


def sheet_clashes() -> Column:
    """Check whether a ready request's sample sheet name collides with an archived FASTQ name."""

    def collides_with_sheet(role: Column) -> Column:
        name = paths.basename(file_names.sibling_path(col("forward_reads"), role))
        return file_names.archived_name(name, col("lane")) == paths.basename(
            col("sample_sheet")
        )

    roles = F.slice(lit(list(file_names.ROLES)), 1, F.size("member_bytes"))
    return F.exists(roles, collides_with_sheet)


def sheet_collides_with_manifest() -> Column:
    manifest_path = paths.get_manifest_path(col("archive_dir"))
    return paths.basename(col("sample_sheet")) == paths.basename(manifest_path)


def filter_admitted_requests(
    verdicts: DataFrame, listing: DataFrame | None = None
) -> DataFrame:
    """Deduplicate ready requests by `archive_dir`, keeping the lowest `request_id`.

    If `listing` is given, requests whose folder already exists in it are excluded.
    """
    first_requests = (
        validation.ready(verdicts)
        .groupBy("archive_dir")
        .agg(
            min_by(struct(*verdicts.drop("archive_dir").columns), "request_id").alias(
                "first"
            )
        )
        .select("archive_dir", "first.*")
    )
    return (
        first_requests
        if listing is None
        else _join_listing(first_requests, listing, "anti")
    )


def find_archive_conflicts(verdicts: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the ready requests that are not admitted because of a folder conflict.

    The folder either `exists` in the listing, even if empty or as a file, or is `claimed` by the
    ready request with the lowest ID.
    """
    ready_requests = materialize(
        validation.ready(verdicts).select("request_id", "archive_dir")
    )
    exists = col("file_path").isNotNull()
    folders = ready_requests.groupBy("archive_dir").agg(
        F.min("request_id").alias("first_id"), count("*").alias("n_requests")
    )
    conflicts = (
        _join_listing(folders, listing, "left")
        .filter(exists | (col("n_requests") > 1))
        .select(
            "archive_dir",
            when(exists, "exists").otherwise("claimed").alias("conflict_kind"),
            when(~exists, col("first_id")).alias("claimed_by"),
        )
    )
    return (
        skew_safe_lookup(ready_requests, conflicts, ["archive_dir"], "inner")
        .filter(~col("claimed_by").eqNullSafe(col("request_id")))
        .select("request_id", "archive_dir", "conflict_kind", "claimed_by")
    )


def balance_copy_batches(
    verdicts: DataFrame, listing: DataFrame, n_batches: int = 16
) -> DataFrame:
    """Assign each admitted request to one of `n_batches` batches, balanced by total bytes.

    Lanes are sorted by descending size and assigned in snake order (1..n, then n..1), so no two
    batches differ by more than the size of the largest lane.
    """
    total_bytes = aggregate(
        "member_bytes", "sheet_bytes", lambda total, size: total + size
    )
    request_sizes = verdicts.select(
        "request_id",
        "status",
        "error_code",
        "archive_dir",
        total_bytes.alias("total_bytes"),
    )
    ranked = with_preceding_aggregates(
        filter_admitted_requests(request_sizes, listing).drop("archive_dir"),
        "status",
        [desc("total_bytes"), "request_id"],
        n_larger=(F.sum, lit(1)),
    )
    cycle_position = coalesce("n_larger", lit(0)) % (2 * n_batches)
    batch_no = least(cycle_position + 1, 2 * n_batches - cycle_position).cast("int")
    return ranked.select("request_id", "total_bytes", batch_no.alias("batch_no"))


def _join_listing(folders: DataFrame, listing: DataFrame, how: str) -> DataFrame:
    """Sort-merge join archive folders to the listing on path.

    `folders` is already partitioned by the join key, so only the listing is shuffled.
    """
    return folders.join(
        listing.hint("merge"), col("archive_dir") == col("file_path"), how
    )
