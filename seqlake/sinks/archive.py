"""The archive job: validate all requests, copy the files in parallel, then publish each lane."""

import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    size,
    struct,
    when,
)

from seqlake import codes
from seqlake.operators import (
    archive_audit,
    archive_plan,
    manifests,
    read_sets,
    validation,
)
from seqlake.operators.archive_plan import SHEET_ORDINAL
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup
from seqlake.operators.validation import REJECTED
from seqlake.sinks.destinations import (
    Archive,
    ArchiveExists,
    Destination,
    FolderDestination,
)
from seqlake.sinks.tables import BatchTable
from seqlake.sources import contents
from seqlake.sources.listing import scan_files
from seqlake.sources.machine_types import BUILT_IN, warn_of_fallback
from seqlake.sources.volumes import FolderVolume, Volume
from seqlake.storage import map_rows, get_io_task_count, open_content
from seqlake.workspace import new_scratch_dir, materialize, stage_lifetime

ARCHIVED = "archived"
FAILED = "failed"

_VERDICTS_SCHEMA = (
    "request_id bigint, forward_reads string, dest_dir string, sample_sheet string, "
    "has_index boolean, min_file_size bigint, allow_check_failures boolean, "
    "error_code string, warnings string, mismatched_labels array<string>, "
    "size_results array<boolean>, archive_dir string, lane string, member_bytes array<bigint>, "
    "sheet_bytes bigint, members array<struct<ordinal: int, size_bytes: bigint, "
    "error_code: string, path_ok: boolean, lane: string, has_lane: boolean, barcode: string, "
    "run: string>>"
)
_COPIES_SCHEMA = (
    "request_id bigint, ordinal int, dest_name string, size_bytes bigint, md5 string, "
    "error_code string, error_detail string"
)
# `archive_dir` is set only for archived requests, `planned_dir` for all that passed validation.
_OUTCOMES_SCHEMA = (
    "request_id bigint, status string, error_code string, warnings string, archive_dir string, "
    "n_files bigint, total_bytes bigint, forward_reads string, dest_dir string, "
    "planned_dir string, error_detail string"
)
RESULTS_SCHEMA = (
    f"{_OUTCOMES_SCHEMA}, mismatched_labels array<string>, size_results array<boolean>, "
    "faults array<struct<fault_code: string, file_path: string, is_warning: boolean, "
    "header_label: string, size_bytes: bigint, min_file_size: bigint>>"
)


class JobFolderInUse(ValueError):
    """Raised when the job directory already contains state for a different set of requests."""


def archive_runs(
    requests: DataFrame,
    machine_types: MachineTypes | None = None,
    source: Volume | None = None,
    destination: Destination | None = None,
    job_dir: str | None = None,
) -> DataFrame:
    """Archive every valid request and return one result row per request.

    Each request needs a unique `request_id` and the absolute paths `forward_reads`, `dest_dir` and
    `sample_sheet`. The columns `has_index`, `min_file_size` and `allow_check_failures` are
    optional. By default, paths refer to a shared file system mounted on all executors. Pass a
    `job_dir` to make the job resumable. The `faults` column of the results identifies the file
    that caused each error or warning.
    """
    if machine_types is None:
        warn_of_fallback("no machine-type list was given")
        machine_types = BUILT_IN
    spark = requests.sparkSession
    job = ArchiveJob(
        spark,
        source or FolderVolume(),
        destination or FolderDestination(),
        job_dir or new_scratch_dir(spark, "archive"),
    )
    return job.run(requests, machine_types)


def validate_from_source(
    source: Volume, requests: DataFrame, machine_types: MachineTypes
) -> DataFrame:
    """Validate requests directly against the source files, reading only their first lines."""
    heads = materialize(
        source.find(read_sets.get_requested_paths(requests), contents.scan_headers)
    )
    listing = heads.withColumn("is_file", lit(True))
    return validation.validate_read_sets(requests, listing, heads, machine_types)


def read_back_archives(results: DataFrame, destination: Destination) -> DataFrame:
    """Return the current size, MD5 and read-only flag of each file in a job's archives."""
    roots = results.filter(col("archive_dir").isNotNull()).select(
        col("archive_dir").alias("root_path"), lit(True).alias("is_recursive")
    )
    archived_files = scan_files(roots, destination.base).filter("is_file")
    read_only = ~archive_audit.is_writable(col("file_mode"))
    return contents.checksum_files(
        FolderVolume(destination.base).with_content(archived_files)
    ).join(
        archived_files.select("file_path", read_only.alias("read_only")), "file_path"
    )


class ArchiveJob:
    """Archives one batch of requests, checkpointing progress to four tables in `job_dir`.

    Validation results (`verdicts`) and admitted requests (`plan`) are persisted before any file is
    copied, so the job never treats its own archives as conflicts. `copies` has one row per file
    that was staged or failed to stage, and `results` has one row per finished request. Rerunning
    with the same `job_dir` resumes where the previous attempt stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Volume,
        destination: Destination,
        job_dir: str,
    ):
        self.source = source
        self.destination = destination
        self.job_dir = job_dir
        self._verdicts = BatchTable(spark, f"{job_dir}/verdicts", _VERDICTS_SCHEMA)
        self._plan = BatchTable(
            spark, f"{job_dir}/plan", f"{_VERDICTS_SCHEMA}, ticket string"
        )
        self._copies = BatchTable(spark, f"{job_dir}/copies", _COPIES_SCHEMA)
        self._results = BatchTable(spark, f"{job_dir}/results", RESULTS_SCHEMA)
        self._start_id = uuid.uuid4().hex

    def run(
        self,
        requests: DataFrame,
        machine_types: MachineTypes,
        taken: DataFrame | None = None,
    ) -> DataFrame:
        """Run or resume the job and return the results table.

        `taken` lists paths to treat as existing, in addition to those in the destination.
        """
        self.plan(requests, machine_types, taken)
        if not self._results.has("all"):
            self.copy(self.pending_files())
            publish_outcomes = self._publishing(self._unfinished())
            outcomes = publish_outcomes.unionByName(
                self._refusals(), allowMissingColumns=True
            )
            self._report(outcomes, "all")
        return self._results.read()

    def plan(
        self,
        requests: DataFrame,
        machine_types: MachineTypes,
        taken: DataFrame | None = None,
    ) -> DataFrame:
        """Select the requests to archive, reusing the plan from a previous attempt if present."""
        if self._verdicts.has("all"):
            self._refuse_other_requests(requests)
        else:
            with stage_lifetime(requests.sparkSession):
                self._verdicts.add(
                    validate_from_source(self.source, requests, machine_types), "all"
                )
        if not self._plan.has("all"):
            self._admit(validation.ready(self._verdicts.read()), taken)
        return self._plan.read()

    def pending_files(self) -> DataFrame:
        """Return the planned files that no attempt of this job has processed yet."""
        is_sheet = col("ordinal") == SHEET_ORDINAL
        should_copy = ~(is_sheet & archive_plan.sheet_collides_with_manifest())
        planned_files = archive_plan.plan_archive(self._plan.read()).filter(should_copy)
        planned_files = planned_files.select(
            "request_id",
            "ordinal",
            "archive_dir",
            "ticket",
            "dest_name",
            col("source_path").alias("file_path"),
            "size_bytes",
        )
        return planned_files.join(
            self._copies.read(), ["request_id", "ordinal"], "anti"
        )

    def copy(self, files: DataFrame) -> None:
        """Stage pending files, computing their checksums in the same pass."""
        stage_fn = partial(_stage_files, self.destination)
        copy_results = contents.map_files(
            self.source.with_content(files), stage_fn, _COPIES_SCHEMA
        )
        self._copies.add(copy_results, uuid.uuid4().hex)

    def publish(self) -> None:
        """Publish the archives that are fully staged, without waiting for the rest of the job."""
        self._report(
            self._publishing(self._unfinished().filter("is_whole")), uuid.uuid4().hex
        )

    def _admit(self, valid_requests: DataFrame, taken: DataFrame | None) -> None:
        """Write the plan table.

        Requests with a sample sheet name collision fail early and do not reserve a directory.
        """
        admitted = archive_plan.filter_admitted_requests(
            valid_requests.filter(~archive_plan.sheet_clashes()), taken
        )
        collisions = valid_requests.filter(archive_plan.sheet_clashes())
        if not collisions.isEmpty():
            dir_owners = admitted.select(
                "archive_dir", col("request_id").alias("owner")
            )
            if taken is not None:
                existing_dirs = taken.select(col("file_path").alias("archive_dir"))
                collisions = skew_safe_lookup(
                    collisions, existing_dirs, ["archive_dir"], "anti"
                )
            requests_to_fail = skew_safe_lookup(
                collisions, dir_owners, ["archive_dir"]
            ).filter(col("owner").isNull() | (col("owner") > col("request_id")))
            fail_fn = partial(_fail_name_collisions, self.destination)
            self._report(
                map_rows(requests_to_fail, fail_fn, _OUTCOMES_SCHEMA), "clashes"
            )
        staging_id = concat_ws("-", lit(self._start_id), "request_id")
        self._plan.add(admitted.withColumn("ticket", staging_id), "all")

    def _report(self, outcomes: DataFrame, batch_id: str) -> None:
        """Join outcomes with their validation details and append them to the results table."""
        validation_details = self._verdicts.read().withColumn(
            "sheet_clashes", archive_plan.sheet_clashes()
        )
        validation_details = validation_details.drop(
            *outcomes.drop("request_id").columns
        )
        results = outcomes.join(validation_details, "request_id", "left")
        self._results.add(results.withColumn("faults", validation.faults()), batch_id)

    def _refuse_other_requests(self, requests: DataFrame) -> None:
        """Raise `JobFolderInUse` if `requests` differ from those stored in `job_dir`.

        This prevents a reused job directory from returning stale results for new requests.
        """
        request_columns = ["request_id", *read_sets.PATH_COLUMNS, *read_sets.OPTIONS]
        incoming = read_sets.with_defaults(requests).select(request_columns)
        stored = self._verdicts.read().select(request_columns)
        if not incoming.subtract(stored).union(stored.subtract(incoming)).isEmpty():
            raise JobFolderInUse(f"{self.job_dir} holds a job with other requests.")

    def _unfinished(self) -> DataFrame:
        """Return planned requests that have no result yet, joined with their staging progress."""
        error = when(
            col("error_code").isNotNull(), struct("error_code", "error_detail")
        )
        copy_summary = (
            self._copies.read()
            .groupBy("request_id")
            .agg(
                collect_list(struct("dest_name", "size_bytes")).alias("files"),
                manifests.manifest_body().alias("manifest"),
                F.min(error).alias("copy_error"),
            )
        )
        n_sheets = when(archive_plan.sheet_collides_with_manifest(), 0).otherwise(1)
        is_complete = size("files").eqNullSafe(size("member_bytes") + n_sheets)
        return (
            self._plan.read()
            .join(self._results.read(), "request_id", "anti")
            .join(copy_summary, "request_id", "left")
            .withColumn("is_whole", is_complete)
        )

    def _publishing(self, archives: DataFrame) -> DataFrame:
        """Return a lazy DataFrame of outcomes for unfinished requests.

        Evaluating it publishes the archives as a side effect.
        """
        publish_fn = partial(_publish_archives, self.destination, self._start_id)
        repartitioned = archives.drop("members").repartition(
            get_io_task_count(self._plan.read())
        )
        return map_rows(repartitioned, publish_fn, _OUTCOMES_SCHEMA)

    def _refusals(self) -> DataFrame:
        """Return rejection outcomes for requests that are not in the plan and have no result."""
        return (
            self._verdicts.read()
            .join(self._plan.read(), "request_id", "anti")
            .join(self._results.read(), "request_id", "anti")
            .select(
                "request_id",
                lit(REJECTED).alias("status"),
                coalesce("error_code", lit(codes.ARCHIVE_EXISTS)).alias("error_code"),
                "warnings",
                "forward_reads",
                "dest_dir",
                col("archive_dir").alias("planned_dir"),
            )
        )


def _stage_files(destination: Destination, files: Iterator[dict]) -> Iterator[dict]:
    for file, error in destination.in_groups(files, _stage):
        yield file | _error_fields(error) if error else file


def _stage(destination: Destination, file: dict) -> None:
    archive = Archive(file["archive_dir"], file["ticket"])
    dest_name = file["dest_name"]
    content = file.pop("content")
    read_only = file["ordinal"] != SHEET_ORDINAL
    try:
        if "/" in dest_name:
            raise ValueError(f"not a file name: {dest_name}")
        with open_content(content) as source:
            file["md5"], bytes_written = destination.stage(
                archive, dest_name, source, read_only
            )
        if bytes_written != file["size_bytes"]:
            raise OSError(f"{file['file_path']} changed after it was validated")
    except (ArchiveExists, OSError, ValueError) as error:
        file |= _error_fields(error)


def _fail_name_collisions(
    destination: Destination, requests: Iterator[dict]
) -> Iterator[dict]:
    for row in requests:
        status = FAILED
        error = ValueError("the sample sheet is named like a FASTQ file")
        with suppress(OSError, ValueError):
            if destination.has(Archive(row["archive_dir"], "")):
                status, error = REJECTED, ArchiveExists(row["archive_dir"])
        outcome = {
            "status": status,
            "archive_dir": None,
            "planned_dir": row["archive_dir"],
        }
        yield row | _error_fields(error) | outcome


def _publish_archives(
    destination: Destination, start_id: str, archives: Iterator[dict]
) -> Iterator[dict]:
    for row, _ in destination.in_groups(archives, _prepare):
        archive = Archive(row["archive_dir"], row["ticket"])
        result = row | (row["copy_error"] or _publish(destination, archive, row))
        result |= {"status": ARCHIVED, "planned_dir": archive.folder}
        if result["error_code"]:
            status = FAILED if result["error_code"] == codes.WRITE_FAILED else REJECTED
            result |= {"status": status, "archive_dir": None}
            # Best-effort cleanup: it may fail like the copy did, which does not affect the result.
            with suppress(OSError, ValueError):
                destination.abandon(
                    archive, discard=archive.ticket.startswith(start_id)
                )
        yield result


def _prepare(destination: Destination, row: dict) -> None:
    """Prepare a fully staged archive. Failures are retried and reported at publish time."""
    if row["is_whole"] and not row["copy_error"]:
        archive = Archive(row["archive_dir"], row["ticket"])
        with suppress(OSError, ValueError):
            destination.prepare(archive, row["manifest"].encode())


def _publish(destination: Destination, archive: Archive, row: dict) -> dict:
    try:
        if not row["is_whole"]:
            raise OSError("a file left the source after it was validated")
        expected_sizes = {
            file["dest_name"]: file["size_bytes"] for file in row["files"]
        }
        published_sizes = destination.publish(
            archive, expected_sizes, row["manifest"].encode()
        )
    except (ArchiveExists, OSError, ValueError) as error:
        return _error_fields(error)
    return {
        "n_files": len(published_sizes),
        "total_bytes": sum(published_sizes.values()),
    }


def _error_fields(error: Exception) -> dict:
    code = (
        codes.ARCHIVE_EXISTS if isinstance(error, ArchiveExists) else codes.WRITE_FAILED
    )
    return {"error_code": code, "error_detail": f"{type(error).__name__}: {error}"}
