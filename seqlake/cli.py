"""Command-line interface for running jobs from a shell or through `spark-submit`."""

import argparse
import os
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from seqlake.operators.clearance import CLEARABLE, verify_runs_archived
from seqlake.operators.read_sets import OPTIONS, PATH_COLUMNS
from seqlake.plans import folders
from seqlake.plans.registry import JOBS, run_job
from seqlake.session import build_session
from seqlake.sinks.archive import ARCHIVED, JobFolderInUse, archive_runs
from seqlake.sinks.destinations import (
    FolderDestination,
    ObjectDestination,
    UnsupportedDestination,
)
from seqlake.sinks.migration import migrate_archives
from seqlake.sinks.range_copies import COPIED, PRESENT
from seqlake.sinks.scrubbing import NOT_DUE, OK, RangeLedger, get_manifest_entries
from seqlake.sinks.upkeep import maintain_archives
from seqlake.sources import machine_types
from seqlake.sources.fingerprints import RANGE_BYTES
from seqlake.sources.inventory import Inventory, list_tree
from seqlake.sources.tables import REQUESTS_SCHEMA
from seqlake.sources.volumes import FolderVolume
from seqlake.workspace import stage_lifetime, write_table


def main(argv: list[str] | None = None) -> int:
    """Run the CLI. Return 1 if data is unarchived or an archive is not intact, and 2 on misuse."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        with stage_lifetime(spark):
            return options.command(spark, options) or 0
    except (AnalysisException, JobFolderInUse, UnsupportedDestination) as error:
        print(f"seqlake: error: {error}", file=sys.stderr)
        return 2


def _run_archive_lane(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate and archive a single lane."""
    request_cols = {
        name: lit(getattr(options, name)) for name in (*PATH_COLUMNS, *OPTIONS)
    }
    result = _execute_archive_requests(
        spark.range(1).toDF("request_id").withColumns(request_cols), options
    ).first()
    details = (
        result.archive_dir,
        result.error_code,
        result.error_detail,
        result.warnings,
    )
    print(result.status, *filter(None, details), sep="\t")
    return int(result.status != ARCHIVED)


def _archive(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate and archive a Parquet table of requests."""
    requests = spark.read.schema(REQUESTS_SCHEMA).parquet(options.requests)
    return _report(_execute_archive_requests(requests, options), ARCHIVED)


def _run_crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Crawl directories and write the input tables for the catalog and audit jobs."""
    roots_df = _build_roots_df(spark, options)
    folders.crawl_store(roots_df, options.tables, options.machine_types, options.source)


def _run_verify(spark: SparkSession, options: argparse.Namespace) -> int:
    """Recompute the checksums of archived files and compare them with their manifests."""
    verified_df = folders.verify_folders(
        _build_roots_df(spark, options), options.source
    )
    return _report(write_table(verified_df, options.output), "ok")


def _run_maintain(spark: SparkSession, options: argparse.Namespace) -> int:
    """Repair the archives of a tree in place, complete their manifests and replicate them."""
    relative_path = os.path.relpath(options.replicas, options.tree)
    if relative_path.split("/")[0] in (".", ".."):
        raise UnsupportedDestination(
            f"{options.replicas} does not lie below {options.tree}."
        )
    results_df = maintain_archives(
        spark, options.tree, f"/{relative_path}", options.output
    )
    has_replica = col("replica_status").isin("in_sync", "copied")
    status = when(col("n_faults") > 0, "faulty").when(~has_replica, "without_replica")
    return _report(
        results_df.withColumn("status", status.otherwise("intact")), "intact"
    )


def _run_prove(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the FASTQ files in a tree's run folders and verify that they are archived."""
    machine_types_df = machine_types.load_from_file(spark, options.machine_types)
    inventory = Inventory.of_tree(spark, options.tree.rstrip("/"))
    results_df = verify_runs_archived(inventory, machine_types_df, options.min_archives)
    return _report(write_table(results_df, options.output), CLEARABLE)


def _run_scrub(spark: SparkSession, options: argparse.Namespace) -> int:
    """Verify a tree's archives by byte range and rebuild corrupt files from intact ranges."""
    volume = FolderVolume(options.tree.rstrip("/"))
    entries_df = get_manifest_entries(volume, list_tree(spark, volume.base))
    ledger = RangeLedger(spark, options.ledger, options.range_bytes)
    ledger.enroll(entries_df, volume)
    scrubbed_df = ledger.scrub(entries_df, volume, options.turn, options.turns)
    scrubbed_df = write_table(scrubbed_df, f"{options.output}/files")
    if options.salvage_to:
        salvaged_df = ledger.salvage(
            entries_df, scrubbed_df, volume, FolderDestination(options.salvage_to)
        )
        write_table(salvaged_df, f"{options.output}/salvaged")
    return _report(scrubbed_df, OK, NOT_DUE)


def _run_migrate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Copy archives to new storage by byte range, repairing corrupt ranges from other copies."""
    if FolderDestination(options.tree).holds(options.new_tree):
        raise UnsupportedDestination(f"{options.new_tree} lies within {options.tree}.")
    volume = FolderVolume(options.tree.rstrip("/"))
    ledger = RangeLedger(spark, options.ledger, options.range_bytes)
    destination = FolderDestination(options.new_tree)
    results_df = migrate_archives(
        volume, list_tree(spark, volume.base), ledger, destination
    )
    return _report(write_table(results_df, options.output), COPIED, PRESENT)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on the input tables and write its rows to OUTPUT/result."""
    print(run_job(options.job, spark, options.tables, options.output).count(), "rows")


def _execute_archive_requests(
    requests: DataFrame, options: argparse.Namespace
) -> DataFrame:
    destination_cls = ObjectDestination if options.object_store else FolderDestination
    machine_types_df = None
    if options.machine_types:
        machine_types_df = machine_types.load_from_file(
            requests.sparkSession, options.machine_types
        )
    source = FolderVolume(options.source)
    destination = destination_cls(options.destination)
    return archive_runs(
        requests, machine_types_df, source, destination, options.job_dir
    )


def _build_roots_df(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    root_path = explode(lit(options.roots)).alias("root_path")
    return spark.range(1).select(root_path, lit(True).alias("is_recursive"))


def _report(results_df: DataFrame, *success_statuses: str) -> int:
    counts = dict(results_df.groupBy("status").count().collect())
    for status, count in sorted(counts.items()):
        print(status, count, sep="\t")
    if not counts:
        print("nothing found")
    return int(not counts or not set(counts) <= set(success_statuses))


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seqlake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    lane = add_command("archive-lane", _run_archive_lane)
    archive = add_command("archive", _archive)
    crawl = add_command("crawl", _run_crawl)
    verify = add_command("verify", _run_verify)
    run = add_command("run", _run_job)
    maintain = add_command("maintain", _run_maintain)
    prove = add_command("prove", _run_prove)
    scrub = add_command("scrub", _run_scrub)
    migrate = add_command("migrate", _run_migrate)

    for name in PATH_COLUMNS:
        lane.add_argument(name, type=os.path.abspath)
    for name, (dtype, default) in OPTIONS.items():
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if dtype == "boolean"
            else {"type": int}
        )
        flag = "--" + name.replace("_", "-")
        lane.add_argument(flag, default=default, help="default: %(default)s", **kwargs)
    archive.add_argument("requests", help="path of the table")

    for cmd in (lane, archive):
        cmd.add_argument(
            "--destination", default="", help="location that dest_dir lies below"
        )
        cmd.add_argument(
            "--object-store",
            action="store_true",
            help="do without file modes and folder renames",
        )
        cmd.add_argument(
            "--job-dir", help="folder for progress and results; reuse it to resume"
        )
    for cmd in (maintain, prove, scrub, migrate):
        cmd.add_argument(
            "tree", type=os.path.abspath, help="folder that holds runs and archives"
        )
    maintain.add_argument(
        "replicas", type=os.path.abspath, help="folder in the tree for replicas"
    )
    prove.add_argument(
        "--min-archives", type=_positive_int, default=1, help="default: %(default)s"
    )
    migrate.add_argument(
        "new_tree", type=os.path.abspath, help="folder that takes the archives"
    )
    for cmd in (scrub, migrate):
        cmd.add_argument(
            "--ledger", required=True, help="folder of the digests; keep it for good"
        )
        cmd.add_argument(
            "--range-bytes",
            type=_positive_int,
            default=RANGE_BYTES,
            help="default: 64 MB",
        )
    scrub.add_argument(
        "--turns", type=_positive_int, default=1, help="runs that cover all bytes once"
    )
    scrub.add_argument(
        "--turn", type=int, default=0, help="number of this run, such as the day"
    )
    scrub.add_argument(
        "--salvage-to", type=os.path.abspath, help="folder for spliced files"
    )
    for cmd in (lane, archive, crawl, prove):
        cmd.add_argument(
            "--machine-types", help="tab-separated instrument codes and types"
        )
    for cmd in (lane, archive, crawl, verify):
        cmd.add_argument(
            "--source", default="", help="location that the files lie below"
        )
    for cmd in (crawl, verify):
        cmd.add_argument(
            "roots", nargs="+", type=os.path.abspath, help="folders to walk"
        )
    for cmd in (crawl, run):
        cmd.add_argument("--tables", required=True, help="folder of the input tables")
    for cmd in (verify, maintain, prove, scrub, migrate, run):
        cmd.add_argument("--output", required=True, help="new folder for the results")

    jobs = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        jobs.add_parser(name, help=job.__doc__.splitlines()[0])
    return parser
