"""Backfills that replay entire historical tables through a streaming job and return its result.

The job stops after each input batch and resumes from its checkpoint. To consume a live source
instead, start the job from `seqlake.streaming` on your own stream.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seqlake.plans.archiving import OUTCOME_COLUMNS
from seqlake.plans.landing import LANDING_MIN_FILE_SIZE
from seqlake.plans.site import Site
from seqlake.sinks.destinations import FolderDestination
from seqlake.sources.clustered import CLUSTERED_STORE, ClusteredStore
from seqlake.streaming.alerts import ChangeAfterRequestAlerts, MismatchAlerts
from seqlake.streaming.archiving import AutoArchive, RequestQueue
from seqlake.streaming.arrivals import DailyArrivals, TransferSessions
from seqlake.streaming.file_state import FileState, ReadSetCompletion
from seqlake.streaming.replay import replay
from seqlake.streaming.verdicts import StreamingRequestValidator
from seqlake.workspace import resolve_output_dir


def stream_archive_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the landing volume's requests as a queue, archiving each lane exactly once."""
    site = Site(spark, tables_dir)
    job_dir = resolve_output_dir(spark, output_dir, "queue")
    job_factory = partial(
        RequestQueue,
        spark,
        job_dir,
        site.landing,
        FolderDestination(f"{job_dir}/files"),
        site.machine_types,
        taken=site.landing.table,
    )
    request_feed = (site.table("landing_requests"), "request_id")
    return replay(job_factory, request_feed, n_deliveries=3).select(*OUTCOME_COLUMNS)


def stream_auto_archive(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the landing volume and archive each lane to `/auto` once it is complete."""
    site = Site(spark, tables_dir)
    job_dir = resolve_output_dir(spark, output_dir, "auto-archive")
    job_factory = partial(
        AutoArchive,
        spark,
        job_dir,
        site.landing,
        FolderDestination(f"{job_dir}/files"),
        site.machine_types,
        dest_dir="/auto",
        min_file_size=LANDING_MIN_FILE_SIZE,
    )
    return replay(job_factory, (site.landing.table.drop("file_bytes"), "modified_at"))


def stream_file_state(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of every changed path."""
    job_factory = partial(
        FileState, spark, resolve_output_dir(spark, output_dir, "file-state")
    )
    return replay(job_factory, _load_change_feed(spark, tables_dir))


def stream_read_set_completion(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track when all four files of each lane have grown past the minimum size."""
    job_factory = partial(
        ReadSetCompletion, spark, resolve_output_dir(spark, output_dir, "completion")
    )
    return replay(job_factory, _load_change_feed(spark, tables_dir))


def stream_mismatch_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each newly written FASTQ file whose header does not match its path."""
    job_dir = resolve_output_dir(spark, output_dir, "mismatch-alerts")
    job_factory = partial(
        MismatchAlerts, spark, job_dir, Site(spark, tables_dir).machine_types
    )
    return replay(job_factory, _load_change_feed(spark, tables_dir))


def stream_daily_arrivals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate files and bytes written per instrument and day, separating out late events."""
    job_dir = resolve_output_dir(spark, output_dir, "daily-arrivals")
    job_factory = partial(
        DailyArrivals, spark, job_dir, Site(spark, tables_dir).machine_types
    )
    return replay(job_factory, _load_change_feed(spark, tables_dir))


def stream_transfer_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize writes by directory to detect when each directory becomes idle."""
    job_factory = partial(
        TransferSessions, spark, resolve_output_dir(spark, output_dir, "sessions")
    )
    return replay(job_factory, _load_change_feed(spark, tables_dir))


def stream_changes_after_request(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on R1 files that change within a day of their request, as the archive may be stale."""
    job_factory = partial(
        ChangeAfterRequestAlerts,
        spark,
        resolve_output_dir(spark, output_dir, "stale-archives"),
    )
    request_feed = (Site(spark, tables_dir).requests, "submitted_at")
    return replay(job_factory, request_feed, _load_change_feed(spark, tables_dir))


def stream_request_verdicts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep validation results up to date by revalidating each request when its files change."""
    site = Site(spark, tables_dir)
    job_dir = resolve_output_dir(spark, output_dir, "live-verdicts")
    store = ClusteredStore.write(
        site.listing, site.heads, f"{job_dir}/{CLUSTERED_STORE}"
    )
    job_factory = partial(
        StreamingRequestValidator,
        spark,
        job_dir,
        store,
        site.requests,
        site.machine_types,
    )
    return replay(job_factory, _load_change_feed(spark, tables_dir))


def _load_change_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    return Site(spark, tables_dir).events, "received_at"
