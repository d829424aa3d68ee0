"""Process the store's change feed, which may contain late and duplicate events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from seqlake.functions import dates, paths

WRITTEN = "written"
DELETED = "deleted"

# Sort key that determines the latest event for a path.
EVENT_ORDER = ("event_time", "event_id")

# Time-bounded reports treat an event as late if its ingestion delay exceeds this threshold.
MAX_DELAY = timedelta(hours=24)


def changes(events: DataFrame) -> DataFrame:
    """Return only write and delete events."""
    return events.filter(col("event_kind").isin(WRITTEN, DELETED))


def filter_writes(events: DataFrame) -> DataFrame:
    return events.filter(col("event_kind") == WRITTEN)


def filter_fastq_writes(events: DataFrame) -> DataFrame:
    return filter_writes(events).filter(paths.is_fastq(col("file_path")))


def get_latest_changes(events: DataFrame) -> DataFrame:
    """Return the latest write or delete event for each `file_path`."""
    event = struct(*EVENT_ORDER, "event_kind", "size_bytes", "first_line")
    latest_changes = (
        changes(events).groupBy("file_path").agg(F.max(event).alias("event"))
    )
    return latest_changes.select("file_path", "event.*")


def apply_changes(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Apply events as upserts and deletes to a listing snapshot with `first_line` and `read_error`.

    A written file of unknown size defaults to 0 bytes, so it fails size checks. The feed has no
    directory events, so archive folders are inferred from the files written to them.
    """
    latest_changes = get_latest_changes(events)
    path = col("file_path")
    upserts = filter_writes(latest_changes).select(
        path,
        lit(True).alias("is_file"),
        coalesce("size_bytes", lit(0)).alias("size_bytes"),
        col("event_time").alias("modified_at"),
        "first_line",
    )
    merged = snapshot.join(latest_changes, "file_path", "anti").unionByName(
        upserts, allowMissingColumns=True
    )
    new_archives = (
        upserts.filter(paths.is_in_archive(path))
        .groupBy(paths.dirname(path).alias("file_path"))
        .agg(F.max("modified_at").alias("modified_at"))
        .join(merged.filter(paths.is_archive_dir(path)), "file_path", "anti")
        .withColumns({"is_file": lit(False), "size_bytes": lit(0)})
    )
    return merged.unionByName(new_archives, allowMissingColumns=True)


def is_late_event() -> Column:
    return dates.exceeds_duration(MAX_DELAY, col("event_time"), col("received_at"))
