"""Views of the store maintained from the change feed. Every event is applied, however late.

Because lateness is unbounded, these jobs have no watermark and their state is never evicted. Run
them with the RocksDB state store, which keeps state on disk.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from seqlake.functions import file_names, paths, text
from seqlake.operators import feed
from seqlake.operators.checks import DEFAULT_MIN_FILE_SIZE
from seqlake.streaming.job import StreamJob


@dataclass
class FileState(StreamJob):
    """Tracks the latest state and write count of each changed path."""

    def __post_init__(self):
        self._states = self._table(
            "file_state",
            "file_path string, present boolean, size_bytes bigint, "
            "last_event_id bigint, last_changed_at timestamp, n_writes bigint",
            ["file_path"],
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        is_write = col("event_kind") == feed.WRITTEN
        size_bytes = when(is_write, col("size_bytes")).alias("size_bytes")
        latest_event = F.max(
            struct(*feed.EVENT_ORDER, is_write.alias("present"), size_bytes)
        )
        states = (
            feed.changes(events)
            .select("file_path", "event_kind", "size_bytes", *feed.EVENT_ORDER)
            .dropDuplicates(["event_id"])
            .groupBy("file_path")
            .agg(
                latest_event["present"].alias("present"),
                latest_event["size_bytes"].alias("size_bytes"),
                latest_event["event_id"].alias("last_event_id"),
                latest_event["event_time"].alias("last_changed_at"),
                count_if(is_write).alias("n_writes"),
            )
        )
        return [self._add_to_table(states, self._states)]

    def result(self) -> DataFrame:
        return self._states.read()


@dataclass
class ReadSetCompletion(StreamJob):
    """Tracks when all four files of each lane exceeded the minimum size, or which are pending.

    A lane's state is five minimum timestamps, which a duplicate event cannot change, so events
    need no deduplication.
    """

    min_file_size: int = DEFAULT_MIN_FILE_SIZE

    def __post_init__(self):
        self._lanes = self._table(
            "lanes",
            "folder string, lane string, first_seen_at timestamp, completed_at timestamp, "
            "waiting_for string",
            ["folder", "lane"],
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        path = col("file_path")
        event_time = col("event_time")
        file_name = paths.basename(path)
        tag = file_names.extract_tag(file_name)
        completed_role = when(
            col("size_bytes") > self.min_file_size, file_names.extract_role(tag)
        )
        waiting_for = text.join_matching_names(
            {role: col(role).isNull() for role in file_names.ROLES}
        )
        lanes = (
            feed.filter_writes(events)
            .filter(file_names.is_canonical_name(file_name))
            .withColumn("reached", completed_role)
            .groupBy(
                paths.dirname(path).alias("folder"),
                file_names.extract_lane(tag).alias("lane"),
            )
            .agg(
                F.min(event_time).alias("first_seen_at"),
                *(
                    F.min(when(col("reached") == role, event_time)).alias(role)
                    for role in file_names.ROLES
                ),
            )
            .withColumns(
                {
                    "completed_at": when(
                        waiting_for == "", greatest(*file_names.ROLES)
                    ),
                    "waiting_for": waiting_for,
                }
            )
        )
        return [self._add_to_table(lanes, self._lanes)]

    def result(self) -> DataFrame:
        return self._lanes.read()
