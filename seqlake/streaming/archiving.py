"""Streaming archive jobs, triggered by a request or automatically once a lane is complete.

Each micro-batch runs an `ArchiveJob` in a directory named after the batch ID. A retried batch
therefore resumes its own job, keeps its original results and never conflicts with its own archives.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from seqlake.functions import file_names, paths
from seqlake.operators import read_sets
from seqlake.operators.checks import DEFAULT_MIN_FILE_SIZE
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup
from seqlake.sinks.archive import ARCHIVED, RESULTS_SCHEMA, ArchiveJob
from seqlake.sinks.destinations import Destination
from seqlake.sources.tables import REQUESTS_SCHEMA
from seqlake.sources.volumes import Volume
from seqlake.streaming.job import StreamJob
from seqlake.workspace import materialize

WAITING = "waiting"


@dataclass
class ArchivingStream(StreamJob):
    source: Volume
    destination: Destination
    machine_types: MachineTypes

    def _job_for(self, batch_id: int) -> ArchiveJob:
        job_dir = f"{self.job_dir}/batches/{batch_id}"
        return ArchiveJob(self.spark, self.source, self.destination, job_dir)


@dataclass
class RequestQueue(ArchivingStream):
    """Processes a stream of archive requests and appends each result to the `results` table.

    A redelivered request keeps its original result. `taken` lists paths to treat as existing in
    addition to those in the destination.
    """

    taken: DataFrame | None = None

    def __post_init__(self):
        self._requests = self._log("requests", REQUESTS_SCHEMA)
        self._results = self._table("results", RESULTS_SCHEMA)

    def start(self, requests: DataFrame) -> list[StreamingQuery]:
        return [self._add_to_table(requests, self._requests, then=self._archive)]

    def result(self) -> DataFrame:
        return self._results.read()

    def _archive(self, batch_id: int) -> None:
        if self._results.has(batch_id):
            return
        requests = self._requests.read_batch(batch_id).dropDuplicates(["request_id"])
        unprocessed = self._results.unseen(requests, "request_id")
        results = self._job_for(batch_id).run(
            unprocessed, self.machine_types, self.taken
        )
        self._results.add(results, batch_id)


@dataclass
class AutoArchive(ArchivingStream):
    """Tracks fully written files, arriving in any order, and archives each lane once complete.

    Every R1 file implies a strict request with index reads and the sample sheet in its directory.
    The lane waits until all five files are present and is then validated once. The `lanes` table
    holds its status: 'waiting', along with the missing files, or the result of its request.
    """

    dest_dir: str
    min_file_size: int = DEFAULT_MIN_FILE_SIZE
    sheet_name: str = file_names.SAMPLE_SHEET

    def __post_init__(self):
        self._arrived = self._table("arrived", "file_path string")
        self._lanes = self._table(
            "lanes",
            "forward_reads string, status string, waiting_for array<string>, error_code string, "
            "error_detail string, planned_dir string",
            ["forward_reads"],
        )

    def start(self, files: DataFrame) -> list[StreamingQuery]:
        """Consume the `file_path` of each fully written file. Contents are read from `source`."""
        path = col("file_path")
        is_relevant = paths.is_fastq(path) | (paths.basename(path) == self.sheet_name)
        arrivals = files.filter(col("is_file") & is_relevant).select(path)
        return [
            self._add_to_table(arrivals, self._arrived, then=self._archive_whole_lanes)
        ]

    def result(self) -> DataFrame:
        """Return the number of valid candidate lanes and the archived R1 file for each archive."""
        archived_r1 = when(col("status") == ARCHIVED, col("forward_reads"))
        return (
            self._lanes.read()
            .filter(col("planned_dir").isNotNull())
            .groupBy(col("planned_dir").alias("archive_dir"))
            .agg(
                count("*").alias("n_candidates"),
                F.max(archived_r1).alias("forward_reads"),
            )
        )

    def unarchived(self) -> DataFrame:
        """Return the lanes that are still waiting or were rejected."""
        return self._lanes.read().filter(col("status") != ARCHIVED)

    def _archive_whole_lanes(self, batch_id: int) -> None:
        if self._lanes.has(batch_id):
            return
        lanes = materialize(self._lanes_touched_by(self._arrived.read_batch(batch_id)))
        is_complete = size("waiting_for") == 0
        updates = lanes.filter(~is_complete).withColumn("status", lit(WAITING))
        if not lanes.filter(is_complete).isEmpty():
            requests = self._as_requests(lanes.filter(is_complete))
            results = self._job_for(batch_id).run(requests, self.machine_types)
            updates = updates.unionByName(results, allowMissingColumns=True)
        self._lanes.add(updates, batch_id)

    def _lanes_touched_by(self, arrivals: DataFrame) -> DataFrame:
        """Return new lanes and lanes waiting for any of `arrivals`, with their missing files."""
        path = col("file_path")
        r1_files = arrivals.filter(path.endswith(file_names.role_ending("R1")))
        new_requests = self._as_requests(
            self._lanes.unseen(r1_files.toDF("forward_reads"), "forward_reads")
        )
        pending_files = self._lanes.read().withColumn(
            "file_path", explode("waiting_for")
        )
        affected_lanes = skew_safe_lookup(
            pending_files, arrivals.distinct(), ["file_path"], "semi"
        )
        required_files = (
            read_sets.get_expected_files(new_requests)
            .select("forward_reads", path)
            .union(new_requests.select("forward_reads", "sample_sheet"))
            .union(affected_lanes.select("forward_reads", explode("waiting_for")))
        )
        required_files = materialize(required_files)
        missing_files = self._arrived.unseen(required_files, "file_path")
        return (
            required_files.select("forward_reads")
            .unionByName(missing_files, allowMissingColumns=True)
            .groupBy("forward_reads")
            .agg(sort_array(collect_set(path)).alias("waiting_for"))
            .withColumn("request_id", xxhash64("forward_reads"))
        )

    def _as_requests(self, lanes: DataFrame) -> DataFrame:
        return lanes.withColumns(
            {
                "dest_dir": lit(self.dest_dir),
                "sample_sheet": paths.replace_basename(
                    col("forward_reads"), lit(self.sheet_name)
                ),
                "has_index": lit(True),
                "min_file_size": lit(self.min_file_size),
            }
        )
