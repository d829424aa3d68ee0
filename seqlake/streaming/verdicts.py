"""Incrementally revalidate pending requests as their files arrive and change."""

import hashlib
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from seqlake.operators import feed
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.read_sets import (
    OPTIONS,
    PATH_COLUMNS,
    get_requested_paths,
    with_defaults,
)
from seqlake.operators.skew import skew_safe_lookup
from seqlake.operators.validation import validate_read_sets
from seqlake.sinks.tables import BatchTable
from seqlake.sources.clustered import ClusteredStore, create_bucketed_log
from seqlake.streaming.job import StreamJob
from seqlake.workspace import materialize, stage_lifetime

_VALIDATION_RESULTS_SCHEMA = (
    "request_id bigint, status string, error_code string, warnings string"
)
_WATCHED_SCHEMA = (
    "file_path string, request struct<request_id: bigint, forward_reads: string, dest_dir: string, "
    "sample_sheet: string, has_index: boolean, min_file_size: bigint, "
    "allow_check_failures: boolean>, bucket int"
)


@dataclass
class StreamingRequestValidator(StreamJob):
    """Ingests the change feed into a clustered `store` and revalidates `requests` as it changes.

    Each start validates new requests and indexes them by the paths they reference, using the
    store's bucketing. From then on, the indexed version of each request is used. A micro-batch
    reads only the buckets of its own paths to find the affected requests, and only the buckets of
    those requests to revalidate them.

    Events may be out of order or duplicated: the store resolves them by timestamp, so the job
    needs no watermark.
    """

    store: ClusteredStore
    requests: DataFrame
    machine_types: MachineTypes

    @cached_property
    def verdicts(self) -> BatchTable:
        return self._table("verdicts", _VALIDATION_RESULTS_SCHEMA, keys=["request_id"])

    @cached_property
    def watched(self) -> BatchTable:
        """The index of requests by path, rebuilt if a new crawl changes the bucket count."""
        path = f"{self.job_dir}/watched_in_{self.store.n_buckets}"
        return create_bucketed_log(self.spark, path, _WATCHED_SCHEMA)

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        self._take_new_requests()
        return [
            self._writer(feed.changes(events), "verdicts")
            .foreachBatch(self._handle)
            .start()
        ]

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def finish(self) -> DataFrame:
        if self.watched.is_new():
            self._take_new_requests()
        return self.result()

    def _take_new_requests(self) -> None:
        """Validate and index new requests.

        Results are written first, so a failure before indexing only repeats the validation.
        """
        with stage_lifetime(self.spark):
            indexed_ids = self.watched.read().select("request.request_id").distinct()
            if (
                new_requests := materialize(
                    self.requests.join(indexed_ids, "request_id", "anti")
                )
            ).isEmpty():
                return
            batch_id = uuid.uuid4().hex
            self._validate(new_requests, batch_id)
            request = struct("request_id", *PATH_COLUMNS, *OPTIONS)
            requested_paths = get_requested_paths(
                with_defaults(new_requests).withColumn("request", request), "request"
            )
            write_index = (
                self.watched.replace if self.watched.is_new() else self.watched.add
            )
            write_index(self.store.with_bucket(requested_paths), batch_id)

    def _handle(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the store and revalidate the affected requests.

        The store is written first, so a retried batch sees the same store state.
        """
        if self.verdicts.has(batch_id):
            return
        with stage_lifetime(self.spark):
            events = materialize(events)
            # Namespace the batch ID, since a later job on the same store restarts from batch 0.
            job_id = hashlib.sha256(self.job_dir.encode()).hexdigest()[:16]
            self.store.record(events, f"{job_id}-{batch_id}")

            candidates = self.store.near(self.watched.read(), events)
            affected = skew_safe_lookup(
                candidates, events.select("file_path").distinct(), ["file_path"], "semi"
            )
            self._validate(affected.select("request.*").distinct(), batch_id)

    def _validate(self, requests: DataFrame, batch_id: str | int) -> None:
        if (requests := materialize(requests)).isEmpty():
            return
        entries = self.store.around(get_requested_paths(requests))
        self.verdicts.add(
            validate_read_sets(requests, entries, entries, self.machine_types), batch_id
        )
