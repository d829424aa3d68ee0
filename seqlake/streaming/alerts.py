"""Alerts from the change feed. Each is appended to its table exactly once and never retracted."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from seqlake.functions import dates
from seqlake.operators import catalog, checks, feed
from seqlake.operators.machine_types import MachineTypes
from seqlake.streaming.job import StreamJob
from seqlake.workspace import Scratch, materialize


@dataclass
class MismatchAlerts(StreamJob):
    """Emits an alert for each write of a FASTQ file whose header does not match its path.

    An event may be redelivered at any time. Alerts are rare, so the job deduplicates against the
    alerts table itself and keeps no other state.
    """

    machine_types: MachineTypes

    def __post_init__(self):
        self._alerts = self._table(
            "alerts",
            "event_id bigint, file_path string, event_time timestamp, mismatched string",
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        files = feed.filter_fastq_writes(events).withColumn(
            "read_error", lit(None).cast("string")
        )
        return [self._writer(files, "alerts").foreachBatch(self._check).start()]

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _check(self, files: DataFrame, batch_id: int) -> None:
        alerts = (
            catalog.filter_usable(
                catalog.with_catalog_columns(files, self.machine_types)
            )
            .withColumn(
                "mismatched",
                checks.mismatched_fields(checks.expected_values_from_path()),
            )
            .filter(col("mismatched") != "")
            .select("event_id", "file_path", "event_time", "mismatched")
            .distinct()
        )
        self._alerts.add(self._alerts.unseen(materialize(alerts), "event_id"), batch_id)


@dataclass
class ChangeAfterRequestAlerts(StreamJob):
    """Emits an alert for each rewrite or deletion of an R1 file up to `within` after its request.

    Spark's stream-stream join drops rows older than its watermark and cannot split the state of a
    hot key. Instead, both sides are stored in tables, and each micro-batch joins its new rows to
    them on path and time slot, so either side may arrive arbitrarily late. Only the batch's slot
    range and the adjacent slots are read.
    """

    within: timedelta = timedelta(hours=24)

    def __post_init__(self):
        common_schema = "file_path string, slot bigint, batch_id bigint"
        self._requests = self._table(
            "requests", f"request_id bigint, submitted_at timestamp, {common_schema}"
        )
        self._changes = self._table(
            "changes",
            f"event_id bigint, event_kind string, event_time timestamp, {common_schema}",
        )
        self._alerts = self._table(
            "alerts",
            "request_id bigint, event_id bigint, file_path string, event_kind string, "
            "submitted_at timestamp, event_time timestamp",
        )

    def start(self, requests: DataFrame, events: DataFrame) -> list[StreamingQuery]:
        watched = requests.selectExpr(
            "request_id", "submitted_at", "forward_reads AS file_path"
        )
        changes = feed.changes(events).filter(~feed.is_late_event())
        changes = changes.select("event_id", "event_kind", "event_time", "file_path")
        epoch_seconds = unix_seconds(coalesce("submitted_at", "event_time"))
        combined = watched.unionByName(changes, allowMissingColumns=True).withColumn(
            "slot", floor(epoch_seconds / math.ceil(self.within.total_seconds()))
        )
        return [self._writer(combined, "alerts").foreachBatch(self._match).start()]

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            incoming = scratch.keep(batch_df.withColumn("batch_id", lit(batch_id)))
            min_slot, max_slot = incoming.agg(
                F.min("slot") - 1, F.max("slot") + 1
            ).first()
            in_range = col("slot").between(min_slot, max_slot)
            for table, key in (
                (self._requests, "request_id"),
                (self._changes, "event_id"),
            ):
                deduplicated = incoming.dropna(subset=[key, "slot"]).dropDuplicates(
                    [key]
                )
                table.add(table.unseen(deduplicated, key, among=in_range), batch_id)
        requests, changes = (
            t.read().filter(in_range) for t in (self._requests, self._changes)
        )
        new_request_alerts = join_changes_after_requests(
            self._requests.read_batch(batch_id), changes, self.within
        )
        prior_requests = requests.filter(col("batch_id") < batch_id)
        prior_request_alerts = join_changes_after_requests(
            prior_requests, self._changes.read_batch(batch_id), self.within
        )
        columns = self._alerts.schema.names
        alerts = new_request_alerts.select(columns).union(
            prior_request_alerts.select(columns)
        )
        self._alerts.add(alerts, batch_id)


def join_changes_after_requests(
    requests: DataFrame, changes: DataFrame, within: timedelta
) -> DataFrame:
    """Join each request to the changes to its `file_path` that occur up to `within` after it.

    Both sides need a `slot` column of time buckets at least `within` long. Adaptive query execution
    handles skewed paths.
    """
    submitted_at = col("submitted_at")
    changed_at = col("event_time")
    return (
        requests.withColumn("slot", explode(array("slot", col("slot") + 1)))
        .join(changes, ["file_path", "slot"])
        .filter(
            (changed_at > submitted_at)
            & ~dates.exceeds_duration(within, submitted_at, changed_at)
        )
    )
