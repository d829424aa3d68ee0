"""Base class for streaming jobs: job directory, trigger and exactly-once sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seqlake.sinks.tables import RETENTION, BatchTable
from seqlake.workspace import Scratch, stage_lifetime


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in `job_dir`.

    A job started on an existing `job_dir` resumes from its checkpoints. By default it processes the
    available data and stops. Pass `trigger={"processingTime": "1 minute"}` to keep it running.
    A running job deletes the table versions it wrote once they have been obsolete for `retention`.
    """

    spark: SparkSession
    job_dir: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True}, kw_only=True)
    retention: timedelta = field(default=RETENTION, kw_only=True)

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on its input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def finish(self) -> DataFrame:
        """Return the final result. Call after the job has stopped and no more input will arrive."""
        return self.result()

    def _table(self, name: str, schema: str, keys: Sequence[str] = ()) -> BatchTable:
        path = f"{self.job_dir}/{name}"
        return BatchTable(self.spark, path, schema, keys, retention=self.retention)

    def _log(self, name: str, schema: str) -> BatchTable:
        """Return a log table, which is only read one batch at a time."""
        return BatchTable(
            self.spark, f"{self.job_dir}/{name}", schema, max_changes=None
        )

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint = f"{self.job_dir}/_progress/{name}"
        return df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **self.trigger
        )

    def _add_to_table(
        self,
        df: DataFrame,
        table: BatchTable,
        then: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Write each micro-batch's new and updated rows to `table` and pass its ID to `then`.

        Spark retries the last micro-batch after a failure, so `then` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has(batch_id):
                # Stateful operators commit their state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            table.add(batch_df, batch_id)
            if then:
                with stage_lifetime(self.spark):
                    then(batch_id)

        name = table.path.rpartition("/")[2]
        return (
            self._writer(df, name)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )

    def _add_first_deliveries(
        self, events: DataFrame, table: BatchTable, then: Callable[[int], None]
    ) -> StreamingQuery:
        """Append deduplicated events to `table`, however late, and pass the batch ID to `then`.

        A redelivered event keeps its `received_at`, so only rows received at or after the batch's
        earliest event are checked for duplicates.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.spark) as scratch:
                incoming = scratch.keep(batch_df.dropDuplicates(["event_id"]))
                min_received = incoming.agg(unix_micros(F.min("received_at"))).first()[
                    0
                ]
                is_recent = col("received_at") >= timestamp_micros(
                    lit(min_received or 0)
                )
                table.add(table.unseen(incoming, "event_id", among=is_recent), batch_id)
            with stage_lifetime(self.spark):
                then(batch_id)

        return (
            self._writer(events, table.path.rpartition("/")[2])
            .foreachBatch(process_batch)
            .start()
        )
