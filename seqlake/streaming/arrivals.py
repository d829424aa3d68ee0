"""Reports on incoming data: daily totals per instrument, and transfer sessions per folder."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    get,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from seqlake.functions import dates, paths, run_names
from seqlake.operators import catalog, feed
from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.skew import skew_safe_lookup
from seqlake.sources.tables import SCHEMAS
from seqlake.streaming.job import StreamJob


@dataclass
class DailyArrivals(StreamJob):
    """Counts FASTQ files and bytes written per day and instrument, each file at most once a day.

    After each micro-batch, the totals for the affected days are recomputed. Today's figures are
    therefore visible before the day ends, and out-of-order events are still counted.
    """

    machine_types: MachineTypes

    def __post_init__(self):
        self._events = self._table("events", SCHEMAS["file_events"])
        self._overdue = self._table("overdue", SCHEMAS["file_events"])
        self._files = self._table(
            "daily_files",
            "event_day string, file_path string, n_events bigint, size_bytes bigint",
            ["event_day", "file_path"],
        )
        self._totals = self._table(
            "daily_totals",
            "event_day string, instrument string, n_events bigint, n_files bigint, "
            "total_bytes bigint",
            ["event_day", "instrument"],
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        return [
            self._add_first_deliveries(
                feed.filter_fastq_writes(events), self._events, self._count
            )
        ]

    def result(self) -> DataFrame:
        return self._totals.read()

    def overdue(self) -> DataFrame:
        """Return the events that arrived too late to be counted."""
        return self._overdue.read()

    def _count(self, batch_id: int) -> None:
        events = self._events.read_batch(batch_id)
        keys = self._files.keys
        self._overdue.add(events.filter(feed.is_late_event()), batch_id)
        writes = events.filter(~feed.is_late_event()).select(
            dates.utc_date(col("event_time")).cast("string").alias("event_day"),
            "file_path",
            lit(1).alias("n_events"),
            "size_bytes",
        )
        existing_counts = self._files.read().join(
            writes.select(keys).distinct(), keys, "semi"
        )
        files = (
            writes.unionByName(existing_counts)
            .groupBy(keys)
            .agg(
                F.sum("n_events").alias("n_events"),
                F.max("size_bytes").alias("size_bytes"),
            )
        )
        self._files.add(files, batch_id)
        self._update_totals(batch_id)

    def _update_totals(self, batch_id: int) -> None:
        first_day = self._files.read_batch(batch_id).agg(F.min("event_day")).first()[0]
        if first_day is None:
            return
        files = self._files.read().filter(col("event_day") >= first_day)
        instrument = coalesce(
            get(run_names.split_run_name(col("run_name")), 1), lit("")
        )
        totals = (
            catalog.locate_runs(files, self.machine_types)
            .groupBy("event_day", instrument.alias("instrument"))
            .agg(
                F.sum("n_events").alias("n_events"),
                count("*").alias("n_files"),
                coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
            )
        )
        self._totals.add(totals, batch_id)


@dataclass
class TransferSessions(StreamJob):
    """Sessionizes writes per folder, starting a new session after more than `gap` of inactivity.

    Spark's session window would shuffle all of a folder's events to one task, could count distinct
    files only by collecting them, and emits a session only once it closes. Instead, writes are
    pre-aggregated per file and time slot. A slot is `gap` long, so its writes share one session,
    and only one row per folder and slot has to be sorted. Slots of open sessions are kept as state
    between batches, and a session is written once no on-time event can extend it. Each batch thus
    rewrites about a day of slots, so use a trigger interval of minutes rather than seconds.

    Sessions stay open for an extra grace period, `disorder`. An event that arrives after that may
    belong to a session that has already been written, so it goes to the `stragglers` table instead.
    """

    gap: timedelta = timedelta(minutes=30)
    disorder: timedelta = timedelta(hours=1)

    def __post_init__(self):
        partial_agg_schema = (
            "folder string, slot bigint, file_path string, n_events bigint, "
            "first_at timestamp, last_at timestamp"
        )
        event_schema = "event_id bigint, event_time timestamp, received_at timestamp, file_path string"
        self._writes = self._table("writes", event_schema)
        self._stragglers = self._table("stragglers", event_schema)
        self._clock = self._table("clock", "batch_id bigint, received_micros bigint")
        self._carried = self._table(
            "carried", f"{partial_agg_schema}, started_at timestamp, is_closed boolean"
        )
        self._sessions = self._table(
            "sessions",
            "folder string, started_at timestamp, last_write_at timestamp, "
            "n_events bigint, n_files bigint",
        )

    def start(self, events: DataFrame) -> list[StreamingQuery]:
        on_time = (
            feed.filter_writes(events)
            .filter(~feed.is_late_event())
            .drop("size_bytes", "first_line")
        )
        return [
            self._add_first_deliveries(on_time, self._writes, self._extend_sessions)
        ]

    def stragglers(self) -> DataFrame:
        """Return the events that arrived too far out of order to be assigned to a session."""
        return self._stragglers.read()

    def result(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.closed().union(_aggregate_sessions(self._open_pieces()))

    def closed(self) -> DataFrame:
        """Return the sessions that were closed after their folder became inactive."""
        return self._sessions.read()

    def finish(self) -> DataFrame:
        self._carry_on(self._open_pieces().withColumn("is_closed", lit(True)), "end")
        return self.closed()

    def _open_pieces(self) -> DataFrame:
        return self._carried.read().filter(~col("is_closed"))

    def _extend_sessions(self, batch_id: int) -> None:
        writes = self._writes.read_batch(batch_id)
        max_received = unix_micros(F.max("received_at")).alias("received_micros")
        self._clock.add(
            writes.agg(max_received).withColumn("batch_id", lit(batch_id)), batch_id
        )
        prior_received = when(col("batch_id") < batch_id, col("received_micros"))
        prior_clock, current_clock = (
            self._clock.read()
            .agg(F.max(prior_received), F.max("received_micros"))
            .first()
        )
        if current_clock is None:
            return
        event_time = col("event_time")
        if prior_clock is not None:
            allowed_lateness = feed.MAX_DELAY + self.disorder
            is_too_late = dates.exceeds_duration(
                allowed_lateness, event_time, timestamp_micros(lit(prior_clock))
            )
            self._stragglers.add(writes.filter(is_too_late), batch_id)
            writes = writes.filter(~is_too_late)
        partial_aggs = writes.withColumns(
            {
                "folder": paths.dirname(col("file_path")),
                "slot": floor(unix_seconds(event_time) / self.gap.total_seconds()),
                "n_events": lit(1),
                "first_at": event_time,
                "last_at": event_time,
            }
        ).unionByName(self._open_pieces(), allowMissingColumns=True)
        slot_sessions = self._sessions_of_slots(
            partial_aggs, timestamp_micros(lit(current_clock))
        )
        merged = partial_aggs.groupBy("folder", "slot", "file_path").agg(
            F.sum("n_events").alias("n_events"), *_time_range_aggregates()
        )
        self._carry_on(
            skew_safe_lookup(merged, slot_sessions, ["folder", "slot"]), batch_id
        )

    def _sessions_of_slots(
        self, partial_aggs: DataFrame, feed_clock: Column
    ) -> DataFrame:
        """Return the session start time and `is_closed` flag for each folder and slot."""
        folder_window = Window.partitionBy("folder").orderBy("slot")
        is_same_session = ~dates.exceeds_duration(
            self.gap, lag("last_at").over(folder_window), col("first_at")
        )
        session_end = F.max("last_at").over(Window.partitionBy("folder", "started_at"))
        session_timeout = self.gap + feed.MAX_DELAY + self.disorder
        is_closed = dates.exceeds_duration(session_timeout, session_end, feed_clock)
        return (
            partial_aggs.groupBy("folder", "slot")
            .agg(*_time_range_aggregates())
            .withColumn(
                "opens_at", when(is_same_session, None).otherwise(col("first_at"))
            )
            .withColumn("started_at", F.max("opens_at").over(folder_window))
            .select("folder", "slot", "started_at", is_closed.alias("is_closed"))
        )

    def _carry_on(self, partial_aggs: DataFrame, batch_id: str | int) -> None:
        """Save the partial aggregates for the next batch and write the closed sessions."""
        self._carried.replace(partial_aggs, batch_id)
        self._sessions.add(
            _aggregate_sessions(self._carried.read_batch(batch_id).filter("is_closed")),
            batch_id,
        )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _aggregate_sessions(partial_aggs: DataFrame) -> DataFrame:
    return partial_aggs.groupBy("folder", "started_at").agg(
        F.max("last_at").alias("last_write_at"),
        F.sum("n_events").alias("n_events"),
        count_distinct("file_path").alias("n_files"),
    )
