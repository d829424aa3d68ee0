"""Tests for streaming jobs: restarts, micro-batch replays and side outputs."""

from collections import defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from seqlake.plans import sql, streams
from seqlake.plans.site import Site
from seqlake.sinks.destinations import FolderDestination
from seqlake.sinks.tables import BatchTable
from seqlake.sources.machine_types import BUILT_IN
from seqlake.sources.tables import SCHEMAS
from seqlake.sources.volumes import FolderVolume
from seqlake.streaming.alerts import ChangeAfterRequestAlerts, MismatchAlerts
from seqlake.streaming.archiving import AutoArchive, RequestQueue
from seqlake.streaming.arrivals import DailyArrivals, TransferSessions
from seqlake.streaming.file_state import FileState
from seqlake.streaming.replay import replay
from tests import by_hand, compare
from tests.awkward import START
from tests.compare import to_sorted_rows
from tests.samples import ROLES, RUN, fastq_name, make_df, make_header, write_lane_files

FILE = f"/{RUN}/{fastq_name('R1')}"
MINUTES_PER_DAY = 24 * 60


def at(minute: int):
    return START + timedelta(minutes=minute)


def make_write_event(
    event_id: int, minute: int, received: int | None = None, path: str = FILE
) -> tuple:
    received_at = at(minute if received is None else received)
    return (
        event_id,
        at(minute),
        received_at,
        path,
        "written",
        event_id,
        make_header(flowcell="ZZ"),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to each input table and runs a job to completion."""

    def run(job, **rows_by_table: list) -> list:
        inputs = []
        for table, rows in rows_by_table.items():
            if rows:
                make_df(spark, rows, table).write.mode("append").parquet(
                    str(tmp_path / table)
                )
            inputs.append(
                spark.readStream.schema(SCHEMAS[table]).parquet(str(tmp_path / table))
            )
        queries = job.start(*inputs)
        for query in queries:
            query.awaitTermination()
        return queries

    return run


@pytest.fixture
def crash_after_commit_to(monkeypatch):
    """Return a helper that fails the next micro-batch after a table commit, forcing a replay."""

    def inject_failure(table_name: str) -> None:
        original_add = BatchTable.add

        def add_and_crash(table, df, batch_id):
            original_add(table, df, batch_id)
            if table.path.endswith(table_name):
                monkeypatch.undo()
                raise RuntimeError("made-up crash")

        monkeypatch.setattr(BatchTable, "add", add_and_crash)

    return inject_failure


def test_file_state_is_idempotent_on_batch_replay(
    spark, tmp_path, deliver, crash_after_commit_to
):
    job = FileState(spark, str(tmp_path / "job"))
    crash_after_commit_to("file_state")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            job,
            file_events=[
                make_write_event(1, 90 * MINUTES_PER_DAY),
                make_write_event(2, 0),
            ],
        )
    deliver(
        job,
        file_events=[
            make_write_event(2, 0),
            make_write_event(3, 1, received=99 * MINUTES_PER_DAY),
        ],
    )
    assert to_sorted_rows(
        job.result().select("last_event_id", "size_bytes", "n_writes")
    ) == [(1, 1, 3)]


def test_redelivered_event_does_not_duplicate_alert(spark, tmp_path, deliver):
    job = MismatchAlerts(spark, str(tmp_path / "job"), BUILT_IN)
    deliver(job, file_events=[make_write_event(5, 90 * MINUTES_PER_DAY)])
    deliver(
        job,
        file_events=[make_write_event(5, 90 * MINUTES_PER_DAY), make_write_event(1, 0)],
    )
    alerts = job.result().select("event_id", "mismatched")
    assert to_sorted_rows(alerts) == [(1, "flowcell_id"), (5, "flowcell_id")]


def test_late_write_merges_two_sessions(
    spark, tmp_path, deliver, crash_after_commit_to
):
    job = TransferSessions(spark, str(tmp_path / "job"))
    deliver(job, file_events=[make_write_event(1, 0), make_write_event(2, 60)])
    assert (job.result().count(), job.closed().count()) == (2, 0)

    late_event = make_write_event(
        3, 30, received=30 + MINUTES_PER_DAY, path=f"/{RUN}/notes.txt"
    )
    crash_after_commit_to("sessions")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            job,
            file_events=[
                make_write_event(2, 60),
                late_event,
                make_write_event(4, 3 * MINUTES_PER_DAY),
            ],
        )
    deliver(job, file_events=[])
    assert to_sorted_rows(job.closed().select("n_events", "n_files")) == [(3, 2)]
    assert to_sorted_rows(job.result().select("n_events", "n_files")) == [
        (1, 1),
        (3, 2),
    ]


def test_overdue_events_are_quarantined_once(spark, tmp_path, deliver):
    job = DailyArrivals(spark, str(tmp_path / "job"), BUILT_IN)
    overdue_event = make_write_event(9, 0, received=MINUTES_PER_DAY + 1)
    deliver(job, file_events=[make_write_event(1, 0), overdue_event])
    deliver(
        job,
        file_events=[
            overdue_event,
            make_write_event(1, 0),
            make_write_event(2, 1, received=MINUTES_PER_DAY + 1),
        ],
    )
    assert to_sorted_rows(job.result()) == [("2025-09-29", "M70001", 2, 1, 2)]
    assert to_sorted_rows(job.overdue().select("event_id")) == [(9,)]


def test_alerts_join_requests_and_events_in_any_arrival_order(
    spark, tmp_path, deliver, crash_after_commit_to
):
    job = ChangeAfterRequestAlerts(spark, str(tmp_path / "job"))
    first_request = (1, at(0), FILE)
    future_request = (2, at(90 * MINUTES_PER_DAY), "/other")
    events = [make_write_event(1, 70), make_write_event(2, 90 * MINUTES_PER_DAY)]
    deliver(job, archive_requests=[first_request, future_request], file_events=events)
    assert to_sorted_rows(job.result().select("request_id", "event_id")) == [(1, 1)]

    boundary_events = [
        make_write_event(3, 60),
        make_write_event(4, MINUTES_PER_DAY),
        make_write_event(5, MINUTES_PER_DAY + 1),
    ]
    events = [
        make_write_event(1, 70),
        *boundary_events,
        *boundary_events,
        make_write_event(6, 80, received=MINUTES_PER_DAY + 81),
    ]
    crash_after_commit_to("changes")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            job, archive_requests=[first_request, (3, at(60), FILE)], file_events=events
        )
    deliver(job, archive_requests=[], file_events=[])
    alerts = to_sorted_rows(job.result().select("request_id", "event_id"))
    assert alerts == [(1, 1), (1, 3), (1, 4), (3, 1), (3, 4), (3, 5)]


def test_sessions_are_independent_of_batch_boundaries(spark, awkward_tables, tmp_path):
    feed = (Site(spark, awkward_tables).events, "received_at")
    sessions = replay(
        partial(TransferSessions, spark, str(tmp_path)), feed, n_deliveries=5
    )
    statement = sql.render_sql("stream_transfer_sessions")
    compare.assert_tables_equal(sessions, compare.query(awkward_tables, statement))


def test_replayed_request_keeps_original_status(
    spark, tmp_path, deliver, crash_after_commit_to
):
    r1_path = write_lane_files(tmp_path / RUN)
    request = (
        START,
        str(r1_path),
        "/",
        str(r1_path.with_name("sample_sheet.csv")),
        True,
        100,
    )
    destination = FolderDestination(str(tmp_path / "vault"))
    job = RequestQueue(
        spark, str(tmp_path / "job"), FolderVolume(), destination, BUILT_IN
    )

    crash_after_commit_to("0/results")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(job, archive_requests=[(1, *request)])
    deliver(job, archive_requests=[(1, *request), (2, *request), (2, *request)])
    assert to_sorted_rows(
        job.result().select("request_id", "status", "error_code")
    ) == [
        (1, "archived", None),
        (2, "rejected", "ARCHIVE_EXISTS"),
    ]


def test_auto_archive_waits_for_all_lane_files(spark, tmp_path, deliver):
    run_dir = write_lane_files(tmp_path / RUN).parent
    write_lane_files(run_dir, 2, flowcell="ZZ")
    lane1_paths, lane2_paths = (
        [str(run_dir / fastq_name(role, lane)) for role in ROLES] for lane in (1, 2)
    )
    sample_sheet = str(run_dir / "sample_sheet.csv")
    archive_root = tmp_path / "vault"
    job = AutoArchive(
        spark,
        str(tmp_path / "job"),
        FolderVolume(),
        FolderDestination(),
        BUILT_IN,
        str(archive_root),
        100,
    )

    deliver(
        job,
        store_files=[
            (path, True) for path in [*lane1_paths[:3], *lane2_paths, sample_sheet]
        ],
    )
    assert to_sorted_rows(job.unarchived().drop("error_detail", "planned_dir")) == [
        (lane1_paths[0], "waiting", [lane1_paths[3]], None),
        (lane2_paths[0], "rejected", None, "PATH_HEADER_MISMATCH"),
    ]
    assert not archive_root.exists()

    deliver(
        job, store_files=[(path, True) for path in (lane1_paths[3], lane2_paths[0])]
    )
    assert to_sorted_rows(job.result()) == [
        (f"{archive_root}/{RUN}_L001", 1, lane1_paths[0])
    ]
    assert job.unarchived().count() == 1
    assert len(by_hand.read_tree(archive_root)) == 6


def test_request_queue_matches_batch_archiving(spark, awkward_tables, tmp_path):
    expected = by_hand.landing(awkward_tables)
    results = streams.stream_archive_requests(spark, awkward_tables, str(tmp_path))
    assert to_sorted_rows(results) == [row[:5] for row in expected.results]
    assert by_hand.read_tree(tmp_path / "files") == expected.archived_files


def test_auto_archive_covers_every_valid_lane(spark, tables, tmp_path):
    reference = by_hand.Landing(
        tables,
        """SELECT row_number() OVER (ORDER BY file_path) AS request_id, file_path AS forward_reads,
                  regexp_replace(file_path, '[^/]*$', 'sample_sheet.csv') AS sample_sheet,
                  '/auto' AS dest_dir, true AS has_index, 100 AS min_file_size,
                  false AS allow_check_failures
           FROM landing_files WHERE is_file AND ends_with(file_path, '_R1_001.fastq.gz')""",
    )
    candidates = defaultdict(dict)
    for request_id, ordinal, source_path, archive_dir, _ in to_sorted_rows(
        reference.query("plan_archive")
    ):
        if ordinal == 0:
            candidates[archive_dir][source_path] = reference.ready[request_id][1]

    archives = to_sorted_rows(streams.stream_auto_archive(spark, tables, str(tmp_path)))
    assert [row[:2] for row in archives] == sorted(
        (path, len(sources)) for path, sources in candidates.items()
    )
    expected = {}
    for archive_dir, _, forward_reads in archives:
        expected |= candidates[archive_dir][forward_reads]
    assert by_hand.read_tree(tmp_path / "files") == expected != {}


def test_out_of_order_events_are_counted_or_quarantined(spark, tmp_path, deliver):
    sessions = TransferSessions(spark, str(tmp_path / "sessions"))
    arrivals = DailyArrivals(spark, str(tmp_path / "arrivals"), BUILT_IN)
    out_of_order_events = [
        make_write_event(2, 9 * MINUTES_PER_DAY - 90),
        make_write_event(3, 0),
        make_write_event(4, 0, received=2 * MINUTES_PER_DAY),
    ]
    for events in ([make_write_event(1, 9 * MINUTES_PER_DAY)], out_of_order_events):
        deliver(sessions, file_events=events)
        deliver(arrivals, file_events=[])
    assert to_sorted_rows(sessions.result().select("n_events")) == [(1,), (1,)]
    assert to_sorted_rows(sessions.stragglers().select("event_id")) == [(3,)]
    assert sum(row.n_events for row in arrivals.result().collect()) == 3
    assert to_sorted_rows(arrivals.overdue().select("event_id")) == [(4,)]


def test_replay_does_not_modify_session_config(spark, tmp_path, configure):
    def make_job():
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8000"
        return MismatchAlerts(spark, str(tmp_path), BUILT_IN)

    configure({"spark.sql.shuffle.partitions": "8000"})
    feed = make_df(spark, [make_write_event(1, 0)], "file_events"), "received_at"
    assert replay(make_job, feed, n_deliveries=1).count() == 1
